"""Run one Spark SQL statement stored in a file, with named parameters, over
DataFrames registered as views."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from revtally.sources.tables import load_table

# Statement shipped with the library: per reviewer, distinct reviews and points in
# the calendar quarter holding the parameter :as_of.
QUARTER_REVIEWER_TOTALS = "quarter_reviewer_totals.sql"


def read_statement(spark: SparkSession, path: str) -> str:
    """The statement text; the file may live on any file system Spark can read."""
    return spark.read.text(path, wholetext=True).collect()[0][0]


def run_sql_file(spark: SparkSession, path: str, args: dict, views: dict[str, DataFrame]) -> DataFrame:
    """``run_statement`` for a statement stored in a file."""
    return run_statement(spark, read_statement(spark, path), args, views)


def run_statement(spark: SparkSession, statement: str, args: dict, views: dict[str, DataFrame]) -> DataFrame:
    """Register ``views`` under their names and run the statement with named
    parameters ``args`` (``:name`` in the text).  The result is the statement's own:
    nothing is added, dropped or renamed.  A parameter missing from ``args`` fails."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=args)


def packaged_statement(name: str) -> str:
    """The text of a statement shipped with the library, read where the library is installed."""
    return resources.files("revtally.plans").joinpath(name).read_text(encoding="utf-8")


def quarter_reviewer_totals_job(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """The packaged quarter statement over the reviews and reviewers of ``tables_dir``."""
    views = {n: load_table(spark, tables_dir, n) for n in ("reviews", "reviewers")}
    return run_statement(spark, packaged_statement(QUARTER_REVIEWER_TOTALS), {"as_of": as_of}, views)
