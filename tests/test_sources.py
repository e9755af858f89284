"""Sources and ingestion: round trips, malformed input and resumable loads."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest

from revtally import schemas
from revtally.sources import  tsv
from revtally.sources.tables import SchemaMismatch, load_table, read_parquet

TS = dt.datetime


def test_tsv_round_trip_keeps_text(spark, scratch_dir):
    # made-up reviewer rows with blanks, quotes, tabs, newlines and a literal NULL
    rows = [
        (1, "  Ada  ", None, True, TS(2024, 1, 1, 0, 0, 0, 1)),
        (2, 'B "the" <b>&', "x\ty@example.org", False, TS(2024, 2, 3, 4, 5, 6, 789000)),
        (3, "line\nbreak", "NULL", None, TS(2023, 12, 31, 23, 59, 59, 999999)),
        (4, "", None, None, None),
        (5, " ", "", None, None),
    ]
    df = spark.createDataFrame(rows, schemas.REVIEWERS)
    path = os.path.join(scratch_dir, "t")
    tsv.write_tsv(df, path)
    assert sorted(tsv.read_tsv(spark, path, schemas.REVIEWERS).collect()) == rows


@pytest.mark.parametrize("multi_line", [True, False])
def test_tsv_tells_empty_strings_from_nulls(spark, scratch_dir, multi_line):
    path = os.path.join(scratch_dir, "written-by-hand.tsv")
    with open(path, "w") as fh:
        fh.write('a\tb\tc\n1\t""\t\n""\t\t3\n')
    schema = spark.createDataFrame([], "a string, b string, c int").schema
    assert [tuple(r) for r in tsv.read_tsv(spark, path, schema, multi_line).collect()] == [("1", "", None), ("", None, 3)]


def test_tsv_wrong_width_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.tsv")
    with open(path, "w") as fh:
        fh.write("a\tb\tc\nx\ty\tz\nx\ty\n")
    schema = "a string, b string, c string"
    with pytest.raises(Exception):
        tsv.read_tsv(spark, path, spark.createDataFrame([], schema).schema).collect()
    with open(path, "w") as fh:
        fh.write('a\tb\tc\n"a ""b"" c"\ty\tz\n\ty\t\nx\tNULL\tz\n')
    got = [tuple(r) for r in tsv.read_tsv(spark, path, spark.createDataFrame([], schema).schema).collect()]
    assert got == [('a "b" c', "y", "z"), (None, "y", None), ("x", "NULL", "z")]


def test_tsv_wrong_width_fails_when_few_columns_are_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "narrow.tsv")
    with open(path, "w") as fh:
        fh.write("a\tb\tc\nx\ty\tz\nx\ty\n")
    schema = spark.createDataFrame([], "a string, b string, c string").schema
    for multi_line in (True, False):
        with pytest.raises(Exception):
            tsv.read_tsv(spark, path, schema, multi_line).select("a").collect()


def test_parquet_of_another_schema_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "other.parquet")
    spark.createDataFrame([(1, "x")], "review_id string, reviewer_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, path, schemas.REVIEWS, strict=True)


def _review(i, reviewer=1, reviewed=TS(2024, 1, 1), logged=TS(2024, 1, 1, 1), risk="1.00", points=1, action="approve"):
    return (i, reviewer, 10, "1.0", "listed", action, reviewed, logged, Decimal(risk) if risk else None, points, None)


def _derby(spark):
    # made-up account for an in-process database used only by this test
    user, password = "tester", uuid.uuid4().hex
    system = spark._jvm.java.lang.System
    system.setProperty("derby.connection.requireAuthentication", "true")
    system.setProperty("derby.authentication.provider", "BUILTIN")
    system.setProperty(f"derby.user.{user}", password)
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", user, password


def test_sql_file_needs_every_parameter(spark, tables_root):
    from revtally.plans import sql_file

    views = {n: load_table(spark, os.path.join(tables_root, "sf0.001"), n) for n in ("reviews", "reviewers")}
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        sql_file.run_statement(spark, sql_file.packaged_statement(sql_file.QUARTER_REVIEWER_TOTALS), {}, views)


def test_sql_file_runs_with_parameters(spark, scratch_dir):
    from revtally.plans import sql_file

    path = os.path.join(scratch_dir, "above.sql")
    with open(path, "w") as fh:
        fh.write("SELECT id FROM numbers\nWHERE id > :least")
    got = sql_file.run_sql_file(spark, path, {"least": 2}, {"numbers": spark.range(5)})
    assert sorted(r.id for r in got.collect()) == [3, 4]
