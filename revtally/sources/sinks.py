"""Report files: one UTF-8 file per report date, read back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_reports(reports: DataFrame, path: str, column: str = "html") -> None:
    """Write each row's ``column`` as the whole content of one file under
    ``path/as_of=<date>/``, replacing earlier files of the dates written only.

    Rows are hash-partitioned by date so each date's file is written by one task.
    The text writer ends every row with a newline; rendered reports end with one,
    so it is taken off before writing and the file holds the text exactly.  Text
    without a final newline cannot be stored that way and fails the job."""
    text = F.col(column)
    checked = F.when(text.endswith("\n"), F.expr(f"substring(`{column}`, 1, length(`{column}`) - 1)")).otherwise(
        F.raise_error(F.lit("report text must end with a newline"))
    )
    (
        reports.select("as_of", checked.alias("value"))
        .repartition("as_of")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("encoding", "UTF-8")
        .partitionBy("as_of")
        .text(path)
    )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """(as_of, html): every report file read whole, one row per file."""
    df = spark.read.option("basePath", path).text(path, wholetext=True)
    return df.select(F.col("as_of").cast("date").alias("as_of"), F.col("value").alias("html"))
