"""Resumable report backfill.

Reports go to ``<out>/reports/as_of=<date>/``; finished dates are recorded in the
Parquet table ``<out>/_completed`` only after their files are committed.  A run
renders the requested dates that are not recorded yet, a chunk of dates per Spark
job, so a stop loses at most the chunk in flight and a rerun of a finished backfill
writes nothing.  Spark's commit protocol stages files and moves them into place at
job commit, so a cut-off attempt leaves no partial file under a date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtally.operators import base
from revtally.plans import render
from revtally.sources import sinks

DEFAULT_CHUNK = 32
_COMPLETED_SCHEMA = T.StructType([T.StructField("as_of", T.DateType())])


def reports_path(out_dir: str) -> str:
    return os.path.join(out_dir, "reports")


def completed_path(out_dir: str) -> str:
    return os.path.join(out_dir, "_completed")


def completed_dates(spark: SparkSession, out_dir: str) -> DataFrame:
    path = completed_path(out_dir)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], _COMPLETED_SCHEMA)
    return spark.read.schema(_COMPLETED_SCHEMA).parquet(path)


def backfill_reports(
    spark: SparkSession,
    reviews: DataFrame,
    reviewers: DataFrame,
    report_dates: DataFrame,
    out_dir: str,
    chunk: int = DEFAULT_CHUNK,
) -> int:
    """Render and write the reports of every requested date not yet completed.
    Returns the number of dates written by this run."""
    todo = report_dates.select("as_of").distinct().join(completed_dates(spark, out_dir), "as_of", "left_anti")
    # The pending dates steer the chunks; there is one per requested report, no data.
    pending = sorted(r.as_of for r in todo.collect())
    written = 0
    for i in range(0, len(pending), chunk):
        days = pending[i : i + chunk]
        dates = spark.createDataFrame([(d,) for d in days], _COMPLETED_SCHEMA)
        # the chunk's dates are known here, so only their span of the log is read
        span = base.within_days(reviews, *base.report_span(days))
        reports = render.weekly_report(render.ReportParts(span, reviewers, dates))
        sinks.write_reports(reports.select("as_of", "html"), reports_path(out_dir))
        dates.write.mode("append").parquet(completed_path(out_dir))
        written += len(pending[i : i + chunk])
    return written


def read_backfill(spark: SparkSession, out_dir: str) -> DataFrame:
    """The completed reports, (as_of, html), one row per date."""
    done = completed_dates(spark, out_dir)
    return sinks.read_reports(spark, reports_path(out_dir)).join(done, "as_of", "left_semi")
