"""Streams that merge each micro-batch into a table with ``foreachBatch``.

Each handler is idempotent: a batch replayed after a restart (Spark re-runs the last
uncommitted batch from its checkpoint) finds its rows or changes already applied and
writes nothing new, which gives exactly-once results on top of at-least-once batch
execution.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revtally import schemas
from revtally.functions import periods as P
from revtally.operators import base, reviewer_changes
from revtally.plans import render
from revtally.session import reliable_checkpoint
from revtally.sources.tables import check_files
from revtally.streaming import reviews as S


# A day's rows in a batch go to one file for each so many.
ROWS_PER_FILE = 1_000_000
# The review table's columns with its folders.
_REVIEW_TABLE = T.StructType([*schemas.REVIEWS, T.StructField("review_day", T.DateType()), T.StructField("batch", T.LongType())])


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def check_batch_files(spark: SparkSession, batch: DataFrame) -> None:
    """Fail if a file of the batch has another schema; its missing columns would read as nulls."""
    if S.SOURCE_FILE in batch.columns:
        # one name per file of the trigger
        check_files(spark, [r[0] for r in batch.select(S.SOURCE_FILE).distinct().collect()], schemas.REVIEWS)


def merge_new_reviews(spark: SparkSession, batch: DataFrame, batch_id: int, target_path: str) -> DataFrame:
    """Write the batch's reviews that no other batch has brought to the table at ``target_path``,
    and return them.

    The table has a folder per review day and batch.  A repeat has the same reviewed_at as its
    original, so only the folders of the batch's days are read.  A replayed batch ignores what it
    wrote itself and writes the same folders again.

    One shuffle by day brings repeats together, within the batch and with earlier ones, and puts the
    rows where they are written from.  Very busy days are dealt over several tasks and files."""
    check_batch_files(spark, batch)
    # the batch's distinct days prune the target scan; one small row per day
    days = {r[0]: r[1] for r in batch.groupBy(P.day_of("reviewed_at")).count().collect()}
    files = 1 + max(days.values(), default=0) // ROWS_PER_FILE
    columns = [c for c in schemas.REVIEW_COLUMNS if c != "review_id"]
    rows = batch.select("review_id", P.day_of("reviewed_at").alias("review_day"), F.struct(*columns).alias("review"))
    paths = [p for p in (os.path.join(target_path, f"review_day={d}") for d in days) if _exists(spark, p)]
    if paths:
        present = spark.read.schema(_REVIEW_TABLE).option("basePath", target_path).parquet(*paths)
        present = present.where(F.col("batch") != batch_id).select("review_id", "review_day")
        rows = rows.unionByName(present, allowMissingColumns=True)
    rows = rows.withColumn("file", F.pmod(F.xxhash64("review_id"), F.lit(files))).repartition("review_day", "file")
    met = rows.groupBy("review_day", "file", "review_id").agg(F.first("review").alias("review"), F.bool_or(F.col("review").isNull()).alias("known"))
    new = met.where(~F.col("known")).select("review_id", "review.*", "review_day", F.lit(batch_id).cast("long").alias("batch"))
    _write_folders(new, target_path, "review_day", "batch")
    # a review without a time is in the folder that Spark keeps for nulls
    names = ["__HIVE_DEFAULT_PARTITION__" if d is None else d for d in days]
    written = [p for p in (os.path.join(target_path, f"review_day={n}", f"batch={batch_id}") for n in names) if _exists(spark, p)]
    if not written:
        return spark.createDataFrame([], schemas.REVIEWS)
    return spark.read.schema(_REVIEW_TABLE).option("basePath", target_path).parquet(*written).select(*schemas.REVIEW_COLUMNS)


def _write_folders(df: DataFrame, path: str, *folders: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy(*folders).parquet(path)


def replace_folders(df: DataFrame, path: str, *folders: str) -> None:
    """Write ``df`` in folders by the named columns; only the folders that it has rows for are replaced."""
    _write_folders(df.hint("rebalance", *folders), path, *folders)


def ingest_stream(stream: DataFrame, target_path: str, checkpoint: str) -> StreamingQuery:
    """Add the reviews that have landed to the table at ``target_path``, each once, however
    late or out of order they land."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_new_reviews(spark, batch, batch_id, target_path)

    return S.start(stream, handle, checkpoint)


def read_review_table(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.schema(_REVIEW_TABLE).parquet(target_path).select(*schemas.REVIEW_COLUMNS)


def upsert_stream(
    changes: DataFrame, reviewers: DataFrame, state_path: str, checkpoint: str
) -> StreamingQuery:
    """Merge each batch of the reviewer change feed into the reviewer table kept at
    ``state_path`` (created from ``reviewers`` on the first batch)."""
    spark = changes.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        reviewer_changes.apply_changes_in_place(spark, state_path, batch, reviewers)

    return S.start(changes, handle, checkpoint)


_CLOCK_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("first_reviewed_at", T.TimestampNTZType()),
        T.StructField("last_logged_at", T.TimestampNTZType()),
    ]
)
_REPORTS = T.StructType(
    [
        T.StructField("weekly_rows", T.LongType()),
        T.StructField("ratio_rows", T.LongType()),
        T.StructField("quarterly_rows", T.LongType()),
        T.StructField("html", T.StringType()),
        T.StructField("week_end", T.DateType()),
    ]
)


class WeeklyReportWriter:
    """foreachBatch handler that keeps a review table, tracks the arrival clock and
    renders each Monday's report once that week has closed.

    Layout under ``out_dir``: ``reviews`` (distinct reviews by day), ``_clock`` (per
    batch, earliest review and latest arrival seen) and ``reports/week_end=<Monday>`` (the
    HTML and its row counts, one file).  A week whose file is there is done.  So a restart
    writes the missing weeks only and never a report again."""

    def __init__(self, spark: SparkSession, reviewers: DataFrame, out_dir: str, lateness_days: int = S.LATENESS_DAYS):
        self.spark = spark
        self.reviewers = reviewers
        self.lateness_days = lateness_days
        self.reviews_path = os.path.join(out_dir, "reviews")
        self.clock_path = os.path.join(out_dir, "_clock")
        self.reports_path = os.path.join(out_dir, "reports")

    def _table(self, path: str, schema: T.StructType) -> DataFrame:
        if _exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        # repeats say nothing new about the time, so the new reviews are enough
        seen = merge_new_reviews(spark, batch, batch_id, self.reviews_path).agg(F.min("reviewed_at"), F.max("logged_at")).collect()[0]
        if seen[0] is not None:
            spark.createDataFrame([(batch_id, *seen)], _CLOCK_SCHEMA).write.mode("append").parquet(self.clock_path)
        clock = self._table(self.clock_path, _CLOCK_SCHEMA).agg(F.min("first_reviewed_at"), F.max("last_logged_at")).collect()[0]
        if clock[0] is None:
            return
        first = clock[0].date()
        first_monday = first + datetime.timedelta(days=7 - first.weekday())
        # Mondays m that closed: the stream has shown logged_at >= m + lateness 00:00
        last_closed = clock[1].date() - datetime.timedelta(days=self.lateness_days)
        done = {r.week_end for r in self.read().select("week_end").distinct().collect()}
        # the closed, unwritten Mondays steer the render; one small value per week
        pending = []
        m = first_monday
        while m <= last_closed:
            if m not in done:
                pending.append(m)
            m += datetime.timedelta(days=7)
        if not pending:
            return
        dates = spark.createDataFrame([(d,) for d in pending], schemas.REPORT_DATES)
        first_day, end_day = base.report_span(pending)
        days = [first_day + datetime.timedelta(days=i) for i in range((end_day - first_day).days)]
        paths = [p for p in (os.path.join(self.reviews_path, f"review_day={d}") for d in days) if _exists(spark, p)]
        # only the day partitions the pending weeks and their quarters can use; a week without
        # any still gets its report
        reviews = spark.createDataFrame([], schemas.REVIEWS)
        if paths:
            reviews = spark.read.schema(_REVIEW_TABLE).option("basePath", self.reviews_path).parquet(*paths).select(*schemas.REVIEW_COLUMNS)
        parts = render.ReportParts(reviews, self.reviewers, dates, visible_days=self.lateness_days, quarter_to_date=True, distinct=True)
        reports = reliable_checkpoint(render.weekly_report(parts))
        reports.select(*_REPORTS.names).repartition("week_end").write.mode("append").partitionBy("week_end").parquet(self.reports_path)

    def read(self) -> DataFrame:
        return self._table(self.reports_path, _REPORTS).select("week_end", "weekly_rows", "ratio_rows", "quarterly_rows", "html")


def weekly_report_stream(
    stream: DataFrame, reviewers: DataFrame, out_dir: str, checkpoint: str
) -> tuple[StreamingQuery, WeeklyReportWriter]:
    """Write each Monday's report as soon as its week closes on the review stream."""
    writer = WeeklyReportWriter(stream.sparkSession, reviewers, out_dir)
    return S.start(stream, writer, checkpoint), writer
