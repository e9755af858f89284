"""The review log as a stream, and the rules by which its weekly and quarterly figures count.

Weeks end on Mondays: the week of a review ends on the first Monday m with m 00:00 later than
``reviewed_at``, and the review counts if it was logged before m + 7 days 00:00.  Later ones go
to the late-review quarantine.  Quarters take reviews until 7 days after they end.  Both rules
depend on the row alone, so the figures do not depend on the order in which files land.

``figures.FigureKeeper`` sums the rows of each batch by these rules and keeps the sums of every
week and quarter; the functions below turn them into the figures of the weekly report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revtally import schemas
from revtally.functions import labels
from revtally.functions import periods as P
from revtally.operators import base

LATENESS_DAYS = 7
# Added to the stream: the file a row came from, so that each file's schema can be checked.
SOURCE_FILE = "source_file"


def review_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The review log files under ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schemas.REVIEWS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def with_week(reviews: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Add ``week_end`` (Monday) and ``counted`` (logged before the week closes)."""
    close = P.midnight(F.date_add(F.col("week_end"), lateness_days))
    return reviews.withColumn("week_end", P.week_ending_monday("reviewed_at")).withColumn("counted", F.col("logged_at") < close)


def _sums(reviews: DataFrame, *keys) -> DataFrame:
    return reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("points").alias("points"),
        F.sum("risk").cast("decimal(22,2)").alias("risk_total"), F.count("risk").alias("risk_scored"))


def week_sums(reviews: DataFrame) -> DataFrame:
    """Counted reviews summed per week, reviewer and risk category, so that a very busy reviewer is a few rows."""
    return _sums(with_week(reviews).where("counted"), "week_end", "reviewer_id", labels.risk_category("risk").alias("risk_category"))


def quarter_sums(reviews: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Counted reviews summed per quarter and reviewer."""
    day = P.day_of("reviewed_at")
    close = P.midnight(F.date_add(P.next_quarter_start(day), lateness_days))
    counted = reviews.where(F.col("reviewer_id").isNotNull() & (F.col("logged_at") < close))
    return _sums(counted, P.quarter_start(day).alias("quarter_start"), "reviewer_id")


def late_reviews(reviews: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Reviews logged after their week closed: (review_id, week_end, reviewed_at, logged_at,
    days_late), with days_late in whole days from the close."""
    close = P.midnight(F.date_add(F.col("week_end"), lateness_days))
    # whole days between two zone-free timestamps, so no time-zone shift enters
    return with_week(reviews, lateness_days).where(~F.col("counted")).select(
        "review_id", "week_end", "reviewed_at", "logged_at",
        F.timestamp_diff("DAY", close, F.col("logged_at")).cast("int").alias("days_late"))


def weekly_contributions(weeks: DataFrame, reviewers: DataFrame, min_reviews: int = 5) -> DataFrame:
    """(week_end, reviewer_id, name, is_staff, total_risk, points, addons_reviewed) for
    reviewers with at least ``min_reviews`` counted reviews."""
    busy = base.rollup_totals(weeks, "week_end", "reviewer_id").where(F.col("reviewer_id").isNotNull() & (F.col("reviews") >= min_reviews))
    return busy.join(reviewers.select("reviewer_id", "name", "is_staff"), "reviewer_id", "left").select(
        "week_end", "reviewer_id", "name", "is_staff", F.col("risk_total").cast("double").alias("total_risk"),
        "points", F.col("reviews").alias("addons_reviewed"))


def risk_profile(weeks: DataFrame, reviewers: DataFrame) -> DataFrame:
    """(week_end, risk_category, all_reviewers, volunteers) for the categories with counted reviews."""
    volunteers = F.when(F.col("reviewer_group") == labels.VOLUNTEERS, F.col("reviews")).otherwise(0)
    return base.with_reviewer_group(weeks, reviewers).groupBy("week_end", "risk_category").agg(
        F.sum("reviews").alias("all_reviewers"), F.sum(volunteers).alias("volunteers"))


def volunteer_ratio(weeks: DataFrame, reviewers: DataFrame) -> DataFrame:
    """(week_end, reviewer_group, total_risk, avg_risk, addons_reviewed)."""
    total = base.rollup_totals(base.with_reviewer_group(weeks, reviewers), "week_end", "reviewer_group")
    return total.select(
        "week_end", "reviewer_group", F.col("risk_total").cast("double").alias("total_risk"),
        base.mean_of(F.col("risk_total"), F.col("risk_scored")).alias("avg_risk"), F.col("reviews").alias("addons_reviewed"))


def start(stream: DataFrame, handle, checkpoint: str) -> StreamingQuery:
    """Pass all files that have landed to ``handle(batch, batch_id)`` and stop."""
    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
