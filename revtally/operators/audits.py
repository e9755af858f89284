"""Data audits: unknown reviewers, repeated deliveries, uncatalogued add-ons and the
cross-check between report sections.

Each audit aggregates the review log by its own key before any join, so joins run
on one row per key and a key that carries a third of the log is never shuffled
whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.functions import labels
from revtally.operators import base, sections


def unknown_reviewer_audit(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Reviewer ids of the log that are null or absent from ``reviewers``, with their
    review count and first and last review time."""
    per_reviewer = (
        base.distinct_reviews(reviews, "reviewer_id", "reviewed_at")
        .groupBy("reviewer_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.min("reviewed_at").alias("first_reviewed_at"),
            F.max("reviewed_at").alias("last_reviewed_at"),
        )
    )
    return per_reviewer.join(reviewers.select("reviewer_id"), "reviewer_id", "left_anti")


def row_fingerprint(df: DataFrame):
    """A 96-bit fingerprint of every column of a row: two hashes over each value and
    its null marker, so a null never hashes like a value that moved columns.  Rows
    that differ get different fingerprints except with probability about 2^-96."""
    parts = []
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.hash(*parts).alias("h2"))


def duplicate_delivery_audit(reviews: DataFrame) -> DataFrame:
    """review_ids delivered more than once, with the number of copies and whether any
    two copies differ in any column (nulls equal to each other, text compared exactly).

    Copies differ when the least and greatest fingerprint of the id differ.  Only the
    id and its fingerprint are shuffled, not the rows with their long notes."""
    fp = reviews.select("review_id", row_fingerprint(reviews).alias("fp"))
    agg = fp.groupBy("review_id").agg(F.count(F.lit(1)).alias("copies"), F.min("fp").alias("_lo"), F.max("fp").alias("_hi"))
    return agg.where(F.col("copies") > 1).select("review_id", "copies", (F.col("_lo") != F.col("_hi")).alias("differing"))


def orphan_addon_audit(reviews: DataFrame, addons: DataFrame) -> DataFrame:
    """add-on ids of the log missing from the catalogue, with review count, number of
    different reviewers and first and last review time."""
    per_pair = (
        base.distinct_reviews(reviews, "addon_id", "reviewer_id", "reviewed_at")
        .groupBy("addon_id", "reviewer_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.min("reviewed_at").alias("first_reviewed_at"),
            F.max("reviewed_at").alias("last_reviewed_at"),
        )
    )
    orphans = per_pair.join(addons.select("addon_id"), "addon_id", "left_anti")
    return orphans.groupBy("addon_id").agg(
        F.sum("reviews").alias("reviews"),
        F.count("reviewer_id").alias("reviewers"),
        F.min("first_reviewed_at").alias("first_reviewed_at"),
        F.max("last_reviewed_at").alias("last_reviewed_at"),
    )


def report_consistency_check(rollup: DataFrame, reviewers: DataFrame, report_dates: DataFrame, fail: bool = True) -> DataFrame:
    """Per report date, the week's reviews against the totals of the ratio and risk
    sections.  ``consistent`` must be true on every row; with ``fail`` the job raises
    an error as soon as a row is not, instead of returning it."""
    dates = report_dates.select("as_of")
    week = sections.weekly_totals(rollup, dates).groupBy("as_of").agg(F.sum("reviews").alias("week_reviews"))
    ratio = sections.volunteer_ratio(rollup, reviewers, dates)
    ratio_sums = ratio.groupBy("as_of").agg(
        F.sum("addons_reviewed").alias("group_total"),
        F.sum(F.when(F.col("reviewer_group") == labels.VOLUNTEERS, F.col("addons_reviewed"))).alias("ratio_volunteers"),
    )
    risk_sums = (
        sections.risk_profile(rollup, reviewers, dates)
        .groupBy("as_of")
        .agg(F.sum("all_reviewers").alias("category_total"), F.sum("volunteers").alias("volunteer_total"))
    )

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    out = (
        dates.join(week, "as_of", "left")
        .join(ratio_sums, "as_of", "left")
        .join(risk_sums, "as_of", "left")
        .select(
            "as_of",
            z("week_reviews").alias("week_reviews"),
            z("group_total").alias("group_total"),
            z("category_total").alias("category_total"),
            z("volunteer_total").alias("volunteer_total"),
            z("ratio_volunteers").alias("ratio_volunteers"),
        )
    )
    consistent = (
        (F.col("week_reviews") == F.col("group_total"))
        & (F.col("group_total") == F.col("category_total"))
        & (F.col("volunteer_total") == F.col("ratio_volunteers"))
    )
    if fail:
        consistent = F.when(
            consistent, F.lit(True)
        ).otherwise(F.raise_error(F.concat(F.lit("report sections disagree for "), F.col("as_of").cast("string"))))
    return out.select(
        "as_of", "week_reviews", "group_total", "category_total", "volunteer_total", consistent.cast("boolean").alias("consistent")
    )
