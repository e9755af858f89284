"""Approximate figures from mergeable sketches.

Distinct counts use HyperLogLog sketches and quantiles use KLL sketches, built once
per day (and reviewer) and merged per report period.  A day's sketch has a fixed
size whatever the number of reviews, so the per-period work depends on days and
reviewers, not on the size of the log, and years of report dates cost little more
than one.  Exact review counts come from the same deduplicated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.functions import periods as P
from revtally.operators import base

# HLL precision: 2^12 registers, relative standard error about 1.6%.
HLL_LG_K = 12
# KLL accuracy parameter: normalized rank error well under 1% of the values.
KLL_K = 2000


def _week_map(report_dates: DataFrame) -> DataFrame:
    return base.broadcast_if_small(base.week_days(report_dates.select("as_of")))


def approx_distinct_addons(reviews: DataFrame, report_dates: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per report date and active reviewer: exact review count and an estimate of the
    number of different add-ons, never above the review count."""
    daily = (
        base.distinct_reviews(reviews, "reviewer_id", "addon_id", "reviewed_at")
        .where(F.col("reviewer_id").isNotNull())
        .groupBy(P.day_of("reviewed_at").alias("review_day"), "reviewer_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.hll_sketch_agg("addon_id", lg_k).alias("addons"))
    )
    weekly = daily.join(_week_map(report_dates), "review_day").groupBy("as_of", "reviewer_id").agg(
        F.sum("reviews").alias("reviews"), F.hll_union_agg("addons").alias("addons")
    )
    return weekly.select(
        "as_of",
        "reviewer_id",
        "reviews",
        F.least(F.hll_sketch_estimate("addons"), F.col("reviews")).alias("addons_estimate"),
    )


def approx_active_reviewers(reviews: DataFrame, report_dates: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per report date: exact review count and estimates of the different reviewers
    and add-ons active in the week; an empty week gives zeros."""
    daily = (
        base.distinct_reviews(reviews, "reviewer_id", "addon_id", "reviewed_at")
        .groupBy(P.day_of("reviewed_at").alias("review_day"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.hll_sketch_agg("reviewer_id", lg_k).alias("reviewers"),
            F.hll_sketch_agg("addon_id", lg_k).alias("addons"),
        )
    )
    weekly = daily.join(_week_map(report_dates), "review_day").groupBy("as_of").agg(
        F.sum("reviews").alias("reviews"),
        F.hll_union_agg("reviewers").alias("reviewers"),
        F.hll_union_agg("addons").alias("addons"),
    )
    out = report_dates.select("as_of").join(weekly, "as_of", "left")
    return out.select(
        "as_of",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce(F.hll_sketch_estimate("reviewers"), F.lit(0)).cast("bigint").alias("reviewers_estimate"),
        F.coalesce(F.hll_sketch_estimate("addons"), F.lit(0)).cast("bigint").alias("addons_estimate"),
    )


def approx_risk_quantiles(reviews: DataFrame, report_dates: DataFrame, k: int = KLL_K) -> DataFrame:
    """Per report date: the number of scored reviews in the week and estimates of the
    median and 90th percentile risk, each a risk value present in the week."""
    daily = (
        base.distinct_reviews(reviews, "reviewed_at", "risk")
        .where(F.col("risk").isNotNull())
        .groupBy(P.day_of("reviewed_at").alias("review_day"))
        .agg(
            F.count(F.lit(1)).alias("scored"),
            F.kll_sketch_agg_double(F.col("risk").cast("double"), k).alias("sketch"),
        )
    )
    weekly = daily.join(_week_map(report_dates), "review_day").groupBy("as_of").agg(
        F.sum("scored").alias("scored"), F.kll_merge_agg_double("sketch", k).alias("sketch")
    )
    out = report_dates.select("as_of").join(weekly, "as_of", "left")
    has = F.coalesce(F.col("scored"), F.lit(0)) > 0
    return out.select(
        "as_of",
        F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
        F.when(has, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))).alias("risk_p50"),
        F.when(has, F.kll_sketch_get_quantile_double("sketch", F.lit(0.9))).alias("risk_p90"),
    )
