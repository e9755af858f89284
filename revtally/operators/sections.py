"""The report's sections as DataFrames, for many report dates at once.

All sections start from the daily rollup (``base.daily_rollup``), so the review log is
scanned and deduplicated once whatever the number of report dates.  Each function
returns one row per result row keyed by ``as_of``; the exact decimal totals that
rendering needs are kept in ``*_facts`` variants and dropped by the public ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.functions import labels
from revtally.functions import periods as P
from revtally.operators import base

MIN_WEEKLY_REVIEWS = 5


def weekly_totals(
    rollup: DataFrame, report_dates: DataFrame, days: int = P.WEEK_DAYS, visible_days: int | None = None
) -> DataFrame:
    """Per (as_of, reviewer_id): the rollup summed over the report week."""
    wd = base.broadcast_if_small(base.week_days(report_dates, days))
    return base.rollup_totals(base.join_days(rollup, wd, visible_days), "as_of", "reviewer_id")


def weekly_contributions_facts(
    rollup: DataFrame,
    reviewers: DataFrame,
    report_dates: DataFrame,
    min_reviews: int = MIN_WEEKLY_REVIEWS,
    visible_days: int | None = None,
) -> DataFrame:
    totals = weekly_totals(rollup, report_dates, visible_days=visible_days).where(
        F.col("reviewer_id").isNotNull() & (F.col("reviews") >= min_reviews)
    )
    return totals.join(reviewers.select("reviewer_id", "name", "is_staff"), "reviewer_id", "left")


def weekly_contributions(
    rollup: DataFrame, reviewers: DataFrame, report_dates: DataFrame, min_reviews: int = MIN_WEEKLY_REVIEWS
) -> DataFrame:
    """Reviewers with at least ``min_reviews`` reviews in the week: staff flag, total
    and mean risk, points and review count.  Display order: points descending (nulls
    last), then reviewer_id."""
    f = weekly_contributions_facts(rollup, reviewers, report_dates, min_reviews)
    return f.select(
        "as_of",
        "reviewer_id",
        "name",
        "is_staff",
        F.col("risk_total").cast("double").alias("total_risk"),
        base.mean_of(F.col("risk_total"), F.col("risk_scored")).alias("avg_risk"),
        "points",
        F.col("reviews").alias("addons_reviewed"),
    )


def grouped_week_totals(
    rollup: DataFrame, reviewers: DataFrame, report_dates: DataFrame, visible_days: int | None = None
) -> DataFrame:
    """Per (as_of, reviewer_id, risk_category) week totals with the reviewer's group.

    The reviewer join runs on week aggregates, never on raw reviews, so a hot reviewer
    contributes a few rows rather than a third of the log."""
    wd = base.broadcast_if_small(base.week_days(report_dates))
    t = base.rollup_totals(base.join_days(rollup, wd, visible_days), "as_of", "reviewer_id", "risk_category")
    return base.with_reviewer_group(t, reviewers)


def volunteer_ratio_facts(grouped: DataFrame) -> DataFrame:
    return base.rollup_totals(grouped, "as_of", "reviewer_group")


def volunteer_ratio(rollup: DataFrame, reviewers: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Per report date, the week's reviews split into Staff, Volunteers and Unknown,
    with total risk, mean risk and count; groups without reviews are absent."""
    return volunteer_ratio_columns(volunteer_ratio_facts(grouped_week_totals(rollup, reviewers, report_dates)))


def volunteer_ratio_columns(facts: DataFrame) -> DataFrame:
    return facts.select(
        "as_of",
        "reviewer_group",
        F.col("risk_total").cast("double").alias("total_risk"),
        base.mean_of(F.col("risk_total"), F.col("risk_scored")).alias("avg_risk"),
        F.col("reviews").alias("addons_reviewed"),
    )


def risk_profile_from(grouped: DataFrame, report_dates: DataFrame, categories=labels.RISK_CATEGORIES) -> DataFrame:
    counts = grouped.groupBy("as_of", "risk_category").agg(
        F.sum("reviews").alias("all_reviewers"),
        F.sum(F.when(F.col("reviewer_group") == labels.VOLUNTEERS, F.col("reviews")).otherwise(F.lit(0))).alias(
            "volunteers"
        ),
    )
    grid = report_dates.select(
        "as_of", F.explode(F.array(*[F.lit(c) for c in categories])).alias("risk_category")
    )
    return grid.join(counts, ["as_of", "risk_category"], "left").select(
        "as_of",
        "risk_category",
        F.coalesce("all_reviewers", F.lit(0)).cast("bigint").alias("all_reviewers"),
        F.coalesce("volunteers", F.lit(0)).cast("bigint").alias("volunteers"),
    )


def risk_profile(rollup: DataFrame, reviewers: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Per report date and risk category, the week's reviews by everyone and by
    volunteers; all five categories appear, zeros included."""
    return risk_profile_from(grouped_week_totals(rollup, reviewers, report_dates), report_dates)


def quarter_facts(rollup: DataFrame, reviewers: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Totals per reviewer of every quarter that holds a report date, each quarter once."""
    quarters = report_dates.select(P.quarter_start("as_of").alias("quarter_start")).distinct()
    known = rollup.where(F.col("reviewer_id").isNotNull()).withColumn("quarter_start", P.quarter_start("review_day"))
    totals = base.rollup_totals(known.join(base.broadcast_if_small(quarters), "quarter_start"), "quarter_start", "reviewer_id")
    return totals.join(reviewers.select("reviewer_id", "name"), "reviewer_id", "left")


def for_each_date(quarterly: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Rows of a quarter (by ``quarter_start``) repeated for each report date in it."""
    dates = report_dates.select("as_of", P.quarter_start("as_of").alias("quarter_start"))
    return quarterly.join(base.broadcast_if_small(dates), "quarter_start").drop("quarter_start")


def quarterly_facts(rollup: DataFrame, reviewers: DataFrame, report_dates: DataFrame) -> DataFrame:
    return for_each_date(quarter_facts(rollup, reviewers, report_dates), report_dates)


def quarterly_contributions(rollup: DataFrame, reviewers: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Per report date and reviewer, points and review count over the whole calendar
    quarter holding the date (days after it included), with no minimum."""
    return quarterly_facts(rollup, reviewers, report_dates).select(
        "as_of", "reviewer_id", "name", "points", F.col("reviews").alias("addons_reviewed")
    )


def quarter_to_date_facts(
    rollup: DataFrame, reviewers: DataFrame, report_dates: DataFrame, visible_days: int | None = None
) -> DataFrame:
    known = rollup.where(F.col("reviewer_id").isNotNull())
    if visible_days is None:
        # each day is summed once into the segment between consecutive report dates
        day_map, pairs = base.quarter_to_date_segments(report_dates)
        seg = base.rollup_totals(known.join(base.broadcast_if_small(day_map), "review_day"), "segment_end", "reviewer_id")
        totals = base.rollup_totals(seg.join(base.broadcast_if_small(pairs), "segment_end"), "as_of", "reviewer_id")
    else:
        # what each date's run could see depends on the date, so map days per date
        days = base.broadcast_if_small(base.quarter_to_date_days(report_dates))
        totals = base.rollup_totals(base.join_days(known, days, visible_days), "as_of", "reviewer_id")
    return totals.join(reviewers.select("reviewer_id", "name"), "reviewer_id", "left")


def quarter_to_date_contributions(rollup: DataFrame, reviewers: DataFrame, report_dates: DataFrame) -> DataFrame:
    """As ``quarterly_contributions`` but over [quarter start, as_of): what a report run
    on that date could have seen."""
    return quarter_to_date_facts(rollup, reviewers, report_dates).select(
        "as_of", "reviewer_id", "name", "points", F.col("reviews").alias("addons_reviewed")
    )


def volunteer_share(rollup: DataFrame, reviewers: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Per report date, the volunteers' share of the week's reviews and of its risk."""
    facts = volunteer_ratio_facts(grouped_week_totals(rollup, reviewers, report_dates))
    vol = F.col("reviewer_group") == labels.VOLUNTEERS
    per_date = facts.groupBy("as_of").agg(
        F.sum("reviews").alias("reviews"),
        F.sum(F.when(vol, F.col("reviews")).otherwise(F.lit(0))).alias("volunteer_reviews"),
        F.sum("risk_total").alias("risk_total"),
        F.coalesce(F.sum(F.when(vol, F.col("risk_total"))), F.lit(0)).alias("volunteer_risk"),
    )
    out = report_dates.select("as_of").join(per_date, "as_of", "left")
    reviews = F.coalesce("reviews", F.lit(0)).cast("bigint")
    vreviews = F.coalesce("volunteer_reviews", F.lit(0)).cast("bigint")
    total = F.col("risk_total")
    return out.select(
        "as_of",
        reviews.alias("reviews"),
        vreviews.alias("volunteer_reviews"),
        F.when(reviews > 0, vreviews.cast("double") / reviews).alias("review_share"),
        F.when(total.isNotNull() & (total != 0), F.col("volunteer_risk").cast("double") / total.cast("double")).alias(
            "risk_share"
        ),
    )
