"""Report dates, their periods, and tagging reviews with the periods holding them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.functions import labels
from revtally.functions import periods as P
from revtally.operators import base


def week_window(report_dates: DataFrame, days: int = P.WEEK_DAYS) -> DataFrame:
    """(as_of, week_start, week_end): the week ends on the date and starts ``days``
    earlier, whatever the weekday."""
    return P.with_week_window(report_dates.select("as_of"), days)


def quarter_bounds(report_dates: DataFrame) -> DataFrame:
    """(as_of, quarter, quarter_start, quarter_end) of the calendar quarter."""
    return P.with_quarter_bounds(report_dates.select("as_of"))


def period_labels(report_dates: DataFrame, days: int = P.WEEK_DAYS) -> DataFrame:
    """(as_of, week_label, quarter_label), e.g. '2024-03-27 &ndash; 2024-04-03'."""
    return P.with_period_labels(report_dates.select("as_of"), days)


def report_periods(report_dates: DataFrame, days: int = P.WEEK_DAYS) -> DataFrame:
    """All period columns of each report date in one row."""
    return P.with_period_labels(P.with_quarter_bounds(P.with_week_window(report_dates.select("as_of"), days)), days)


def period_filter(reviews: DataFrame, report_dates: DataFrame, days: int = P.WEEK_DAYS) -> DataFrame:
    """(as_of, period, review_id) for every report date whose week or quarter holds the
    review; a review appears once per period containing it.

    Periods are mapped to their days in a small, size-checked table and joined on the
    review's day, so many overlapping periods need no range join."""
    day_map = base.week_days(report_dates, days).withColumn("period", F.lit("week")).unionByName(
        base.quarter_days(report_dates).withColumn("period", F.lit("quarter"))
    )
    r = base.distinct_reviews(reviews, "reviewed_at").select("review_id", P.day_of("reviewed_at").alias("review_day"))
    return r.join(base.broadcast_if_small(day_map), "review_day").select("as_of", "period", "review_id")


def report_calendar(reviews: DataFrame) -> DataFrame:
    """Mondays whose week [m - 7 days, m) holds reviews, with the count and the first and
    last review time: the dates a backfill over the whole history needs."""
    r = base.distinct_reviews(reviews, "reviewed_at")
    return r.groupBy(P.week_ending_monday("reviewed_at").alias("as_of")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("reviewed_at").alias("first_review_at"),
        F.max("reviewed_at").alias("last_review_at"),
    )


def review_risk_category(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """(review_id, risk_category, reviewer_group) for every distinct review."""
    r = base.distinct_reviews(reviews, "reviewer_id", "risk")
    j = base.lookup_join(r, base.reviewer_flags(reviewers), "reviewer_id")
    return j.select(
        "review_id",
        labels.risk_category("risk").alias("risk_category"),
        labels.reviewer_group("is_staff").alias("reviewer_group"),
    )
