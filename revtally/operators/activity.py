"""Reviewer activity beyond the report sections: weekly summaries with ranks, distinct
add-ons, qualifying-week streaks, late-arrival restatements, the enriched review table
and the quarterly leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtally.functions import labels
from revtally.functions import periods as P
from revtally.operators import base, ordering, sections


def reviewer_weekly_summary(rollup: DataFrame, report_dates: DataFrame, min_reviews: int = sections.MIN_WEEKLY_REVIEWS) -> DataFrame:
    """Every active reviewer's week per report date, whether it reaches the weekly
    minimum, and a points rank (ties share a rank, null points rank last)."""
    t = sections.weekly_totals(rollup, report_dates.select("as_of")).where(F.col("reviewer_id").isNotNull())
    t = t.select("as_of", "reviewer_id", "reviews", "points", (F.col("reviews") >= min_reviews).alias("qualifies"))
    return ordering.add_rank_desc(t, ["as_of"], "points", "points_rank").select(
        "as_of", "reviewer_id", "reviews", "points", "qualifies", "points_rank"
    )


def distinct_addons_reviewed(reviews: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Per report date and reviewer: reviews in the week and the number of different
    add-ons among them."""
    per_day = (
        base.distinct_reviews(reviews, "reviewer_id", "addon_id", "reviewed_at")
        .where(F.col("reviewer_id").isNotNull())
        .groupBy(P.day_of("reviewed_at").alias("review_day"), "reviewer_id", "addon_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    wd = base.broadcast_if_small(base.week_days(report_dates.select("as_of")))
    per_addon = per_day.join(wd, "review_day").groupBy("as_of", "reviewer_id", "addon_id").agg(
        F.sum("reviews").alias("reviews")
    )
    return per_addon.groupBy("as_of", "reviewer_id").agg(
        F.sum("reviews").alias("reviews"), F.count(F.lit(1)).alias("distinct_addons")
    )


def active_week_streaks(rollup: DataFrame, min_reviews: int = sections.MIN_WEEKLY_REVIEWS) -> DataFrame:
    """Per reviewer: Monday-ending weeks with at least ``min_reviews`` reviews, the
    longest run of consecutive such weeks and the last Monday of that run (the latest
    run when several tie).  Windows span one reviewer's qualifying weeks only."""
    weeks = (
        rollup.where(F.col("reviewer_id").isNotNull())
        .groupBy("reviewer_id", F.next_day("review_day", "Mon").alias("week_end"))
        .agg(F.sum("reviews").alias("reviews"))
        .where(F.col("reviews") >= min_reviews)
    )
    # consecutive Mondays share week_end - 7 * (row number): one island per run
    w = Window.partitionBy("reviewer_id").orderBy("week_end")
    islands = weeks.withColumn("island", F.date_sub("week_end", F.row_number().over(w) * 7))
    runs = islands.groupBy("reviewer_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.max("week_end").alias("run_end")
    )
    return runs.groupBy("reviewer_id").agg(
        F.sum("length").alias("qualifying_weeks"),
        F.max("length").alias("longest_streak"),
        F.max_by("run_end", F.struct("length", "run_end")).alias("streak_end"),
    )


def report_restatement(reviews: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Per report date, reviews of its week that the report (run at the end of that
    day) could not see because they were logged later, with their points; ``restate``
    marks the reports to render again."""
    per_days = (
        base.distinct_reviews(reviews, "reviewed_at", "logged_at", "points")
        .groupBy(P.day_of("reviewed_at").alias("review_day"), P.day_of("logged_at").alias("logged_day"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("points").alias("points"))
    )
    dates = report_dates.select("as_of")
    wd = base.broadcast_if_small(base.week_days(dates))
    # seen when logged_at < as_of + 1 day 00:00, i.e. logged on or before as_of
    late = F.col("logged_day") > F.col("as_of")
    agg = per_days.join(wd, "review_day").groupBy("as_of").agg(
        F.sum("reviews").alias("week_reviews"),
        F.sum(F.when(~late, F.col("reviews")).otherwise(F.lit(0))).alias("seen_reviews"),
        F.sum(F.when(late, F.col("points"))).alias("late_points"),
    )
    out = dates.join(agg, "as_of", "left")
    week = F.coalesce("week_reviews", F.lit(0)).cast("bigint")
    seen = F.coalesce("seen_reviews", F.lit(0)).cast("bigint")
    return out.select(
        "as_of",
        week.alias("week_reviews"),
        seen.alias("seen_reviews"),
        (week - seen).alias("late_reviews"),
        F.coalesce("late_points", F.lit(0)).cast("bigint").alias("late_points"),
        (week - seen > 0).alias("restate"),
    )


def review_enriched(reviews: DataFrame, reviewers: DataFrame, addons: DataFrame) -> DataFrame:
    """One row per distinct review with reviewer and add-on details and the report's
    labels.  Lookups are left joins on unique keys, so rows are never dropped or
    multiplied; hot reviewers and add-ons are joined through a broadcast of their own
    dimension rows (``base.lookup_join``)."""
    r = base.distinct_reviews(reviews, "reviewed_at", "reviewer_id", "addon_id", "risk", "points")
    r = base.lookup_join(
        r, reviewers.select("reviewer_id", F.col("name").alias("reviewer_name"), "is_staff"), "reviewer_id"
    )
    r = base.lookup_join(r, addons.select("addon_id", F.col("name").alias("addon_name"), "addon_type"), "addon_id")
    return r.select(
        "review_id",
        "reviewed_at",
        "reviewer_id",
        "reviewer_name",
        labels.reviewer_group("is_staff").alias("reviewer_group"),
        "addon_id",
        "addon_name",
        "addon_type",
        "risk",
        "points",
        labels.risk_category("risk").alias("risk_category"),
    )


def reviewer_quarter_leaderboard(rollup: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Per calendar quarter with activity and per known reviewer id: reviews, points,
    rank by points (ties share a rank, null points last) and the reviewer's share of
    the quarter's points, for recognition posts.  Ranks come from per-value counts, so
    no window spans a whole quarter."""
    per = base.rollup_totals(
        rollup.where(F.col("reviewer_id").isNotNull()).withColumn("quarter_start", P.quarter_start("review_day")),
        "quarter_start",
        "reviewer_id",
    )
    totals = per.groupBy("quarter_start").agg(F.sum("points").alias("quarter_points"))
    ranked = ordering.add_rank_desc(per.select("quarter_start", "reviewer_id", "reviews", "points"), ["quarter_start"], "points", "points_rank")
    out = ranked.join(base.broadcast_if_small(totals), "quarter_start").join(
        reviewers.select("reviewer_id", "name", "is_staff"), "reviewer_id", "left"
    )
    share = F.when(F.col("quarter_points") > 0, F.coalesce(F.col("points"), F.lit(0)).cast("double") / F.col("quarter_points"))
    return out.select(
        "quarter_start",
        "reviewer_id",
        "name",
        "is_staff",
        "reviews",
        "points",
        "points_rank",
        share.alias("points_share"),
    )
