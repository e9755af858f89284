"""What late reviews changed in reports that were already published.

The report of a date ran at the end of that day, so it saw the reviews logged by then.  Restated,
it holds every review made by then, however late it was logged.  Both states are summed side by
side from the same daily rollup, which tells on which day a review was made and logged, and only
rows with late reviews are turned into cells and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally.functions import labels
from revtally.operators import base, sections
from revtally.plans import render

FIGURES = ("reviews", "points", "risk_total", "risk_scored")
SEEN = "seen_"  # prefix of the published state's figures


def _both_states(rollup: DataFrame, days: DataFrame, *keys: str) -> DataFrame:
    """Totals of the days by ``keys`` as restated, and as seen by a run at the end of the date."""
    seen = F.col("logged_day") <= F.col("as_of")
    return rollup.join(base.broadcast_if_small(days), "review_day").groupBy("as_of", *keys).agg(
        *[_total(F.col(c), c) for c in FIGURES], *[_total(F.when(seen, F.col(c)), c).alias(SEEN + c) for c in FIGURES])


def _summed(both: DataFrame, *keys: str) -> DataFrame:
    return both.groupBy("as_of", *keys).agg(*[_total(F.col(p + c), c).alias(p + c) for p in ("", SEEN) for c in FIGURES])


def _total(values: Column, figure: str) -> Column:
    total = F.sum(values)
    return (total.cast("decimal(22,2)") if figure == "risk_total" else total).alias(figure)


def _with_late(both: DataFrame) -> DataFrame:
    return both.where(F.col("reviews") > F.coalesce(SEEN + "reviews", F.lit(0)))


def _changes(rows: DataFrame, section: int, key: str, cells, published: Column) -> DataFrame:
    """Rows of one section with both states' cells; ``published`` says whether the row was there before."""
    return rows.select(
        "as_of", F.lit(section).alias("section"), F.col(key).cast("string").alias("row_key"),
        F.when(published, F.lit("changed")).otherwise(F.lit("added")).alias("change"),
        F.when(published, cells(SEEN)).alias("published_cells"), cells().alias("restated_cells"))


def weekly_report_diff(reviews: DataFrame, reviewers: DataFrame, report_dates: DataFrame) -> DataFrame:
    """(as_of, section, row_key, change, published_cells, restated_cells) of the section rows that
    late reviews changed or added.  Rows are matched by reviewer, reviewer group or risk category."""
    rollup = base.daily_rollup(reviews, by_logged_day=True)
    dates = report_dates.select("as_of")
    week = base.with_reviewer_group(_both_states(rollup, base.week_days(dates), "reviewer_id", "risk_category"), reviewers)
    quarter = _both_states(
        rollup.where(F.col("reviewer_id").isNotNull()), base.quarter_days(dates).where(F.col("review_day") <= F.col("as_of")), "reviewer_id")
    least, seen = sections.MIN_WEEKLY_REVIEWS, F.coalesce(SEEN + "reviews", F.lit(0))

    weekly = _with_late(_summed(week.where(F.col("reviewer_id").isNotNull()), "reviewer_id")).where(F.col("reviews") >= least)
    weekly = weekly.join(reviewers.select("reviewer_id", "name", "is_staff"), "reviewer_id", "left")
    volunteer = F.col("reviewer_group") == labels.VOLUNTEERS
    risk = week.groupBy("as_of", "risk_category").agg(*[
        F.coalesce(F.sum(F.when(who, F.col(p + "reviews"))), F.lit(0)).alias(p + name)
        for p in ("", SEEN) for name, who in (("all_reviewers", F.lit(True)), ("volunteers", volunteer))])
    quarterly = _with_late(quarter).join(reviewers.select("reviewer_id", "name"), "reviewer_id", "left")
    rows = [
        _changes(weekly, render.WEEKLY, "reviewer_id", render.weekly_cells, seen >= least),
        _changes(_with_late(_summed(week, "reviewer_group")), render.RATIO, "reviewer_group", render.ratio_cells, seen > 0),
        _changes(risk, render.RISK, "risk_category", render.risk_cells, F.lit(True)),
        _changes(quarterly, render.QUARTERLY, "reviewer_id", render.quarterly_cells, seen > 0),
    ]
    every = rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])
    return every.where(F.col("published_cells").isNull() | (F.col("published_cells") != F.col("restated_cells")))
