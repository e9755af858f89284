"""Shared building blocks: deduplicated reviews, the daily rollup, period-to-day maps
and joins that stay balanced when one key carries a large share of the rows.

Scale notes.  The review log is the only large input.  It is deduplicated with one
shuffle on ``review_id`` (uniform, so a hot reviewer or add-on does not skew it) and
then reduced per (day, reviewer, risk category) with map-side partial aggregation,
which turns even a reviewer holding a third of all rows into a handful of rows per
day.  Report periods are mapped to days in a small table whose size is checked
before it is broadcast; beyond the limit the join falls back to a shuffle join.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtally.functions import labels
from revtally.functions import periods as P

# Largest small side, in rows, that is broadcast after its size has been checked.
BROADCAST_MAX_ROWS = 2_000_000
# A key is hot when it carries at least this share of the rows of a join's large side,
# so there are at most 1 / HOT_KEY_SHARE hot keys.
HOT_KEY_SHARE = 0.001


def distinct_reviews(reviews: DataFrame, *columns: str, distinct: bool = False) -> DataFrame:
    """One row per ``review_id``.  Repeated deliveries are identical copies, so any
    copy stands for the review.  Only the named columns travel through the shuffle;
    with ``distinct`` the caller says that ``reviews`` holds one row per review already, as
    the clean review table does, and nothing is shuffled."""
    cols = list(dict.fromkeys(("review_id",) + columns)) if columns else reviews.columns
    projected = reviews.select(*cols)
    if distinct:
        return projected
    return projected.dropDuplicates(["review_id"])


def within_days(reviews: DataFrame, first_day, end_day) -> DataFrame:
    """Reviews with reviewed_at in [first_day 00:00, end_day 00:00), for periods known on
    the driver.  The bounds are TIMESTAMP_NTZ literals, so the filter reaches the
    Parquet scan and row groups outside the range are skipped."""
    lo = F.lit(f"{first_day.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{end_day.isoformat()} 00:00:00").cast("timestamp_ntz")
    return reviews.where((F.col("reviewed_at") >= lo) & (F.col("reviewed_at") < hi))


def report_span(dates: list) -> tuple:
    """[first day, end day) covering the weeks and whole quarters of report dates."""
    first = min(min(d - datetime.timedelta(days=P.WEEK_DAYS), d.replace(month=3 * ((d.month - 1) // 3) + 1, day=1)) for d in dates)
    ends = []
    for d in dates:
        q_month = 3 * ((d.month - 1) // 3) + 1
        nxt = datetime.date(d.year + (q_month + 3 > 12), (q_month + 3 - 1) % 12 + 1, 1)
        ends.append(max(d, nxt))
    return first, max(ends)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Larger inputs are returned as they are and joined by shuffle (or broadcast later by
    adaptive execution if their runtime size allows)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def daily_rollup(reviews: DataFrame, bands=labels.RISK_BANDS, by_logged_day: bool = False, distinct: bool = False) -> DataFrame:
    """Sums and counts per (review_day, reviewer_id, risk_category) over distinct
    reviews: ``reviews``, ``points`` (null when all null), ``risk_total`` (exact
    DECIMAL(22,2), null when no score), ``risk_scored``.  Summing any column over the
    days of a period gives that period's figures exactly.

    With ``by_logged_day`` the rows are also split by the day each review reached the
    log, so a period can be summed as a report run on a given day saw it."""
    cols = ["reviewer_id", "reviewed_at", "risk", "points"] + (["logged_at"] if by_logged_day else [])
    r = distinct_reviews(reviews, *cols, distinct=distinct)
    keys = [
        P.day_of("reviewed_at").alias("review_day"),
        F.col("reviewer_id"),
        labels.risk_category("risk", bands).alias("risk_category"),
    ] + ([P.day_of("logged_at").alias("logged_day")] if by_logged_day else [])
    return r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("points").alias("points"),
        F.sum("risk").cast("decimal(22,2)").alias("risk_total"),
        F.count("risk").alias("risk_scored"),
    )


def rollup_totals(df: DataFrame, *keys) -> DataFrame:
    """Re-aggregate rollup rows to coarser keys."""
    return df.groupBy(*keys).agg(
        F.sum("reviews").alias("reviews"),
        F.sum("points").alias("points"),
        F.sum("risk_total").cast("decimal(22,2)").alias("risk_total"),
        F.sum("risk_scored").alias("risk_scored"),
    )


def join_days(rollup: DataFrame, day_map: DataFrame, visible_days: int | None = None) -> DataFrame:
    """Attach report dates to rollup rows through an (as_of, review_day) map.  With
    ``visible_days`` only reviews logged before as_of + visible_days 00:00 count (the
    rollup must carry ``logged_day``)."""
    j = rollup.join(day_map, "review_day")
    if visible_days is not None:
        j = j.where(F.col("logged_day") < F.date_add("as_of", visible_days))
    return j


def week_days(report_dates: DataFrame, days: int = P.WEEK_DAYS) -> DataFrame:
    """(as_of, review_day) for the days of each report week: as_of - days .. as_of - 1."""
    return report_dates.select(
        "as_of", F.explode(F.sequence(P.week_start("as_of", days), F.date_sub("as_of", 1))).alias("review_day")
    )


def quarter_days(report_dates: DataFrame) -> DataFrame:
    """(as_of, review_day) for every day of the calendar quarter holding each as_of."""
    return report_dates.select(
        "as_of", F.explode(F.sequence(P.quarter_start("as_of"), P.quarter_end("as_of"))).alias("review_day")
    )


def quarter_to_date_days(report_dates: DataFrame) -> DataFrame:
    """(as_of, review_day) for the days from the quarter's first day to as_of - 1."""
    return report_dates.select(
        "as_of", F.explode(F.sequence(P.quarter_start("as_of"), F.date_sub("as_of", 1))).alias("review_day")
    ).where((F.col("review_day") < F.col("as_of")) & (F.col("review_day") >= P.quarter_start("as_of")))


def quarter_to_date_segments(report_dates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each quarter at its report dates so that quarter-to-date sums need no
    per-date copy of every day.

    Returns ``day_map`` (segment_end, review_day): each day before a report date in the
    same quarter belongs to exactly one segment ``[previous report date or quarter
    start, segment_end)``; and ``pairs`` (as_of, segment_end): the segments that make up
    ``[quarter start, as_of)``.  Both are bounded by the report dates, not by the data.
    """
    d = report_dates.select("as_of", P.quarter_start("as_of").alias("qs"))
    w = Window.partitionBy("qs").orderBy("as_of")
    seg = d.withColumn("seg_start", F.coalesce(F.lag("as_of").over(w), F.col("qs")))
    day_map = seg.where(F.col("as_of") > F.col("seg_start")).select(
        F.col("as_of").alias("segment_end"),
        F.explode(F.sequence("seg_start", F.date_sub("as_of", 1))).alias("review_day"),
    )
    a = d.alias("a")
    s = d.alias("s")
    pairs = a.join(s, (F.col("a.qs") == F.col("s.qs")) & (F.col("s.as_of") <= F.col("a.as_of"))).select(
        F.col("a.as_of").alias("as_of"), F.col("s.as_of").alias("segment_end")
    )
    return day_map, pairs


def hot_keys(facts: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of the non-null rows of ``facts``.

    There can be at most ``1 / share`` of them, so the result is safe to broadcast
    whatever the size of ``facts``.  The total comes from the same per-key counts."""
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= total * F.lit(share)).select(key)


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join dimension columns onto fact rows by ``key`` without skew.

    ``dim`` must be unique in ``key``.  A dimension of checked small size is broadcast.
    Otherwise fact rows of hot keys are joined against a broadcast of just those
    dimension rows, and all other rows by an ordinary shuffle join, so no task
    receives a hot key's rows whole."""
    n = dim.limit(max_rows + 1).count()
    if n <= max_rows:
        return facts.join(F.broadcast(dim), key, "left")
    hot = F.broadcast(hot_keys(facts, key))
    hot_dim = F.broadcast(dim.join(hot, key, "left_semi"))
    keyed = facts.where(F.col(key).isNotNull())
    hot_part = keyed.join(hot, key, "left_semi").join(hot_dim, key, "left")
    cold_part = keyed.join(hot, key, "left_anti").join(dim, key, "left")
    return hot_part.unionByName(cold_part).unionByName(facts.where(F.col(key).isNull()), allowMissingColumns=True)


def reviewer_flags(reviewers: DataFrame) -> DataFrame:
    return reviewers.select("reviewer_id", "is_staff")


def with_reviewer_group(df: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Add ``reviewer_group`` (Staff, Volunteers, Unknown) to already aggregated rows."""
    return df.join(reviewer_flags(reviewers), "reviewer_id", "left").withColumn(
        "reviewer_group", labels.reviewer_group("is_staff")
    )


def mean_of(total: Column, count: Column) -> Column:
    """total / count as DOUBLE, null when count is 0 or null."""
    return F.when(count > 0, total.cast("double") / count)
