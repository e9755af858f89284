"""The queue of submitted add-on versions: how long each waits for its first review.

A review belongs to a version when add-on and version text are equal and it came at or after
the submission.  ``first_reviews`` finds each version's first one in a single ordered pass over
submissions and reviews together, so no range join compares them pair by pair.  The figures per
report date are then running sums over days, and no version is copied for each date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtally.functions import periods as P
from revtally.operators import base, ordering

# Quantiles of the wait as (column, numerator, denominator).
WAIT_QUANTILES = (("median_hours", 1, 2), ("p90_hours", 9, 10))
HOUR = 3_600_000_000  # microseconds


def first_reviews(versions: DataFrame, reviews: DataFrame) -> DataFrame:
    """``versions`` with ``first_review_at``, null where no review followed the submission.

    Per add-on and version text, submissions and reviews are read from the latest to the
    earliest; the review read last is then the first one after a submission.  Repeated
    deliveries and reviews of one moment are merged before the shuffle."""
    columns = [F.col(c) for c in versions.columns]
    named = F.col("addon_id").isNotNull() & F.col("version").isNotNull()
    keyed = versions.where(named).select(
        "addon_id", "version", F.col("submitted_at").alias("at"), F.struct(*columns).alias("submitted")
    )
    moments = reviews.where(named).select("addon_id", "version", F.col("reviewed_at").alias("at")).distinct()
    # at equal times the review comes first, since it counts for the submission
    backwards = Window.partitionBy("addon_id", "version").orderBy(F.desc("at"), F.col("submitted").isNotNull())
    reviewed_at = F.when(F.col("submitted").isNull(), F.col("at"))
    events = keyed.unionByName(moments, allowMissingColumns=True)
    found = events.select(
        "submitted", F.min(reviewed_at).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("first_review_at")
    ).where(F.col("submitted").isNotNull())
    unnamed = versions.where(~named).withColumn("first_review_at", F.lit(None).cast("timestamp_ntz"))
    return found.select("submitted.*", "first_review_at").unionByName(unnamed)


def _microseconds(start: str, end: str) -> Column:
    seconds = (F.col(end) - F.col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def review_turnaround(versions: DataFrame, reviews: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Per report date and channel, the versions first reviewed in the week, with the mean and
    exact quantiles of their wait in hours.

    Equal waits are counted together.  A quantile is looked up in two steps: counts per whole
    hour tell in which hour it lies, and only the waits of that hour are put in order."""
    waits = first_reviews(versions, reviews).where(F.col("first_review_at").isNotNull())
    week = base.broadcast_if_small(base.week_days(report_dates.select("as_of")))
    # null channels are a group of their own; the flag keeps them apart in equality joins
    group = ["as_of", "channel", "unnamed"]
    per_wait = (
        waits.select("channel", P.day_of("first_review_at").alias("review_day"), _microseconds("submitted_at", "first_review_at").alias("wait"))
        .groupBy("channel", "review_day", "wait").agg(F.count("*").alias("n"))
        .join(week, "review_day").groupBy("as_of", "channel", "wait").agg(F.sum("n").alias("n"))
        .select("as_of", F.coalesce("channel", F.lit("")).alias("channel"), F.col("channel").isNull().alias("unnamed"),
                F.floor(F.col("wait") / HOUR).alias("hour"), "wait", "n")
    )
    per_hour = per_wait.groupBy(*group, "hour").agg(F.sum("n").alias("n"), F.sum(F.col("wait").cast("decimal(38,0)") * F.col("n")).alias("waited"))
    whole = Window.partitionBy(*group)
    running = whole.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = per_hour.select(
        *group, "hour", "n", F.sum("n").over(running).alias("upto"), F.sum("n").over(whole).alias("versions"), F.sum("waited").over(whole).alias("waited")
    )
    # place of each quantile in the order of waits, and its place within its hour
    places = F.array(*[
        F.struct(F.lit(name).alias("name"), F.floor((F.col("versions") * num + den - 1) / den).alias("place")) for name, num, den in WAIT_QUANTILES
    ])
    wanted = hours.withColumn("q", F.explode(places)).where(
        (F.col("q.place") <= F.col("upto")) & (F.col("q.place") > F.col("upto") - F.col("n"))
    ).select(*group, "hour", "versions", "waited", "q.name", (F.col("q.place") - F.col("upto") + F.col("n")).alias("place"))
    within = Window.partitionBy(*group, "hour").orderBy("wait").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = per_wait.join(wanted.select(*group, "hour").distinct(), [*group, "hour"], "left_semi").withColumn("upto", F.sum("n").over(within))
    found = wanted.join(ordered.select(*group, "hour", "wait", "upto"), [*group, "hour"]).where(F.col("upto") >= F.col("place"))
    return found.groupBy(*group).agg(
        F.first("versions").alias("versions"),
        (F.first("waited").cast("double") / F.first("versions") / HOUR).alias("avg_hours"),
        *[(F.min(F.when(F.col("name") == name, F.col("wait"))) / HOUR).alias(name) for name, _, _ in WAIT_QUANTILES],
    ).select("as_of", F.when(~F.col("unnamed"), F.col("channel")).alias("channel"), "versions", "avg_hours", "median_hours", "p90_hours")


def _dates_array(report_dates: DataFrame) -> Column:
    """All report dates as one array, looked up once by the plan itself."""
    return report_dates.select(F.array_sort(F.collect_set("as_of"))).scalar()


def review_queue_backlog(versions: DataFrame, reviews: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Per report date and channel, the versions still waiting for a first review, those waiting
    for more than a week, and the earliest submission among them.

    A version joins the queue on the day after its submission and leaves it on the day after its
    first review.  Both are summed per channel and day; the sums up to a report date give its
    queue.  The earliest submission is the smallest among versions that leave later."""
    far = F.lit("9999-12-31").cast("date")
    spans = first_reviews(versions, reviews).groupBy(
        "channel", P.day_of("submitted_at").alias("day"), P.day_of("first_review_at").alias("reviewed")
    ).agg(F.count("*").alias("n"), F.min("submitted_at").alias("oldest")).select(
        "channel", "n", "oldest", F.date_add("day", 1).alias("joins"), F.date_add("day", 8).alias("late"),
        F.coalesce(F.date_add("reviewed", 1), far).alias("leaves"))
    none = F.lit(0).cast("bigint")
    turns_late = F.when(F.col("late") < F.col("leaves"), F.col("n")).otherwise(none)

    def event(day: str, waiting: Column, over_week: Column, oldest: Column) -> Column:
        return F.struct(F.col(day).alias("day"), waiting.alias("waiting"), over_week.alias("over_week"), oldest.alias("oldest"))

    no_time = F.lit(None).cast("timestamp_ntz")
    events = spans.select("channel", F.explode(F.array(
        event("joins", F.col("n"), none, no_time),
        event("late", none, turns_late, no_time),
        event("leaves", -F.col("n"), -turns_late, F.col("oldest")),
    )).alias("e")).groupBy("channel", "e.day").agg(
        F.sum("e.waiting").alias("waiting"), F.sum("e.over_week").alias("over_week"), F.min("e.oldest").alias("oldest"))
    asked = events.select("channel").distinct().select("channel", F.explode(_dates_array(report_dates)).alias("day"), F.lit(True).alias("asked"))
    both = events.unionByName(asked, allowMissingColumns=True)
    upto = Window.partitionBy("channel").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # versions that leave on the date itself no longer wait, so its row is read before theirs
    after = Window.partitionBy("channel").orderBy(F.desc("day"), F.col("asked").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select(
        F.col("day").alias("as_of"), "channel", "asked", F.sum("waiting").over(upto).alias("waiting"),
        F.sum("over_week").over(upto).alias("waiting_over_week"), F.min("oldest").over(after).alias("oldest_submitted_at"),
    ).where(F.col("asked") & (F.col("waiting") > 0)).drop("asked")


def review_worklist(versions: DataFrame, reviews: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Every version that waits for a first review at each report date, riskiest add-ons first.

    An add-on's risk at a date is the one found by its latest scored review before it.  Reviews
    are reduced to one per add-on and day, then carried forward to the dates that need them."""
    day, reviewed = P.day_of("submitted_at"), P.day_of("first_review_at")
    waiting = first_reviews(versions, reviews).withColumn("dates", _dates_array(report_dates)).select(
        "version_id", "addon_id", "version", "channel", "submitted_at",
        F.explode(F.filter("dates", lambda d: (d > day) & (reviewed.isNull() | (d <= reviewed)))).alias("as_of"))
    scored = reviews.where(F.col("risk").isNotNull()).groupBy("addon_id", P.day_of("reviewed_at").alias("day")).agg(
        F.max_by("risk", F.struct("reviewed_at", "review_id")).alias("risk"))
    asked = waiting.select("addon_id", F.col("as_of").alias("day"), F.lit(True).alias("asked")).distinct()
    # a review of the report date itself is too late for it, so the date is read before that day
    before = Window.partitionBy("addon_id").orderBy("day", F.col("asked").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risks = scored.unionByName(asked, allowMissingColumns=True).select(
        "addon_id", F.col("day").alias("as_of"), "asked", F.last("risk", ignorenulls=True).over(before).alias("last_risk")
    ).where("asked").drop("asked")
    listed = waiting.join(risks, ["addon_id", "as_of"], "left").select(
        "*", F.col("last_risk").isNull().alias("unscored"), F.coalesce(-F.col("last_risk"), F.lit(0)).alias("order_risk"), day.alias("day"))
    placed = ordering.add_positions(listed, ["as_of"], ["unscored", "order_risk", "day"], ["submitted_at", "version_id"], "position")
    return placed.select("as_of", F.col("position").cast("bigint").alias("position"), "version_id", "addon_id", "version", "channel", "submitted_at", "last_risk")
