"""How long new reviewers keep reviewing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.functions import labels
from revtally.functions import periods as P


def reviewer_retention(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Per quarter in which reviewers were first active, reviewer group and later quarter: how many
    of them there are, how many reviewed in that quarter, and their share.

    Quarters run from a cohort's own to the one of the latest review, including those in which
    none of its reviewers was active.  Reviews without a reviewer belong to no cohort.  The log is
    reduced to one row per reviewer and quarter before it is shuffled, so neither repeated
    deliveries nor a reviewer with a large share of the log weigh on later steps."""
    active = reviews.where(F.col("reviewer_id").isNotNull()).select("reviewer_id", P.quarter_start(P.day_of("reviewed_at")).alias("quarter_start")).distinct()
    known = active.groupBy("reviewer_id").agg(F.collect_set("quarter_start").alias("quarters")).join(
        reviewers.select("reviewer_id", "is_staff"), "reviewer_id", "left"
    )
    keys = ["cohort_start", "reviewer_group"]
    per_quarter = (
        known.select(F.array_min("quarters").alias("cohort_start"), labels.reviewer_group().alias("reviewer_group"), F.explode("quarters").alias("quarter_start"))
        .groupBy(*keys, "quarter_start")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    last = reviews.select(P.quarter_start(P.day_of(F.max("reviewed_at")))).scalar()
    sizes = per_quarter.where(F.col("quarter_start") == F.col("cohort_start")).select(*keys, F.col("active").alias("cohort_size"), last.alias("last"))
    followed = sizes.select(*keys, "cohort_size", F.explode(F.expr("sequence(cohort_start, last, interval 3 months)")).alias("quarter_start"))
    count = F.coalesce("active", F.lit(0)).cast("bigint")
    return followed.join(per_quarter, [*keys, "quarter_start"], "left").select(
        *keys, "quarter_start", "cohort_size", count.alias("active"), (count.cast("double") / F.col("cohort_size")).alias("retention")
    )
