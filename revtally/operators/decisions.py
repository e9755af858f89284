"""Decisions on add-on versions and how they follow each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtally.operators import base

APPROVALS = ("approve", "auto_approve", "confirm_auto_approved")
REJECTIONS = ("reject", "reject_multiple", "disable")


def overturned_approvals(reviews: DataFrame) -> DataFrame:
    """Approvals that the next decision on the same add-on version reversed, with both reviewers.

    Actions are read without regard to case or blanks around them; comments and requests are no
    decisions.  Only decisions travel, and each version's are read once, in order of time."""
    action = F.lower(F.trim("action"))
    decided = reviews.where(action.isin(*APPROVALS, *REJECTIONS) & F.col("version").isNotNull())
    decisions = base.distinct_reviews(decided, "addon_id", "version", "reviewer_id", "reviewed_at", "action").select(
        "review_id", "addon_id", "version", "reviewer_id", "reviewed_at", action.isin(*REJECTIONS).alias("rejects"))
    order = Window.partitionBy("addon_id", "version").orderBy("reviewed_at", "review_id")
    following = F.lead(F.struct("rejects", "review_id", "reviewer_id", "reviewed_at")).over(order)
    return decisions.withColumn("next", following).where(~F.col("rejects") & F.col("next.rejects")).select(
        "review_id", "addon_id", "version", "reviewer_id", "reviewed_at",
        F.col("next.review_id").alias("rejection_id"), F.col("next.reviewer_id").alias("rejected_by"), F.col("next.reviewed_at").alias("rejected_at"))
