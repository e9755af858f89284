"""The daily rollup kept as a table partitioned by review day, rebuilt incrementally.

Each day's distinct reviews get a fingerprint (count and the sum of a 64-bit hash of
every column).  A refresh compares the fingerprints with those stored at the last
refresh and rebuilds only the days whose fingerprint changed, replacing just those
partitions; days that lost all their reviews are rebuilt empty.  Late deliveries
that land on old days therefore touch only those days.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtally import schemas
from revtally.functions import periods as P
from revtally.operators import base
from revtally.session import reliable_checkpoint

_FINGERPRINT_SCHEMA = T.StructType(
    [
        T.StructField("review_day", T.DateType()),
        T.StructField("reviews", T.LongType()),
        T.StructField("row_hash_sum", T.DecimalType(38, 0)),
    ]
)


def day_fingerprints(reviews: DataFrame) -> DataFrame:
    # Hash each row before deduplicating, so only (id, day, hash) is shuffled.  A hash skips
    # nulls, so which columns are null is hashed too.  Only what the rollup uses is read.
    used = [F.col(c) for c in ("review_id", "reviewer_id", "reviewed_at", "risk", "points")]
    hashed = reviews.select(
        "review_id",
        P.day_of("reviewed_at").alias("review_day"),
        F.xxhash64(*used, *[c.isNull() for c in used]).cast("decimal(38,0)").alias("h"),
    )
    r = hashed.dropDuplicates(["review_id"])
    return r.groupBy("review_day").agg(F.count(F.lit(1)).alias("reviews"), F.sum("h").cast("decimal(38,0)").alias("row_hash_sum"))


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def refresh_rollup_table(spark: SparkSession, reviews: DataFrame, table_path: str) -> list:
    """Bring the rollup table at ``table_path`` up to date with ``reviews``; returns the
    rebuilt days.  Fingerprints live in ``<table_path>/_fingerprints``."""
    fp_path = os.path.join(table_path, "_fingerprints")
    current = reliable_checkpoint(day_fingerprints(reviews))
    if _exists(spark, fp_path):
        stored = spark.read.schema(_FINGERPRINT_SCHEMA).parquet(fp_path)
        changed = current.alias("c").join(stored.alias("s"), "review_day", "full_outer").where(
            ~F.col("c.reviews").eqNullSafe(F.col("s.reviews")) | ~F.col("c.row_hash_sum").eqNullSafe(F.col("s.row_hash_sum"))
        ).select("review_day")
    else:
        changed = current.select("review_day")
    # the changed days steer the rebuild; one small row per day
    days = sorted(r.review_day for r in changed.collect())
    if days:
        day = P.day_of("reviewed_at")
        part = reviews.where(day.isin(days))
        rollup = base.daily_rollup(part)
        present = {r.review_day for r in current.select("review_day").collect()}
        gone = [d for d in days if d not in present]
        if gone:
            # a day without reviews any more keeps no rows: write its partition empty
            rollup = rollup.unionByName(
                spark.createDataFrame([(d,) for d in gone], "review_day date").select(
                    "review_day",
                    F.lit(None).cast("bigint").alias("reviewer_id"),
                    F.lit(None).cast("string").alias("risk_category"),
                    F.lit(0).cast("bigint").alias("reviews"),
                    F.lit(None).cast("bigint").alias("points"),
                    F.lit(None).cast("decimal(22,2)").alias("risk_total"),
                    F.lit(0).cast("bigint").alias("risk_scored"),
                )
            )
        rollup.hint("rebalance", "review_day").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("review_day").parquet(os.path.join(table_path, "data"))
    current.write.mode("overwrite").parquet(fp_path)
    return days


def read_rollup_table(spark: SparkSession, table_path: str) -> DataFrame:
    df = spark.read.parquet(os.path.join(table_path, "data"))
    return df.where(F.col("reviews") > 0).select(
        F.col("review_day").cast("date").alias("review_day"),
        "reviewer_id",
        "risk_category",
        "reviews",
        "points",
        "risk_total",
        "risk_scored",
    )
