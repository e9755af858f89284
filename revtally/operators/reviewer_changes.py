"""Reviewer changes: merging the change feed into the reviewer table, the full
version history, and staff flags as they stood at review time.

The feed orders changes by ``changed_at`` and then ``update_id``; among changes of
one reviewer at the same instant only the last one counts.  Repeated deliveries
carry new update ids but equal content, so they change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtally.functions import labels
from revtally.functions import periods as P
from revtally.operators import base, sections

UPSERT = "upsert"
DELETE = "delete"

# Merge state: the public reviewer columns plus what a later, out-of-order batch
# needs to decide whether its change is newer (the order key of the change that
# decided the row) and the snapshot values an upsert keeps.
STATE_SCHEMA = T.StructType(
    [
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_staff", T.BooleanType()),
        T.StructField("snapshot_email", T.StringType()),
        T.StructField("snapshot_created_at", T.TimestampNTZType()),
        T.StructField("in_snapshot", T.BooleanType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("update_id", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)


BUCKETS = 64
_MANIFEST_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("version", T.IntegerType())])


def counted_changes(updates: DataFrame) -> DataFrame:
    """The last change per (reviewer_id, changed_at), by update_id."""
    return updates.groupBy("reviewer_id", "changed_at").agg(
        F.max_by(F.struct("update_id", "op", "name", "is_staff"), F.col("update_id")).alias("c")
    ).select("reviewer_id", "changed_at", "c.update_id", "c.op", "c.name", "c.is_staff")


def initial_state(reviewers: DataFrame) -> DataFrame:
    """Merge state of a reviewer snapshot with no change applied."""
    return reviewers.select(
        "reviewer_id",
        "name",
        "is_staff",
        F.col("email").alias("snapshot_email"),
        F.col("created_at").alias("snapshot_created_at"),
        F.lit(True).alias("in_snapshot"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(False).alias("deleted"),
    )


def merge_changes(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a batch of changes to merge state.  A change wins only when its
    (changed_at, update_id) is later than the one that decided the row, so batches
    may arrive in any order and replaying a batch changes nothing."""
    last = updates.groupBy("reviewer_id").agg(
        F.max_by(F.struct("changed_at", "update_id", "op", "name", "is_staff"), F.struct("changed_at", "update_id")).alias("c")
    )
    s = state.alias("s")
    j = s.join(last.alias("n"), "reviewer_id", "full_outer")
    newer = F.col("c").isNotNull() & (
        F.col("s.changed_at").isNull()
        & F.col("s.update_id").isNull()
        | (F.struct(F.col("c.changed_at"), F.col("c.update_id")) > F.struct(F.col("s.changed_at"), F.col("s.update_id")))
    )

    def pick(new, old):
        return F.when(newer, new).otherwise(old)

    return j.select(
        "reviewer_id",
        pick(F.col("c.name"), F.col("s.name")).alias("name"),
        pick(F.col("c.is_staff"), F.col("s.is_staff")).alias("is_staff"),
        F.col("s.snapshot_email").alias("snapshot_email"),
        F.col("s.snapshot_created_at").alias("snapshot_created_at"),
        F.coalesce(F.col("s.in_snapshot"), F.lit(False)).alias("in_snapshot"),
        pick(F.col("c.changed_at"), F.col("s.changed_at")).alias("changed_at"),
        pick(F.col("c.update_id"), F.col("s.update_id")).alias("update_id"),
        pick(F.col("c.op") == DELETE, F.col("s.deleted")).alias("deleted"),
    )


def state_to_reviewers(state: DataFrame) -> DataFrame:
    """The reviewer table a merge state stands for: deleted reviewers absent, email and
    created_at from the snapshot, or null email and the deciding change's time for
    reviewers that only the feed knows."""
    return state.where(~F.col("deleted")).select(
        "reviewer_id",
        "name",
        F.when(F.col("in_snapshot"), F.col("snapshot_email")).alias("email"),
        "is_staff",
        F.when(F.col("in_snapshot"), F.col("snapshot_created_at")).otherwise(F.col("changed_at")).alias("created_at"),
    )


def reviewer_upsert(reviewers: DataFrame, updates: DataFrame) -> DataFrame:
    """The reviewer table after applying every change of the feed."""
    return state_to_reviewers(merge_changes(initial_state(reviewers), updates))


def _path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _manifest(spark: SparkSession, state_path: str) -> tuple[int, dict[int, int]]:
    """Number of the newest complete manifest (0 if there is none) and the version of each bucket."""
    folder = f"{state_path}/manifests"
    if not _path_exists(spark, folder):
        return 0, {}
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    names = [f.getPath().getName() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    complete = [int(n[1:]) for n in names if n[:1] == "v" and _path_exists(spark, f"{folder}/{n}/_SUCCESS")]
    if not complete:
        return 0, {}
    # one row per bucket
    return max(complete), {r.bucket: r.version for r in spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/v{max(complete)}").collect()}


def _read_buckets(spark: SparkSession, state_path: str, held: dict[int, int]) -> DataFrame:
    folders = [f"{state_path}/data/version={version}/bucket={bucket}" for bucket, version in held.items()]
    return spark.read.schema(STATE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], STATE_SCHEMA)


def apply_changes_in_place(spark: SparkSession, state_path: str, updates: DataFrame, reviewers: DataFrame | None = None) -> None:
    """Merge ``updates`` into the merge-state table at ``state_path``, creating it from
    ``reviewers`` the first time.

    Reviewers are dealt into buckets by a hash of their id.  A merge reads and writes only the
    buckets that its changes touch, in a version of its own.  A manifest then names the version of
    every bucket, and readers follow the newest complete one, so a stop at any point loses
    nothing.  Versions that no manifest in use names can be left to the folder's retention."""
    latest, held = _manifest(spark, state_path)
    bucket = F.pmod(F.xxhash64("reviewer_id"), F.lit(BUCKETS)).cast("int")
    if latest:
        touched = [r[0] for r in updates.select(bucket).distinct().collect()]  # at most BUCKETS numbers
        if not touched:
            return
        state = _read_buckets(spark, state_path, {b: held[b] for b in touched if b in held})
    else:
        state = initial_state(reviewers) if reviewers is not None else spark.createDataFrame([], STATE_SCHEMA)
    version, data = latest + 1, f"{state_path}/data/version={latest + 1}"
    merged = merge_changes(state, updates).withColumn("bucket", bucket)
    merged.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(data)
    written = spark.read.schema("bucket int").parquet(data).distinct().collect()
    held |= {r.bucket: version for r in written}
    manifest = spark.createDataFrame(list(held.items()), _MANIFEST_SCHEMA).coalesce(1)
    manifest.write.mode("overwrite").parquet(f"{state_path}/manifests/v{version}")


def read_reviewer_table(spark: SparkSession, state_path: str) -> DataFrame:
    return state_to_reviewers(_read_buckets(spark, state_path, _manifest(spark, state_path)[1]))


def reviewer_history(reviewers: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each reviewer's name and staff flag with its validity interval
    ``[valid_from, valid_to)``; the snapshot row is the first version (valid_from null),
    each counted upsert starts one, a delete only ends the current one."""
    events = initial_state(reviewers).select(
        "reviewer_id",
        F.lit(None).cast("timestamp_ntz").alias("at"),
        F.lit(UPSERT).alias("op"),
        "name",
        "is_staff",
    ).unionByName(
        counted_changes(updates).select(
            "reviewer_id", F.col("changed_at").alias("at"), "op", "name", "is_staff"
        )
    )
    # one reviewer's changes per window partition
    w = Window.partitionBy("reviewer_id").orderBy(F.col("at").asc_nulls_first())
    versions = events.withColumn("valid_to", F.lead("at").over(w)).where(F.col("op") == UPSERT)
    return versions.select(
        "reviewer_id",
        F.col("at").alias("valid_from"),
        "valid_to",
        "name",
        "is_staff",
        F.col("valid_to").isNull().alias("is_current"),
    )


def flags_at_review_time(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct reviews with the staff flag of the reviewer's version valid at
    ``reviewed_at`` (null when no version covers it).

    Each review matches at most one version.  Hot reviewers' versions are broadcast
    and joined by hash on reviewer_id; the rest join by shuffle on reviewer_id."""
    r = base.distinct_reviews(reviews, "reviewer_id", "reviewed_at", "risk", "points")
    v = history.select(
        F.col("reviewer_id").alias("v_reviewer_id"),
        F.coalesce("valid_from", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("v_from"),
        F.coalesce("valid_to", F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")).alias("v_to"),
        F.col("is_staff").alias("v_is_staff"),
    )

    def joined(facts: DataFrame, versions: DataFrame) -> DataFrame:
        cond = (
            (F.col("reviewer_id") == F.col("v_reviewer_id"))
            & (F.col("reviewed_at") >= F.col("v_from"))
            & (F.col("reviewed_at") < F.col("v_to"))
        )
        return facts.join(versions, cond, "left").select(*facts.columns, F.col("v_is_staff").alias("is_staff"))

    hot = F.broadcast(base.hot_keys(r, "reviewer_id"))
    hot_versions = F.broadcast(v.join(hot.withColumnRenamed("reviewer_id", "v_reviewer_id"), "v_reviewer_id", "left_semi"))
    known = r.where(F.col("reviewer_id").isNotNull())
    hot_part = joined(known.join(hot, "reviewer_id", "left_semi"), hot_versions)
    cold_part = joined(known.join(hot, "reviewer_id", "left_anti"), v)
    # reviews without a reviewer match nothing; in the shuffle they would all meet in one task
    return hot_part.unionByName(cold_part).unionByName(r.where(F.col("reviewer_id").isNull()), allowMissingColumns=True)


def point_in_time_volunteer_ratio(
    reviews: DataFrame, reviewers: DataFrame, updates: DataFrame, report_dates: DataFrame
) -> DataFrame:
    """The volunteer ratio section with each review's group taken from the reviewer's
    staff flag as it stood when the review happened."""
    flagged = flags_at_review_time(reviews, reviewer_history(reviewers, updates))
    daily = flagged.groupBy(
        P.day_of("reviewed_at").alias("review_day"), labels.reviewer_group("is_staff").alias("reviewer_group")
    ).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("points").alias("points"),
        F.sum("risk").cast("decimal(22,2)").alias("risk_total"),
        F.count("risk").alias("risk_scored"),
    )
    wd = base.broadcast_if_small(base.week_days(report_dates.select("as_of")))
    facts = base.rollup_totals(daily.join(wd, "review_day"), "as_of", "reviewer_group")
    return sections.volunteer_ratio_columns(facts)
