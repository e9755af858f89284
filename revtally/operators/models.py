"""Learned and statistical figures: a risk-category model for unscored reviews, a
weekly volume forecast per reviewer group and per-reviewer activity anomalies.

All three start from aggregates (per add-on, per version, per day and group, per
reviewer week), so the only work that grows with the raw log is the same
deduplicating shuffle the reports use; Spark ML trains on the distributed feature
table.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.functions import labels
from revtally.functions import periods as P
from revtally.operators import base
from revtally.session import work_path


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back, for tables that are read many times."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Risk category model.

HOLD_OUT_SHARE = 0.2


def _review_features(reviews: DataFrame, addons: DataFrame) -> DataFrame:
    """Distinct reviews with the columns features are built from (never risk itself)."""
    r = base.distinct_reviews(reviews, "addon_id", "version", "channel", "action", "points", "note", "risk")
    r = r.withColumn("action_code", F.lower(F.trim("action"))).withColumn(
        "version_key", F.concat_ws("\u0001", F.col("addon_id").cast("string"), F.coalesce("version", F.lit("")))
    )
    meta = addons.select("addon_id", F.coalesce("addon_type", F.lit("?")).alias("addon_type"), F.coalesce("status", F.lit("?")).alias("addon_status"))
    return base.lookup_join(r, meta, "addon_id")


def _encodings(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per add-on and per (add-on, version): share of each category and count among
    the training reviews.  Scores belong to versions, so these carry most signal."""
    by_addon = train.groupBy("addon_id").agg(
        F.count(F.lit(1)).alias("addon_n"),
        *[F.avg((F.col("label_category") == c).cast("double")).alias(f"addon_p_{c.lower()}") for c in labels.SCORED_CATEGORIES],
    )
    by_version = train.groupBy("version_key").agg(
        F.count(F.lit(1)).alias("version_n"),
        *[F.avg((F.col("label_category") == c).cast("double")).alias(f"version_p_{c.lower()}") for c in labels.SCORED_CATEGORIES],
    )
    return by_addon, by_version


def _leave_one_out(df: DataFrame, prefix: str) -> DataFrame:
    """Remove a training row's own label from the encodings it is joined with, so the
    model learns how encodings of other reviews predict a review, as at prediction."""
    n = F.col(f"{prefix}_n")
    for c in labels.SCORED_CATEGORIES:
        col = f"{prefix}_p_{c.lower()}"
        own = (F.col("label_category") == c).cast("double")
        df = df.withColumn(col, F.when(n > 1, (F.col(col) * n - own) / (n - 1)).otherwise(F.lit(0.0)))
    return df.withColumn(f"{prefix}_n", n - 1)


def _feature_table(rows: DataFrame, by_addon: DataFrame, by_version: DataFrame, training: bool = False) -> DataFrame:
    j = base.lookup_join(rows, by_addon, "addon_id")
    j = base.lookup_join(j, by_version, "version_key")
    fill = {c: 0.0 for c in j.columns if c.startswith(("addon_p_", "version_p_"))}
    fill.update({"addon_n": 0, "version_n": 0})
    j = j.fillna(fill)
    if training:
        j = _leave_one_out(_leave_one_out(j, "addon"), "version")
    return j.withColumn("points_f", F.coalesce(F.col("points").cast("double"), F.lit(-1.0))).withColumn(
        "note_len", F.coalesce(F.length("note").cast("double"), F.lit(-1.0))
    ).fillna({"channel": "?", "action_code": "?"})


def _numeric_features() -> list[str]:
    cats = [c.lower() for c in labels.SCORED_CATEGORIES]
    return ["addon_n", "version_n", "points_f", "note_len"] + [f"addon_p_{c}" for c in cats] + [f"version_p_{c}" for c in cats]


def _pipeline(seed: int) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
        for c in ("channel", "action_code", "addon_type", "addon_status")
    ]
    label = StringIndexer(inputCol="label_category", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(
        inputCols=[f"{c}_idx" for c in ("channel", "action_code", "addon_type", "addon_status")] + _numeric_features(),
        outputCol="features",
    )
    # with cached node ids a row does not go through each tree from its root again at every level
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=40, maxDepth=10, seed=seed, cacheNodeIds=True)
    return Pipeline(stages=[*indexers, label, assembler, forest])


def train_risk_model(reviews: DataFrame, addons: DataFrame, model_dir: str, seed: int = 7) -> dict:
    """Train on scored reviews only, holding out a random fifth chosen before
    training; save the pipeline and its encodings under ``model_dir``; return the
    held-out accuracy and the most common category's share among the held-out."""
    rows = _review_features(reviews, addons)
    scored = rows.where(F.col("risk").isNotNull()).withColumn("label_category", labels.risk_category("risk"))
    # the split is drawn from a materialized table, so its two parts are disjoint and
    # cover every scored review even if a stage is recomputed
    scored = _stored(scored, "scored-reviews")
    train, held_out = scored.randomSplit([1 - HOLD_OUT_SHARE, HOLD_OUT_SHARE], seed=seed)
    by_addon, by_version = (_stored(e, "risk-encoding") for e in _encodings(train))
    # every indexer and the forest read the features again
    features = _stored(_feature_table(train, by_addon, by_version, training=True), "risk-features")
    model = _pipeline(seed).fit(features)
    scored_out = model.transform(_feature_table(held_out, by_addon, by_version))
    accuracy = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy").evaluate(
        scored_out
    )
    counts = held_out.groupBy("label_category").count().collect()
    total = sum(r["count"] for r in counts)
    baseline = max(r["count"] for r in counts) / total if total else 0.0
    model.write().overwrite().save(os.path.join(model_dir, "pipeline"))
    by_addon.write.mode("overwrite").parquet(os.path.join(model_dir, "addon_encoding"))
    by_version.write.mode("overwrite").parquet(os.path.join(model_dir, "version_encoding"))
    metrics = {"held_out_accuracy": accuracy, "baseline_share": baseline, "held_out_reviews": total}
    spark = reviews.sparkSession
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(model_dir, "metrics")
    )
    return metrics


def predict_unscored(spark: SparkSession, reviews: DataFrame, addons: DataFrame, model_dir: str) -> DataFrame:
    """(review_id, predicted_category) for every distinct review without a score,
    using the saved model."""
    model = PipelineModel.load(os.path.join(model_dir, "pipeline"))
    by_addon = spark.read.parquet(os.path.join(model_dir, "addon_encoding"))
    by_version = spark.read.parquet(os.path.join(model_dir, "version_encoding"))
    rows = _review_features(reviews, addons).where(F.col("risk").isNull())
    scored = model.transform(_feature_table(rows, by_addon, by_version))
    label_stage = next(s for s in model.stages if getattr(s, "getOutputCol", lambda: None)() == "label")
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=label_stage.labels)
    return to_name.transform(scored).select("review_id", "predicted_category")


# Weekly volume forecast.

FORECAST_LAGS = (2, 3, 4, 5, 6)
MIN_HISTORY_DAYS = 35


def _group_days(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Distinct reviews counted per (review_day, logged_day, reviewer_group); the
    reviewer join runs on per-reviewer daily counts, not on raw reviews."""
    r = base.distinct_reviews(reviews, "reviewer_id", "reviewed_at", "logged_at")
    per_reviewer = r.groupBy(
        P.day_of("reviewed_at").alias("review_day"), P.day_of("logged_at").alias("logged_day"), "reviewer_id"
    ).agg(F.count(F.lit(1)).alias("reviews"))
    g = base.with_reviewer_group(per_reviewer, reviewers)
    return g.groupBy("review_day", "logged_day", "reviewer_group").agg(F.sum("reviews").alias("reviews"))


def review_volume_forecast(
    reviews: DataFrame, reviewers: DataFrame, report_dates: DataFrame, first_review: Column | None = None
) -> DataFrame:
    """Per Monday report date at least five weeks after the first review and per
    group: ``actual`` reviews in the week and ``forecast``, the median of the group's
    weekly counts two to six weeks back, counting only reviews logged before the
    week began (so the forecast could have been made then).

    ``first_review`` is the time of the log's first review, for callers that pass only
    the part of the log that the report dates use."""
    daily = _group_days(reviews, reviewers)
    if first_review is None:
        # a one-value subquery, so no join is needed to compare with it
        first_review = reviews.select(F.min("reviewed_at")).scalar()
    enough_history = P.midnight("as_of") >= first_review + F.make_dt_interval(F.lit(MIN_HISTORY_DAYS))
    dates = report_dates.select("as_of").where((F.dayofweek("as_of") == 2) & enough_history)
    groups = F.array(*[F.lit(g) for g in labels.REVIEWER_GROUPS])
    grid = dates.select("as_of", F.explode(groups).alias("reviewer_group"))
    week = base.broadcast_if_small(base.week_days(dates))
    actual = daily.join(week, "review_day").groupBy("as_of", "reviewer_group").agg(F.sum("reviews").alias("actual"))
    lags = dates.select("as_of", F.explode(F.array(*[F.lit(k) for k in FORECAST_LAGS])).alias("lag"))
    lag_days = lags.select(
        "as_of",
        "lag",
        F.explode(F.sequence(F.date_sub("as_of", F.col("lag") * 7 + 7), F.date_sub("as_of", F.col("lag") * 7 + 1))).alias("review_day"),
    )
    seen = daily.join(base.broadcast_if_small(lag_days), "review_day").where(
        F.col("logged_day") < F.date_sub("as_of", 7)
    )
    per_lag = seen.groupBy("as_of", "lag", "reviewer_group").agg(F.sum("reviews").alias("n"))
    dense = grid.join(lags, "as_of").join(per_lag, ["as_of", "lag", "reviewer_group"], "left").fillna({"n": 0})
    forecast = dense.groupBy("as_of", "reviewer_group").agg(F.median("n").cast("double").alias("forecast"))
    return (
        grid.join(forecast, ["as_of", "reviewer_group"], "left")
        .join(actual, ["as_of", "reviewer_group"], "left")
        .select("as_of", "reviewer_group", "forecast", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))
    )


# Reviewer activity anomalies.

HISTORY_WEEKS = 8
Z_LIMIT = 3.0
MIN_ACTIVE_WEEKS = 3


def reviewer_activity_anomaly(rollup: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Per report date and reviewer active in its week or its history: the week's reviews, points and
    share of High or Highest risk among scored reviews, the same figures over the
    reviewer's previous ``HISTORY_WEEKS`` weeks, z-scores against that history and
    ``anomalous`` when any |z| reaches ``Z_LIMIT`` after at least
    ``MIN_ACTIVE_WEEKS`` active weeks of history.

    A reviewer who stopped has a week of zero reviews.  A week in which nobody reviewed
    has no rows, since its reviews may not be loaded yet."""
    dates = report_dates.select("as_of")
    lags = dates.select("as_of", F.explode(F.sequence(F.lit(0), F.lit(HISTORY_WEEKS))).alias("lag"))
    lag_days = lags.select(
        "as_of",
        "lag",
        F.explode(F.sequence(F.date_sub("as_of", F.col("lag") * 7 + 7), F.date_sub("as_of", F.col("lag") * 7 + 1))).alias("review_day"),
    )
    high = F.col("risk_category").isin("High", "Highest")
    weeks = (
        rollup.where(F.col("reviewer_id").isNotNull())
        .join(base.broadcast_if_small(lag_days), "review_day")
        .groupBy("as_of", "lag", "reviewer_id")
        .agg(
            F.sum("reviews").alias("reviews"),
            F.coalesce(F.sum("points"), F.lit(0)).alias("points"),
            F.sum(F.when(high, F.col("reviews")).otherwise(F.lit(0))).alias("high"),
            F.sum(F.when(F.col("risk_category") != labels.UNSCORED, F.col("reviews")).otherwise(F.lit(0))).alias("scored"),
        )
    )
    current = weeks.where(F.col("lag") == 0).drop("lag")
    n = float(HISTORY_WEEKS)
    history = (
        weeks.where(F.col("lag") > 0)
        .groupBy("as_of", "reviewer_id")
        .agg(
            F.count(F.lit(1)).alias("active_weeks"),
            (F.sum("reviews") / n).alias("mean_reviews"),
            (F.sum(F.col("reviews").cast("double") * F.col("reviews")) / n).alias("sq_reviews"),
            (F.sum("points") / n).alias("mean_points"),
            (F.sum(F.col("points").cast("double") * F.col("points")) / n).alias("sq_points"),
            F.sum("high").alias("h_high"),
            F.sum("scored").alias("h_scored"),
        )
    )
    filled = current.select("as_of").distinct()
    j = current.join(history.join(filled, "as_of", "left_semi"), ["as_of", "reviewer_id"], "full").fillna(
        {"reviews": 0, "points": 0, "high": 0, "scored": 0, "active_weeks": 0, "mean_reviews": 0.0, "sq_reviews": 0.0, "mean_points": 0.0, "sq_points": 0.0, "h_high": 0, "h_scored": 0}
    )

    def z(x: str, mean: str, sq: str):
        sd = F.sqrt(F.greatest(F.col(sq) - F.col(mean) * F.col(mean), F.lit(0.0)))
        return (F.col(x) - F.col(mean)) / F.greatest(sd, F.lit(1.0))

    share = F.when(F.col("scored") > 0, F.col("high") / F.col("scored"))
    base_share = F.when(F.col("h_scored") > 0, F.col("h_high") / F.col("h_scored"))
    p = F.coalesce(base_share, F.lit(0.0))
    risk_sd = F.sqrt(F.greatest(p * (1 - p), F.lit(0.01)) / F.greatest(F.col("scored"), F.lit(1)))
    out = j.select(
        "as_of",
        "reviewer_id",
        "reviews",
        "points",
        share.alias("high_risk_share"),
        "active_weeks",
        F.col("mean_reviews").alias("usual_reviews"),
        F.col("mean_points").alias("usual_points"),
        base_share.alias("usual_high_risk_share"),
        z("reviews", "mean_reviews", "sq_reviews").alias("reviews_z"),
        z("points", "mean_points", "sq_points").alias("points_z"),
        F.when(share.isNotNull() & base_share.isNotNull(), (share - base_share) / risk_sd).alias("risk_z"),
    )
    far = (F.abs("reviews_z") >= Z_LIMIT) | (F.abs("points_z") >= Z_LIMIT) | (F.coalesce(F.abs("risk_z"), F.lit(0.0)) >= Z_LIMIT)
    return out.withColumn("anomalous", (F.col("active_weeks") >= MIN_ACTIVE_WEEKS) & far)
