"""Models judged on held-out data and against simple baselines."""

import datetime
import os

import numpy as np
import pytest

from revtally.operators import models
from revtally.plans import jobs
from revtally.sources.tables import load_table

from .compare import duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_risk_model_beats_majority_share_on_held_out(spark, tables_root, scale, scratch_dir):
    tables_dir = os.path.join(tables_root, scale)
    reviews, addons = load_table(spark, tables_dir, "reviews"), load_table(spark, tables_dir, "addons")
    metrics = models.train_risk_model(reviews, addons, scratch_dir)
    assert metrics["held_out_accuracy"] >= metrics["baseline_share"] + 0.10
    predicted = models.predict_unscored(spark, reviews, addons, scratch_dir)
    _, unscored = duckdb_rows(tables_dir, "SELECT count(DISTINCT review_id) FROM reviews WHERE risk IS NULL")
    rows = predicted.collect()
    assert len(rows) == unscored[0][0] == len({r.review_id for r in rows})
    assert {r.predicted_category for r in rows} <= {"Low", "Medium", "High", "Highest"}
    assert os.path.isdir(os.path.join(scratch_dir, "pipeline"))


def test_features_are_joined_once(spark, tables_root, scratch_dir, monkeypatch):
    """Indexers and forest read the features many times, so they get a stored table and no joins."""
    plans, make = [], models._pipeline

    class Watched:
        def __init__(self, seed):
            self.pipeline = make(seed)

        def fit(self, features):
            plans.append(features._jdf.queryExecution().executedPlan().toString())
            return self.pipeline.fit(features)

    monkeypatch.setattr(models, "_pipeline", Watched)
    tables_dir = os.path.join(tables_root, "sf0.001")
    models.train_risk_model(load_table(spark, tables_dir, "reviews"), load_table(spark, tables_dir, "addons"), scratch_dir)
    assert len(plans) == 1 and "Join" not in plans[0] and "Exchange" not in plans[0]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_repeating_last_week(spark, tables_root, scale):
    tables_dir = os.path.join(tables_root, scale)
    got = jobs.review_volume_forecast_job(spark, tables_dir).toPandas()
    _, weekly = duckdb_rows(
        tables_dir,
        """WITH r AS (SELECT DISTINCT ON (review_id) r.*, CASE WHEN v.is_staff THEN 'Staff' WHEN NOT v.is_staff
        THEN 'Volunteers' ELSE 'Unknown' END AS grp FROM reviews r LEFT JOIN reviewers v USING (reviewer_id))
        SELECT d.as_of, g.grp,
          count(*) FILTER (WHERE r.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)),
          count(*) FILTER (WHERE r.reviewed_at >= CAST(d.as_of - 14 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of - 7 AS TIMESTAMP))
        FROM report_dates d CROSS JOIN (SELECT DISTINCT grp FROM r) g LEFT JOIN r ON r.grp = g.grp GROUP BY 1, 2""",
    )
    truth = {(a, g): (n, p) for a, g, n, p in weekly}
    got = got[got.actual > 0]
    assert len(got) > 0
    errs, naive = [], []
    for row in got.itertuples():
        n, prev = truth[(row.as_of, row.reviewer_group)]
        assert row.actual == n
        errs.append(abs(row.forecast - n) / n)
        naive.append(abs(prev - n) / n)
    assert np.mean(errs) <= 1.1 * np.mean(naive)


def test_anomalies_flag_only_reviewers_with_history(spark, tables_root):
    rows = jobs.reviewer_activity_anomaly_job(spark, os.path.join(tables_root, "sf0.01")).collect()
    assert rows and any(r.anomalous for r in rows)
    for r in rows:
        assert r.reviews > 0 or r.active_weeks > 0
        if r.anomalous:
            assert r.active_weeks >= models.MIN_ACTIVE_WEEKS
            assert max(abs(r.reviews_z), abs(r.points_z), abs(r.risk_z or 0.0)) >= models.Z_LIMIT


def test_reviewer_who_stops_is_flagged(spark):
    """Made-up weeks: reviewer 1 stops, reviewer 2 goes on, and nobody has reviewed in the last week yet."""
    as_of = datetime.date(2024, 3, 4)
    rows = [(as_of - datetime.timedelta(days=7 * w + 1), i, "Low", 10, 10) for w in range(9) for i in (1, 2) if w or i == 2]
    rollup = spark.createDataFrame(rows, "review_day date, reviewer_id long, risk_category string, reviews long, points long")
    dates = spark.createDataFrame([(as_of,), (as_of + datetime.timedelta(days=7),)], "as_of date")
    got = {(r.as_of, r.reviewer_id): (r.reviews, r.anomalous) for r in models.reviewer_activity_anomaly(rollup, dates).collect()}
    assert got == {(as_of, 1): (0, True), (as_of, 2): (10, False)}


def test_forecast_starts_five_weeks_after_the_first_review(spark):
    """Made-up log that begins on a Monday at 04:41: the Monday five weeks later is too early."""
    first = datetime.datetime(2023, 12, 18, 4, 41)
    reviews = spark.createDataFrame([(1, 1, first, first)], "review_id long, reviewer_id long, reviewed_at timestamp_ntz, logged_at timestamp_ntz")
    reviewers = spark.createDataFrame([(1, True)], "reviewer_id long, is_staff boolean")
    dates = spark.createDataFrame([(datetime.date(2024, 1, 22),), (datetime.date(2024, 1, 29),)], "as_of date")
    got = models.review_volume_forecast(reviews, reviewers, dates).collect()
    assert {r.as_of for r in got} == {datetime.date(2024, 1, 29)} and len(got) == 3
