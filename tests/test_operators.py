"""Operators checked by brute force, error bounds and hand-made rows."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revtally import schemas
from revtally.operators import audits, base, reviewer_changes, sections
from revtally.plans import jobs
from revtally.sources.tables import load_table

from .compare import duckdb_rows

TS = dt.datetime


def test_lookup_join_hot_key_path_matches_plain_join(spark):
    # reviewer 7 holds most rows, so it is hot; force the path without a broadcast dimension
    facts = spark.createDataFrame(
        [(i, 7 if i % 3 else (i % 11)) for i in range(3000)] + [(5000, None)], "review_id long, reviewer_id long"
    )
    dim = spark.createDataFrame([(k, f"n{k}") for k in range(0, 11)], "reviewer_id long, name string")
    got = base.lookup_join(facts, dim, "reviewer_id", max_rows=0)
    want = facts.join(dim, "reviewer_id", "left")
    assert sorted(got.select("review_id", "reviewer_id", "name").collect()) == sorted(
        want.select("review_id", "reviewer_id", "name").collect()
    )
    hot = [r.reviewer_id for r in base.hot_keys(facts, "reviewer_id", share=0.5).collect()]
    assert hot == [7]


def test_duplicate_audit_sees_differing_copies(spark):
    # made-up log rows: copies differing in case, in a trailing blank, and in null against value
    rows = [
        (1, 10, "approve"), (1, 10, "approve"),
        (2, 10, "approve"), (2, 10, "Approve"),
        (3, None, "reject"), (3, None, "reject"),
        (4, 10, "reject"), (4, None, "reject"),
        (5, 10, "comment "), (5, 10, "comment"),
        (6, 10, "once"),
    ]
    df = spark.createDataFrame(rows, "review_id long, reviewer_id long, action string")
    got = {r.review_id: (r.copies, r.differing) for r in audits.duplicate_delivery_audit(df).collect()}
    assert got == {1: (2, False), 2: (2, True), 3: (2, False), 4: (2, True), 5: (2, True)}


def test_consistency_check_fails_on_disagreeing_sections(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.001")
    rollup = base.daily_rollup(load_table(spark, tables_dir, "reviews"))
    dates = load_table(spark, tables_dir, "report_dates")
    reviewers = load_table(spark, tables_dir, "reviewers")
    ok = audits.report_consistency_check(rollup, reviewers, dates).collect()
    assert len(ok) == 61 and all(r.consistent for r in ok)
    # a reviewer table with a repeated id doubles that reviewer's rows in the sections
    broken = reviewers.unionByName(reviewers.limit(1))
    with pytest.raises(Exception, match="report sections disagree"):
        audits.report_consistency_check(rollup, broken, dates).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_distinct_addons_within_bounds(spark, tables_root, scale):
    tables_dir = os.path.join(tables_root, scale)
    got = jobs.approx_distinct_addons_job(spark, tables_dir).collect()
    _, exact = duckdb_rows(
        tables_dir,
        """WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews)
        SELECT d.as_of, r.reviewer_id, count(*), count(DISTINCT r.addon_id) FROM report_dates d
        JOIN r ON r.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)
        WHERE r.reviewer_id IS NOT NULL GROUP BY 1, 2""",
    )
    exact = {(a, b): (n, k) for a, b, n, k in exact}
    assert {(r.as_of, r.reviewer_id) for r in got} == set(exact)
    within10 = 0
    for r in got:
        n, k = exact[(r.as_of, r.reviewer_id)]
        assert r.reviews == n and r.addons_estimate <= r.reviews
        if k < 5:
            assert abs(r.addons_estimate - k) <= 1
        else:
            assert abs(r.addons_estimate - k) <= 0.2 * k
        within10 += abs(r.addons_estimate - k) <= 0.1 * k
    assert within10 >= 0.95 * len(got)


def test_approx_active_reviewers_within_bounds(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.01")
    got = jobs.approx_active_reviewers_job(spark, tables_dir).collect()
    _, exact = duckdb_rows(
        tables_dir,
        """WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews)
        SELECT d.as_of, count(r.review_id), count(DISTINCT r.reviewer_id), count(DISTINCT r.addon_id) FROM report_dates d
        LEFT JOIN r ON r.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)
        GROUP BY 1""",
    )
    exact = {a: (n, u, k) for a, n, u, k in exact}
    assert len(got) == 61
    for r in got:
        n, u, k = exact[r.as_of]
        assert r.reviews == n
        for est, x in ((r.reviewers_estimate, u), (r.addons_estimate, k)):
            assert abs(est - x) <= (2 if x < 40 else 0.05 * x)


def test_approx_risk_quantiles_positions(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.01")
    got = jobs.approx_risk_quantiles_job(spark, tables_dir).collect()
    _, rows = duckdb_rows(
        tables_dir,
        """WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews)
        SELECT d.as_of, list(CAST(r.risk AS DOUBLE) ORDER BY r.risk) FILTER (WHERE r.risk IS NOT NULL) FROM report_dates d
        LEFT JOIN r ON r.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)
        GROUP BY 1""",
    )
    values = {a: (v or []) for a, v in rows}
    for r in got:
        v = values[r.as_of]
        n = len(v)
        assert r.scored == n
        if n == 0:
            assert r.risk_p50 is None and r.risk_p90 is None
            continue
        for q, est in ((0.5, r.risk_p50), (0.9, r.risk_p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == est]
            assert positions, "estimate must be a value of the week"
            assert min(abs(p - target) for p in positions) <= 0.01 * n
        assert r.risk_p50 <= r.risk_p90


def test_upsert_batches_in_any_order_and_replayed(spark, scratch_dir):
    # made-up reviewers and changes for the test
    reviewers = spark.createDataFrame(
        [(1, "Ada", "a@example.org", False, TS(2020, 1, 1)), (2, "Bo", None, True, TS(2020, 1, 2))],
        "reviewer_id long, name string, email string, is_staff boolean, created_at timestamp_ntz",
    )
    schema = "update_id long, reviewer_id long, op string, name string, is_staff boolean, changed_at timestamp_ntz"
    late = spark.createDataFrame([(3, 1, "delete", None, None, TS(2024, 5, 1))], schema)
    early = spark.createDataFrame(
        [(4, 1, "upsert", "Ada L", True, TS(2024, 4, 1)), (5, 3, "upsert", "Cy", None, TS(2024, 4, 2)),
         (6, 2, "upsert", "Bo B", False, TS(2024, 4, 3)), (7, 2, "upsert", "Bo C", True, TS(2024, 4, 3))],
        schema,
    )
    path = os.path.join(scratch_dir, "reviewers")
    reviewer_changes.apply_changes_in_place(spark, path, late, reviewers)
    reviewer_changes.apply_changes_in_place(spark, path, early)
    reviewer_changes.apply_changes_in_place(spark, path, early)
    got = sorted(tuple(r) for r in reviewer_changes.read_reviewer_table(spark, path).collect())
    batch = sorted(tuple(r) for r in reviewer_changes.reviewer_upsert(reviewers, late.unionByName(early)).collect())
    want = [(2, "Bo C", None, True, TS(2020, 1, 2)), (3, "Cy", None, None, TS(2024, 4, 2))]
    assert got == want == batch


def test_a_small_batch_rewrites_only_its_buckets(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    reviewers = spark.createDataFrame([(i, f"n{i}", None, None, TS(2020, 1, 1)) for i in range(500)], schemas.REVIEWERS)
    change = spark.createDataFrame([(1, 7, "upsert", "renamed", True, TS(2024, 1, 1))], schemas.REVIEWER_UPDATES)
    reviewer_changes.apply_changes_in_place(spark, path, change.limit(0), reviewers)
    reviewer_changes.apply_changes_in_place(spark, path, change)
    written = [len([b for b in os.listdir(os.path.join(path, "data", f"version={v}")) if "=" in b]) for v in (1, 2)]
    assert written == [reviewer_changes.BUCKETS, 1]
    # a merge that stopped before its manifest: its files are never read
    spark.createDataFrame([], reviewer_changes.STATE_SCHEMA).write.parquet(os.path.join(path, "data", "version=3", "bucket=0"))
    table = reviewer_changes.read_reviewer_table(spark, path)
    assert table.count() == 500 and [r.name for r in table.where("reviewer_id = 7").collect()] == ["renamed"]


def test_history_rerun_leaves_table_unchanged(spark, tables_root, scratch_dir):
    tables_dir = os.path.join(tables_root, "odd")
    out = os.path.join(scratch_dir, "history")
    first = sorted(str(tuple(r)) for r in jobs.reviewer_history_job(spark, tables_dir, out).collect())
    second = sorted(str(tuple(r)) for r in jobs.reviewer_history_job(spark, tables_dir, out).collect())
    assert first == second and len(first) >= 1


def test_sections_on_hand_made_week(spark):
    # made-up reviews around one report week: edges of the week, a null risk, an unknown reviewer
    reviewers = spark.createDataFrame(
        [(1, "Ada", False), (2, "B&B <x>", True), (3, "Cy", False)], "reviewer_id long, name string, is_staff boolean"
    )
    rows = [
        (1, 1, TS(2024, 3, 27), "10.00", 1), (2, 1, TS(2024, 3, 31, 23, 59, 59), "25.00", 1),
        (3, 1, TS(2024, 4, 1), "75.00", 3), (4, 1, TS(2024, 4, 2, 12), None, 1), (5, 1, TS(2024, 4, 2, 23, 59, 59), "20.00", 3),
        (6, 2, TS(2024, 3, 26, 23, 59, 59), "5.00", 1), (7, 2, TS(2024, 3, 28, 9), "24.99", 1),
        (8, 2, TS(2024, 3, 29, 9), "74.99", 1), (9, 2, TS(2024, 4, 1, 9), "149.99", 3), (10, 2, TS(2024, 4, 2, 9), "0.03", 1),
        (11, 2, TS(2024, 4, 3), "150.00", 3), (12, 99, TS(2024, 4, 2, 10), "40.00", 1), (12, 99, TS(2024, 4, 2, 10), "40.00", 1),
    ]
    reviews = spark.createDataFrame(
        [(a, b, c, Decimal(d) if d else None, e) for a, b, c, d, e in rows],
        "review_id long, reviewer_id long, reviewed_at timestamp_ntz, risk decimal(12,2), points long",
    )
    dates = spark.createDataFrame([(dt.date(2024, 4, 3),)], "as_of date")
    rollup = base.daily_rollup(reviews)
    weekly = [tuple(r) for r in sections.weekly_contributions(rollup, reviewers, dates).collect()]
    assert weekly == [(dt.date(2024, 4, 3), 1, "Ada", False, 130.0, 32.5, 9, 5)]
    ratio = sorted(tuple(r)[1:] for r in sections.volunteer_ratio(rollup, reviewers, dates).collect())
    assert ratio == [("Staff", 250.0, 62.5, 4), ("Unknown", 40.0, 40.0, 1), ("Volunteers", 130.0, 32.5, 5)]
    risk = {r.risk_category: (r.all_reviewers, r.volunteers) for r in sections.risk_profile(rollup, reviewers, dates).collect()}
    assert risk == {"Low": (4, 2), "Medium": (3, 1), "High": (2, 1), "Highest": (0, 0), "Unscored": (1, 1)}
    share = sections.volunteer_share(rollup, reviewers, dates).collect()[0]
    assert (share.reviews, share.volunteer_reviews) == (10, 5)
    assert share.risk_share == pytest.approx(130.0 / 420.0)


def test_no_python_udf_or_cartesian_product_in_report_plans(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.001")
    for job in (jobs.weekly_report_job, jobs.review_enriched_job, jobs.point_in_time_volunteer_ratio_job):
        plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_review_scan_reads_only_needed_columns(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.001")
    plan = jobs.weekly_contributions_job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "review_id" in line]
    assert schemas and all("note" not in s and "version" not in s for s in schemas)


def test_rollup_table_rebuilds_only_changed_days(spark, tables_root, scratch_dir):
    from revtally.operators import rollup_table

    reviews = load_table(spark, os.path.join(tables_root, "sf0.001"), "reviews")
    path = os.path.join(scratch_dir, "rollup")
    first = rollup_table.refresh_rollup_table(spark, reviews, path)
    assert len(first) > 100
    assert rollup_table.refresh_rollup_table(spark, reviews, path) == []
    # a late delivery lands on one old day, and every review of another day is withdrawn
    days = sorted(r.d for r in reviews.select(F.to_date("reviewed_at").alias("d")).distinct().collect())
    late_day, gone_day = days[3], days[10]
    late = reviews.where(F.to_date("reviewed_at") == F.lit(late_day)).limit(1).withColumn("review_id", F.lit(10**12))
    changed = reviews.where(F.to_date("reviewed_at") != F.lit(gone_day)).unionByName(late)
    assert rollup_table.refresh_rollup_table(spark, changed, path) == [late_day, gone_day]
    got = rollup_table.read_rollup_table(spark, path)
    want = base.daily_rollup(changed)
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
