"""Physical plans: every batch job stays JVM-side, joins by hash or broadcast, prunes
columns, and pushes driver-known period bounds into the Parquet scan."""

import datetime
import os

import pytest

from revtally.operators import base
from revtally.plans import jobs
from revtally.sources.tables import load_table

# jobs that write files while they run are checked through the operators they use
WRITING = {
    "weekly_report_today_job",
    "report_sink_job",
    "report_backfill_resume_job",
    "reviewer_history_job",
    "reviewer_upsert_job",
    "review_ingest_job",
    "review_incremental_append_job",
    "risk_category_model_job",
    "review_daily_rollup_job",
}
PURE = sorted(n for n in dir(jobs) if n.endswith("_job") and n not in WRITING)
# jobs that need the long text columns of the log
NEEDS_TEXT = {"duplicate_delivery_audit_job"}


def _plan(df) -> str:
    """The formatted plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", PURE)
def test_plan_is_jvm_side_without_nested_loops(spark, tables_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(tables_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"
    if name not in NEEDS_TEXT:
        scans = [line for line in plan.splitlines() if "ReadSchema" in line and "review_id" in line]
        assert all("note" not in s for s in scans), f"{name} reads the note column"


def test_known_dates_bound_the_scan(spark, tables_root):
    reviews = load_table(spark, os.path.join(tables_root, "sf0.001"), "reviews")
    span = base.report_span([datetime.date(2024, 4, 3)])
    assert span == (datetime.date(2024, 3, 27), datetime.date(2024, 7, 1))
    plan = _plan(base.daily_rollup(base.within_days(reviews, *span)))
    assert "GreaterThanOrEqual(reviewed_at,2024-03-27T00:00)" in plan
    assert "LessThan(reviewed_at,2024-07-01T00:00)" in plan


def test_one_report_date_bounds_the_scan(spark, tables_root, scratch_dir):
    source = os.path.join(tables_root, "sf0.001")
    for name in ("reviews", "reviewers"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    spark.sql("select date'2024-05-06' as as_of").write.parquet(os.path.join(scratch_dir, "report_dates.parquet"))
    for job in (jobs.weekly_contributions_job, jobs.period_filter_job, jobs.html_table_job, jobs.report_restatement_job):
        plan = spark._jvm.PythonSQLUtils.explainString(job(spark, scratch_dir)._jdf.queryExecution(), "formatted")
        assert "GreaterThanOrEqual(reviewed_at,2024-04-01" in plan and "LessThan(reviewed_at,2024-07-01" in plan
