"""DuckDB statements that state, independently of Spark, what some queries return.

Each statement sits in a ``.sql`` file beside the code of its query and reads the
tables as views under their own names (reviews, reviewers, addons, reviewer_updates,
report_dates).  The test suite runs them in DuckDB and compares the results with the
Spark jobs.  Queries whose result is not fixed exactly (estimates, models, files) have
no statement.
"""

from __future__ import annotations

from importlib import resources

# Query name -> package holding "<name>.sql".
LOCATIONS = {
    **{
        name: "revtally.operators"
        for name in (
            "weekly_contributions",
            "volunteer_ratio",
            "risk_profile",
            "quarterly_contributions",
            "quarter_to_date_contributions",
            "volunteer_share",
            "week_window",
            "quarter_bounds",
            "period_labels",
            "period_filter",
            "report_calendar",
            "review_risk_category",
            "review_daily_rollup",
            "unknown_reviewer_audit",
            "duplicate_delivery_audit",
            "orphan_addon_audit",
            "report_consistency_check",
            "review_enriched",
            "reviewer_weekly_summary",
            "distinct_addons_reviewed",
            "active_week_streaks",
            "report_restatement",
            "reviewer_history",
            "reviewer_upsert",
            "point_in_time_volunteer_ratio",
            "reviewer_quarter_leaderboard",
            "review_turnaround",
            "review_queue_backlog",
            "review_worklist",
            "overturned_approvals",
            "reviewer_retention",
        )
    },
    **{name: "revtally.plans" for name in ("report_section_rows", "html_table", "html_section", "sql_file_query", "sql_report", "weekly_report_diff")},
    **{name: "revtally.sources" for name in ("review_ingest", "review_incremental_append")},
}


def reference_sql(name: str) -> str:
    return resources.files(LOCATIONS[name]).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in LOCATIONS}
