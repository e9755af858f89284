"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns the
result DataFrame, reading ``<tables_dir>/<table>.parquet`` with declared schemas.

These are the entry points a scheduler or notebook calls; the logic lives in
``revtally.operators`` and ``revtally.plans``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally import schemas
from revtally.operators import activity, approx, audits, base, decisions, models, periods, retention, review_queue, reviewer_changes, rollup_table, sections
from revtally.plans import backfill, digest, render, report_diff, sql_report
from revtally.session import reliable_checkpoint, work_path
from revtally.sources import ingest, sinks
from revtally.sources.tables import load_table, table_path


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def _reported(spark: SparkSession, tables_dir: str, earlier_days: int = 0, strict: bool = False) -> DataFrame:
    """The reviews that the weeks and quarters of report_dates can use, and those of up to
    ``earlier_days`` before, so that the scan skips the rest of the log."""
    reviews = load_table(spark, tables_dir, "reviews", strict)
    first, last = _t(spark, tables_dir, "report_dates").agg(F.min("as_of"), F.max("as_of")).first()
    if first is None:
        return reviews
    first_day, end_day = base.report_span([first, last])
    return base.within_days(reviews, first_day - datetime.timedelta(days=earlier_days), end_day)


def _rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.daily_rollup(_t(spark, tables_dir, "reviews"))


def week_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.week_window(_t(spark, tables_dir, "report_dates"))


def quarter_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.quarter_bounds(_t(spark, tables_dir, "report_dates"))


def period_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.period_labels(_t(spark, tables_dir, "report_dates"))


def period_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.period_filter(_reported(spark, tables_dir), _t(spark, tables_dir, "report_dates"))


def report_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.report_calendar(_t(spark, tables_dir, "reviews"))


def review_risk_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.review_risk_category(_t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "reviewers"))


def review_daily_rollup_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Refresh the rollup table at ``table_path`` (partitioned by review day, only
    changed days rebuilt; a fresh folder by default) and read it back."""
    path = table_path or work_path(spark, "daily-rollup")
    rollup_table.refresh_rollup_table(spark, _t(spark, tables_dir, "reviews"), path)
    return rollup_table.read_rollup_table(spark, path)


def _section(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(
            base.daily_rollup(_reported(spark, tables_dir)), _t(spark, tables_dir, "reviewers"), _t(spark, tables_dir, "report_dates")
        )

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


weekly_contributions_job = _section(sections.weekly_contributions)
volunteer_ratio_job = _section(sections.volunteer_ratio)
risk_profile_job = _section(sections.risk_profile)
quarterly_contributions_job = _section(sections.quarterly_contributions)
quarter_to_date_contributions_job = _section(sections.quarter_to_date_contributions)
volunteer_share_job = _section(sections.volunteer_share)


# Rendering and report files.


def _parts(spark: SparkSession, tables_dir: str) -> render.ReportParts:
    return render.ReportParts(
        _reported(spark, tables_dir, strict=True),
        load_table(spark, tables_dir, "reviewers", strict=True),
        _t(spark, tables_dir, "report_dates"),
    )


def report_section_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.section_rows(_parts(spark, tables_dir))


def html_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.html_table(_parts(spark, tables_dir))


def html_section_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.html_section(_parts(spark, tables_dir))


def report_document_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.documents(_parts(spark, tables_dir)).select("as_of", "html")


def inline_styles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.weekly_report(_parts(spark, tables_dir)).select("as_of", "html")


def weekly_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report of every date in report_dates, and one HTML file for each in ``out_dir`` (by
    default a fresh folder under the checkpoint folder)."""
    reports = reliable_checkpoint(render.weekly_report(_parts(spark, tables_dir)))
    sinks.write_reports(reports, out_dir or work_path(spark, "weekly-reports"))
    return reports


def weekly_report_today_job(
    spark: SparkSession, tables_dir: str, as_of: datetime.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """The scheduled run: the report for the current UTC date, taken once at start and
    used for labels and data alike; ``as_of`` replaces it.  The file is written to
    ``out_dir`` (by default a fresh folder under the checkpoint folder).  Input that
    does not match the declared schemas fails the job before anything is written."""
    day = as_of or datetime.datetime.now(datetime.timezone.utc).date()
    dates = spark.createDataFrame([(day,)], schemas.REPORT_DATES)
    reviews = base.within_days(load_table(spark, tables_dir, "reviews", strict=True), *base.report_span([day]))
    parts = render.ReportParts(reviews, load_table(spark, tables_dir, "reviewers", strict=True), dates)
    reports = reliable_checkpoint(render.weekly_report(parts))
    sinks.write_reports(reports, out_dir or work_path(spark, "weekly-report"))
    return reports


def report_sink_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report as one file per date and read the folder back."""
    path = out_dir or work_path(spark, "report-files")
    sinks.write_reports(render.weekly_report(_parts(spark, tables_dir)).select("as_of", "html"), path)
    return sinks.read_reports(spark, path)


def report_backfill_resume_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill every requested date into ``out_dir`` (resuming whatever an earlier
    run left) and return the completed reports."""
    path = out_dir or work_path(spark, "report-backfill")
    backfill.backfill_reports(
        spark,
        load_table(spark, tables_dir, "reviews", strict=True),
        load_table(spark, tables_dir, "reviewers", strict=True),
        _t(spark, tables_dir, "report_dates"),
        path,
    )
    return backfill.read_backfill(spark, path)


def weekly_report_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_diff.weekly_report_diff(_reported(spark, tables_dir), _t(spark, tables_dir, "reviewers"), _t(spark, tables_dir, "report_dates"))


def reviewer_digest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every active reviewer's message of each report date below ``out_dir`` (by default a
    fresh folder under the checkpoint folder), replacing those of earlier runs, and read them back."""
    path = out_dir or work_path(spark, "reviewer-digests")
    dates = _t(spark, tables_dir, "report_dates")
    messages = digest.reviewer_digests(_reported(spark, tables_dir), _t(spark, tables_dir, "reviewers"), _t(spark, tables_dir, "addons"), dates)
    digest.write_digests(messages, dates, path)
    return digest.read_digests(spark, path)


def sql_report_job(
    spark: SparkSession, tables_dir: str, report: list[sql_report.SqlSection] | None = None, title: str = "Review Channels", out_dir: str | None = None
) -> DataFrame:
    """A report of the given sections (by default the library's own on channels) for every report
    date: one file per date in ``out_dir``, by default a fresh folder under the checkpoint folder.
    Returns the sections.  All statements have run before the first file is written."""
    views = {name: load_table(spark, tables_dir, name, strict=True) for name in ("reviews", "reviewers", "report_dates")}
    report = sql_report.channel_sections() if report is None else report
    found = reliable_checkpoint(sql_report.sections_html(spark, report, views, views["report_dates"]))
    sinks.write_reports(sql_report.documents(found, title), out_dir or work_path(spark, "sql-report"))
    return found


# Audits, activity and estimates.


def unknown_reviewer_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unknown_reviewer_audit(_t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "reviewers"))


def duplicate_delivery_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_delivery_audit(_t(spark, tables_dir, "reviews"))


def orphan_addon_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_addon_audit(_t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "addons"))


report_consistency_check_job = _section(audits.report_consistency_check)


def review_enriched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.review_enriched(
        _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "reviewers"), _t(spark, tables_dir, "addons")
    )


def reviewer_weekly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.reviewer_weekly_summary(base.daily_rollup(_reported(spark, tables_dir, 7)), _t(spark, tables_dir, "report_dates"))


def distinct_addons_reviewed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.distinct_addons_reviewed(_reported(spark, tables_dir), _t(spark, tables_dir, "report_dates"))


def active_week_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.active_week_streaks(_rollup(spark, tables_dir))


def report_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.report_restatement(_reported(spark, tables_dir), _t(spark, tables_dir, "report_dates"))


def approx_distinct_addons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_addons(_reported(spark, tables_dir), _t(spark, tables_dir, "report_dates"))


def approx_active_reviewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_active_reviewers(_reported(spark, tables_dir), _t(spark, tables_dir, "report_dates"))


def approx_risk_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_risk_quantiles(_reported(spark, tables_dir), _t(spark, tables_dir, "report_dates"))


# The review queue and decisions.


def _queue(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_t(spark, tables_dir, "addon_versions"), _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "report_dates"))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


review_turnaround_job = _queue(review_queue.review_turnaround)
review_queue_backlog_job = _queue(review_queue.review_queue_backlog)
review_worklist_job = _queue(review_queue.review_worklist)


def overturned_approvals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.overturned_approvals(_t(spark, tables_dir, "reviews"))


# Reviewer changes.


def reviewer_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the reviewer history table to ``out_dir`` (replacing it, so replaying the
    same changes leaves it unchanged) and read it back."""
    path = out_dir or work_path(spark, "reviewer-history")
    history = reviewer_changes.reviewer_history(_t(spark, tables_dir, "reviewers"), _t(spark, tables_dir, "reviewer_updates"))
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reviewer_upsert_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the reviewer table kept at ``out_dir`` (created from
    the snapshot on first use) and read the merged table back."""
    path = out_dir or work_path(spark, "reviewer-table")
    reviewer_changes.apply_changes_in_place(
        spark, path, _t(spark, tables_dir, "reviewer_updates"), _t(spark, tables_dir, "reviewers")
    )
    return reviewer_changes.read_reviewer_table(spark, path)


def point_in_time_volunteer_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_changes.point_in_time_volunteer_ratio(
        _reported(spark, tables_dir),
        _t(spark, tables_dir, "reviewers"),
        _t(spark, tables_dir, "reviewer_updates"),
        _t(spark, tables_dir, "report_dates"),
    )


# Ingestion.


def review_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and load ``reviews.parquet`` into a clean table partitioned by review
    day (quarantine beside it) under ``out_dir``; returns the clean table read back."""
    base_dir = out_dir or work_path(spark, "review-ingest")
    clean, quarantine = ingest.work_paths(base_dir, "clean", "quarantine")
    ingest.ingest_reviews(spark, table_path(tables_dir, "reviews"), clean, quarantine)
    return ingest.read_clean_reviews(spark, clean)


def review_incremental_append_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the review log one arrival day at a time to a review table under
    ``out_dir`` (resuming after the last committed day); returns the table."""
    base_dir = out_dir or work_path(spark, "review-append")
    target, progress = ingest.work_paths(base_dir, "reviews", "_progress")
    ingest.append_arrival_days(spark, load_table(spark, tables_dir, "reviews", strict=True), target, progress)
    return ingest.read_review_table(spark, target)


# Models.


def risk_category_model_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the risk-category model (saved with its held-out metrics under
    ``model_dir``) and predict a category for every unscored review."""
    path = model_dir or work_path(spark, "risk-model")
    reviews, addons = _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "addons")
    models.train_risk_model(reviews, addons, path)
    return models.predict_unscored(spark, reviews, addons, path)


def review_volume_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    first_review = _t(spark, tables_dir, "reviews").select(F.min("reviewed_at")).scalar()
    return models.review_volume_forecast(
        _reported(spark, tables_dir, 7 * max(models.FORECAST_LAGS)),
        _t(spark, tables_dir, "reviewers"),
        _t(spark, tables_dir, "report_dates"),
        first_review,
    )


def reviewer_activity_anomaly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.reviewer_activity_anomaly(base.daily_rollup(_reported(spark, tables_dir, 7 * models.HISTORY_WEEKS)), _t(spark, tables_dir, "report_dates"))


def reviewer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.reviewer_retention(_t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "reviewers"))


def reviewer_quarter_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.reviewer_quarter_leaderboard(_rollup(spark, tables_dir), _t(spark, tables_dir, "reviewers"))
