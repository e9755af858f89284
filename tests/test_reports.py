"""Rendered reports, report files and the resumable backfill."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from revtally.plans import backfill, jobs
from revtally.sources import sinks


def _day(s):
    return dt.date.fromisoformat(s)


def test_report_files_round_trip(spark, scratch_dir):
    # made-up report texts for the test, with non-ASCII characters and inner newlines
    rows = [(_day("2024-01-01"), "<h1>café — 没</h1>\n\n<p>x</p>\n"), (_day("2024-01-08"), "one\n")]
    df = spark.createDataFrame(rows, "as_of date, html string")
    path = os.path.join(scratch_dir, "reports")
    sinks.write_reports(df, path)
    sinks.write_reports(df, path)
    back = sorted((r.as_of, r.html) for r in sinks.read_reports(spark, path).collect())
    assert back == sorted(rows)
    for d, html in rows:
        files = glob.glob(os.path.join(path, f"as_of={d}", "part-*"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            assert fh.read() == html
    # overwrite replaces only the dates written
    sinks.write_reports(spark.createDataFrame([(_day("2024-01-08"), "two\n")], "as_of date, html string"), path)
    back = dict((r.as_of, r.html) for r in sinks.read_reports(spark, path).collect())
    assert back == {_day("2024-01-01"): rows[0][1], _day("2024-01-08"): "two\n"}


def test_today_report_matches_dated_report(spark, tables_root, scratch_dir):
    tables_dir = os.path.join(tables_root, "sf0.001")
    day = _day("2024-04-01")
    today = jobs.weekly_report_today_job(spark, tables_dir, as_of=day, out_dir=scratch_dir).collect()
    dated = jobs.weekly_report_job(spark, tables_dir).where(F.col("as_of") == day).collect()
    assert today == dated
    files = glob.glob(os.path.join(scratch_dir, "as_of=2024-04-01", "part-*"))
    with open(files[0], encoding="utf-8") as fh:
        assert fh.read() == today[0].html


def test_today_report_of_an_empty_week(spark, tables_root, scratch_dir):
    tables_dir = os.path.join(tables_root, "sf0.001")
    row = jobs.weekly_report_today_job(spark, tables_dir, as_of=_day("2031-02-03"), out_dir=scratch_dir).collect()[0]
    assert (row.weekly_rows, row.ratio_rows, row.risk_rows, row.quarterly_rows) == (0, 0, 5, 0)
