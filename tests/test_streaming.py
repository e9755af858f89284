"""Streams over small made-up review files that land late, twice or with another schema."""

import datetime
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from revtally import schemas
from revtally.streaming import batches, figures
from revtally.streaming import reviews as S


def _land(spark, folder, *reviews, columns=None):
    """One file of (id, day of January 2024) reviews, logged an hour after they were made."""
    rows = []
    for i, day in reviews:
        at = datetime.datetime(2024, 1, day, 12)
        rows.append((i, 7, 1, "1.0", "listed", "approve", at, at + datetime.timedelta(hours=1), None, 2, None))
    df = spark.createDataFrame(rows, schemas.REVIEWS)
    df.select(*(columns or df.columns)).coalesce(1).write.mode("append").parquet(folder)


def _ingest(spark, scratch_dir, name, **options):
    stream = S.review_stream(spark, f"{scratch_dir}/src", **options)
    batches.ingest_stream(stream, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-checkpoint").awaitTermination()
    return batches.read_review_table(spark, f"{scratch_dir}/{name}")


def test_files_out_of_order_are_all_kept(spark, scratch_dir):
    for reviews in ([(1, 10)], [(2, 20), (1, 10)], [(3, 2)], [(4, 21), (3, 2)]):
        _land(spark, f"{scratch_dir}/src", *reviews)
        table = _ingest(spark, scratch_dir, "apart", max_files_per_trigger=1)
    together = _ingest(spark, scratch_dir, "together")
    assert sorted(r.review_id for r in table.collect()) == sorted(r.review_id for r in together.collect()) == [1, 2, 3, 4]


def test_repeats_are_found_on_busy_days(spark, scratch_dir, monkeypatch):
    """A day whose reviews are dealt over several tasks."""
    monkeypatch.setattr(batches, "ROWS_PER_FILE", 10)
    for ids in (range(40), range(20, 60)):
        _land(spark, f"{scratch_dir}/src", *[(i, 10) for i in ids], *[(i, 10) for i in ids])
        table = _ingest(spark, scratch_dir, "table")
    assert sorted(r.review_id for r in table.collect()) == list(range(60))


def test_a_batch_is_shuffled_once(spark, scratch_dir, monkeypatch):
    """Repeats are found where the rows are written from."""
    plans, write = [], batches._write_folders

    def watched(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args)

    monkeypatch.setattr(batches, "_write_folders", watched)
    for review in ((1, 10), (2, 10)):
        _land(spark, f"{scratch_dir}/src", review)
        _ingest(spark, scratch_dir, "table")
    assert len(plans) == 2 and all(p.count("Exchange") == 1 for p in plans)


def _folder_times(path):
    return {folder: max(os.stat(os.path.join(path, folder, f)).st_mtime_ns for f in os.listdir(os.path.join(path, folder)))
            for folder in os.listdir(path) if "=" in folder}


def test_a_late_file_changes_only_its_own_week(spark, scratch_dir):
    for reviews in ([(1, 10), (2, 11)], [(3, 20), (1, 10)], [(4, 12)]):
        before = _folder_times(f"{scratch_dir}/out/weeks/totals") if os.path.exists(f"{scratch_dir}/out") else {}
        _land(spark, f"{scratch_dir}/src", *reviews)
        query, keeper = figures.figures_stream(S.review_stream(spark, f"{scratch_dir}/src"), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
        query.awaitTermination()
    after = _folder_times(f"{scratch_dir}/out/weeks/totals")
    assert {f for f in after if after[f] != before.get(f)} == {"week_end=2024-01-15"}
    assert {(r.week_end.day, r.reviews) for r in keeper.weeks().collect()} == {(15, 3), (22, 1)}
    assert [(r.reviews, r.points) for r in keeper.quarter_points().collect()] == [(4, 8)]


def test_a_replayed_batch_changes_nothing(spark, scratch_dir):
    _land(spark, f"{scratch_dir}/one", (1, 10), (2, 11))
    _land(spark, f"{scratch_dir}/two", (2, 11), (3, 12))
    keeper = figures.FigureKeeper(spark, f"{scratch_dir}/out")
    one, two = (spark.read.schema(schemas.REVIEWS).parquet(f"{scratch_dir}/{n}") for n in ("one", "two"))
    late = two.withColumn("review_id", F.col("review_id") + 10).withColumn("logged_at", F.lit("2024-03-01 00:00:00").cast("timestamp_ntz"))
    for number, batch in ((0, one), (1, two), (1, two), (2, late), (2, late), (3, late)):
        keeper(batch, number)
    assert [(r.week_end.day, r.reviews, r.points) for r in keeper.weeks().collect()] == [(15, 3, 6)]
    assert sorted((r.review_id, r.days_late) for r in keeper.late_reviews().collect()) == [(12, 39), (13, 39)]


def test_a_report_is_written_once(spark, scratch_dir):
    _land(spark, f"{scratch_dir}/src", (1, 1), (2, 31))
    batch = spark.read.schema(schemas.REVIEWS).parquet(f"{scratch_dir}/src")
    writer = batches.WeeklyReportWriter(spark, spark.createDataFrame([], schemas.REVIEWERS), f"{scratch_dir}/out")
    writer(batch, 0)
    written = _folder_times(f"{scratch_dir}/out/reports")
    writer(batch, 0)  # replayed after a stop
    assert len(written) == 3 and _folder_times(f"{scratch_dir}/out/reports") == written


def test_a_file_of_another_schema_stops_the_stream(spark, scratch_dir):
    _land(spark, f"{scratch_dir}/src", (1, 10))
    _land(spark, f"{scratch_dir}/src", (2, 10), columns=schemas.REVIEW_COLUMNS[:8])
    with pytest.raises(StreamingQueryException, match="missing column"):
        _ingest(spark, scratch_dir, "table")


def test_closed_weeks_without_reviews_get_a_report(spark, scratch_dir):
    _land(spark, f"{scratch_dir}/src", (1, 1), (2, 31))
    reviewers = spark.createDataFrame([], schemas.REVIEWERS)
    stream = S.review_stream(spark, f"{scratch_dir}/src")
    query, writer = batches.weekly_report_stream(stream, reviewers, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    query.awaitTermination()
    assert [r.week_end.day for r in writer.read().orderBy("week_end").collect()] == [8, 15, 22]
