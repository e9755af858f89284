"""Weekly and quarterly figures that each batch of reviews updates.

Layout under the keeper's folder:

* ``reviews``: every review once, by day and batch.
* ``late``: the quarantine of reviews logged after their week closed.  Rows are only ever added.
* ``weeks/changes`` and ``quarters/changes``: what each batch added to each period.
* ``weeks/totals`` and ``quarters/totals``: the sum of a period's changes.

A batch writes folders of its own and then renews the totals of the periods that it changed, from
their changes.  Other periods are neither read nor written, so a week that gets no more reviews
costs nothing.  Every step writes the same again if a batch is replayed after a stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revtally.operators import base
from revtally.session import reliable_checkpoint
from revtally.streaming import reviews as S
from revtally.streaming.batches import merge_new_reviews, replace_folders

_SUMS = "reviewer_id long, reviews long, points long, risk_total decimal(22,2), risk_scored long"
WEEKS = f"{_SUMS}, risk_category string, week_end date"
QUARTERS = f"{_SUMS}, quarter_start date"
LATE = "review_id long, week_end date, reviewed_at timestamp_ntz, logged_at timestamp_ntz, days_late int, batch long"


class FigureKeeper:
    """foreachBatch handler that keeps the figures under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir

    def _path(self, *names: str) -> str:
        return os.path.join(self.out_dir, *names)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # read several times below, and the table holds them in many small files
        new = reliable_checkpoint(merge_new_reviews(self.spark, batch, batch_id, self._path("reviews")))
        number = F.lit(batch_id).cast("long")
        replace_folders(S.late_reviews(new).withColumn("batch", number), self._path("late"), "batch")
        for name, sums, period, *keys in (
            ("weeks", S.week_sums(new), "week_end", "reviewer_id", "risk_category"),
            ("quarters", S.quarter_sums(new), "quarter_start", "reviewer_id"),
        ):
            changes = self._path(name, "changes")
            replace_folders(sums.withColumn("batch", number), changes, period, "batch")
            # one small row per period of the batch
            touched = [r[0] for r in sums.select(period).distinct().collect()]
            if touched:
                folders = [os.path.join(changes, f"{period}={p}") for p in touched]
                totals = base.rollup_totals(self.spark.read.option("basePath", changes).parquet(*folders), period, *keys)
                replace_folders(totals, self._path(name, "totals"), period)

    def weeks(self) -> DataFrame:
        """Sums per week, reviewer and risk category, for the figures in ``reviews``."""
        return self.spark.read.schema(WEEKS).parquet(self._path("weeks", "totals"))

    def quarter_points(self) -> DataFrame:
        """(quarter_start, reviewer_id, points, reviews) of every quarter with counted reviews, open ones included."""
        return self.spark.read.schema(QUARTERS).parquet(self._path("quarters", "totals")).select("quarter_start", "reviewer_id", "points", "reviews")

    def late_reviews(self) -> DataFrame:
        return self.spark.read.schema(LATE).parquet(self._path("late")).drop("batch")


def figures_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> tuple[StreamingQuery, FigureKeeper]:
    """Bring the figures under ``out_dir`` up to date with the reviews that have landed."""
    keeper = FigureKeeper(stream.sparkSession, out_dir)
    return S.start(stream, keeper, checkpoint), keeper
