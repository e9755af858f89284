"""Positions and ranks within a report date without sorting a whole date in one task.

A window partitioned by report date alone puts every row of that date in one task.
Here rows are first counted per value of the leading sort key (few distinct values
per date), cumulative counts give each value's offset, and only rows sharing one
leading value are numbered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_positions(df: DataFrame, part: list[str], major: list[str], minor: list[str], name: str = "row_pos") -> DataFrame:
    """Add a 1-based position in (major, minor) ascending order within ``part``.

    ``major`` columns must be non-null; (major, minor) must be unique within ``part``.
    Only rows with equal ``part`` and ``major`` values meet in one window partition."""
    counts = df.groupBy(*part, *major).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy(*major).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(*part, *major).orderBy(*minor)
    return (
        df.join(offsets, part + major)
        .withColumn(name, (F.col("_off") + F.row_number().over(within)).cast("int"))
        .drop("_off")
    )


def add_rank_desc(df: DataFrame, part: list[str], value: str, name: str = "rank") -> DataFrame:
    """Add 1 + the number of rows of the same ``part`` with a strictly greater
    ``value``; nulls count as less than any number, so ties share a rank and the
    next rank skips.  Computed from per-value counts, so no window spans a date."""
    keyed = df.withColumn("_null", F.col(value).isNull()).withColumn("_v", F.coalesce(F.col(value), F.lit(0)))
    counts = keyed.groupBy(*part, "_null", "_v").agg(F.count(F.lit(1)).alias("_n"))
    above = (
        Window.partitionBy(*part)
        .orderBy(F.col("_null").asc(), F.col("_v").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = counts.withColumn(name, (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int")).drop("_n")
    return keyed.join(ranks, part + ["_null", "_v"]).drop("_null", "_v")
