"""Mixing of sources to target weights by Poisson replication.

Each source gets a rate: its target share of the output over its share of the input.  A
document appears as often as a Poisson draw with that mean says.  The draw inverts the
distribution at a uniform number made from a hash of the document and a seed, so it is the
same whenever a task runs again.  The copies are then shuffled over the whole output.

Everything is a DataFrame operation.  Rates above ``STEP_RATE`` are drawn as sums of
several draws, so the table to invert stays short.

Defined cases: a null source is a source of its own; a source without a target weight is left
out; weights for sources that do not occur are ignored; null and empty texts count as one
character, so that a source of such texts has a size; equal rows get equal draws.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm.tables import content_key, read_table
from revtally.operators.base import broadcast_if_small

STEP_RATE = 8.0
# Weights follow the size of a source to this power if none are given, so that small ones gain.
TEMPERING = 0.5
# Up to this many sources their rates (half a kilobyte each) are sent to every executor.
MAX_BROADCAST_SOURCES = 50_000
_TERMS = 60  # P(more than 60 at a mean of 8) is below 1e-30


def _cumulative(rate: Column) -> Column:
    """P(X <= k) for k = 0 .. ``_TERMS`` - 1, with X Poisson of this mean."""
    chances = [F.exp(-rate) * F.pow(rate, F.lit(k)) / float(math.factorial(k)) for k in range(_TERMS)]
    start = F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("all"))
    return F.aggregate(F.array(*chances), start, lambda acc, p: F.struct(
        (acc["sum"] + p).alias("sum"), F.concat(acc["all"], F.array(acc["sum"] + p)).alias("all")), lambda acc: acc["all"])


def _uniform(key: Column, seed: int, draw: Column) -> Column:
    """A number in [0, 1) with 53 random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, draw), 11) / F.lit(float(1 << 53))


def source_rates(docs: DataFrame, text_col: str, source_col: str, weights: DataFrame | None, size: float | None) -> DataFrame:
    """(source, rate): the mean number of times that a document of the source appears.

    ``weights`` has columns ``source`` and ``weight``; ``size`` is the wanted number of
    characters in all, by default the input's.
    """
    length = F.greatest(F.coalesce(F.length(F.col(f"`{text_col}`")), F.lit(1)), F.lit(1))
    sizes = docs.groupBy(F.col(f"`{source_col}`").cast("string").alias("source")).agg(F.sum(length).cast("double").alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(TEMPERING)))
    else:
        given = weights.groupBy(F.col("source").alias("wanted")).agg(F.sum("weight").cast("double").alias("weight"))
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("wanted"))).drop("wanted").filter("weight > 0")
    total = weighted.agg(F.sum("weight").alias("all_weight"))
    whole = sizes.agg(F.sum("size").alias("all_size"))
    wanted = F.lit(float(size)) if size is not None else F.col("all_size")
    return weighted.join(F.broadcast(total)).join(F.broadcast(whole)).select(
        "source", (F.col("weight") / F.col("all_weight") * wanted / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, size: float | None = None, seed: int = 0,
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` replicated to the target weights and shuffled, with ``copy`` (from 1), which
    replaces a column of that name."""
    rates = source_rates(docs, text_col, source_col, weights, size).select(
        "source", F.greatest(F.ceil(F.col("rate") / STEP_RATE), F.lit(1)).cast("int").alias("draws"), "rate")
    rates = rates.select("source", "draws", _cumulative(F.col("rate") / F.col("draws")).alias("cumulative"))
    rates = broadcast_if_small(rates, MAX_BROADCAST_SOURCES)
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(f"`{source_col}`").cast("string").alias("from"), content_key(docs, seed).alias("key"))
    drawn = keyed.join(rates, F.col("from").eqNullSafe(F.col("source"))).withColumn("copies", F.aggregate(
        F.sequence(F.lit(1), F.col("draws")), F.lit(0),
        lambda n, draw: n + F.size(F.filter("cumulative", lambda below: below <= _uniform(F.col("key"), seed, draw)))))
    copies = drawn.filter("copies > 0").select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "key", "copy")
    shuffled = copies.withColumn("order", order).repartition("order").sortWithinPartitions("order")
    return shuffled.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "copy"], "copy")


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as a training mix of about the same size, in which small sources have more weight."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
