"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.llm.tables import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Each node's neighbours, hung on the smallest node near it.

    With ``larger`` a node passes on its larger neighbours, else its smaller ones and itself.
    """
    both = edges.union(edges.select("v", "u"))
    near = both if larger else both.filter("v < u")
    least = near.groupBy("u").agg(F.min("v").alias("m"))
    if larger:
        moved = near.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
    else:
        moved = near.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m"))
    return moved.filter("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (u, v) that is not its component's smallest.

    Alternates two star operations until nothing changes, which takes a number of rounds
    that grows with the logarithm of the number of nodes.  Both keep the connections and
    never raise the number of edges above the first table's.
    """
    edges, before = saved(edges, "component-edges"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007), F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        edges, before = saved(_stars(_stars(edges, True), False), "component-edges"), now
