"""Searching a set of query vectors against all vectors, block by block.

Vectors are dealt into blocks by a hash of their id, queries into groups of bounded size, and
each task searches one block for one group.  So no task depends on how alike vectors are, and
only the best of each block meet in the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 48  # at least
BLOCK_ROWS = 20_000
QUERY_ROWS = 8_192

Search = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], "list[tuple[np.ndarray, np.ndarray]]"]


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows whose vector is not null and holds only finite numbers."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return table.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def query_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """The usable vectors, each id once: of rows that share an id the smallest vector is asked for."""
    return usable_vectors(table, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def search_blocks(vectors: DataFrame, queries: DataFrame, k: int, search: Search, score_type: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best vectors of each query, its own id left out.

    ``search(query rows, query vectors, ids, vectors)`` returns the ids and scores of at least
    the ``k`` best of a block for each query, whose own id may be among them.  Vectors are compared with those of the same length
    only.  Equal scores are ranked by the smaller id.
    """
    blocks = max(BLOCKS, math.ceil(vectors.count() / BLOCK_ROWS))
    groups = max(1, math.ceil(queries.count() / QUERY_ROWS))
    width, by = F.size("vector").alias("width"), ("width", "block", "part")
    dealt = vectors.select("*", width, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    asked = queries.select("*", width, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"))

    def run(asked: pa.Table, dealt: pa.Table) -> pa.Table:
        rows = []
        if asked.num_rows and dealt.num_rows:
            size = asked["width"][0].as_py()
            query_ids = asked["id"].to_numpy()
            found = search(asked, matrix(asked["vector"], size), dealt["id"].to_numpy(), matrix(dealt["vector"], size))
            for query, (ids, scores) in zip(query_ids, found):
                ids, scores = ids[ids != query], scores[ids != query]
                best = np.lexsort([ids, -scores])[:k]
                rows.append((np.full(len(best), query), ids[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [[], [], []]
        kinds = [pa.int64(), pa.int64(), pa.int64() if score_type == "long" else pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    best = asked.groupBy(*by).cogroup(dealt.groupBy(*by)).applyInArrow(run, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
