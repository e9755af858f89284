"""Exact top-k search by inner product with vector-approximation files.

Each block of vectors has an approximation: every number replaced by its cell among a few
equal ones.  A query first scans the approximations, which gives a lower and an upper bound of
each product.  Then it reads exact vectors from the highest upper bound down and stops when
the k-th best product so far is above every bound that is left.  The result is exact.

Numbers are turned into whole ones, ``floor(scale * x)``, and products are whole numbers too.
They must fit 64 bits.  Vectors that are null or hold a null or non-finite number take no part.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from revtally.llm.tables import read_table
from revtally.llm.vector_blocks import query_vectors, search_blocks, usable_vectors

SCALE = 1024
CELLS = 64  # per number
READ = 64  # exact vectors that are read at a time


def top_products(table: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                 scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest whole products of each query."""
    def search(queries, asked, ids, rows):
        asked, rows = (np.floor(scale * x).astype(np.int64) for x in (asked, rows))
        low = rows.min(axis=0)
        width = np.maximum(1, -(-(rows.max(axis=0) - low + 1) // CELLS))
        cells = ((rows - low) // width).astype(np.uint8)
        middle = low + cells * width + (width - 1) / 2
        results = []
        for query_id, q in zip(queries["id"].to_pylist(), asked.astype(np.float64)):
            estimate = middle @ q
            slack = np.abs(q) @ ((width - 1) / 2) + 1e-9 * (np.abs(q) @ np.abs(middle).max(axis=0, initial=0)) + 1e-6
            other = np.flatnonzero(ids != query_id)
            # No vector below the k-th best lower bound can be among the k best.
            if len(other) > k:
                kth = np.partition(estimate[other], -k)[-k]
                other = other[estimate[other] + slack >= kth - slack]
            other = other[np.argsort(-estimate[other])]
            scores, whole = np.empty(0, np.int64), q.astype(np.int64)
            for at in range(0, len(other), READ):
                if at >= k and np.partition(scores, -k)[-k] > estimate[other[at]] + slack:
                    break
                scores = np.append(scores, rows[other[at: at + READ]] @ whole)
            results.append((ids[other[: len(scores)]], scores))
        return results

    return search_blocks(usable_vectors(table, id_col, vector_col), query_vectors(queries, id_col, vector_col), k, search, "long")


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 largest whole products of every hundredth vector."""
    table = read_table(spark, tables_dir, "embeddings")
    return top_products(table, table.filter("vec_id % 100 = 0"))
