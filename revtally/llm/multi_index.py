"""Approximate nearest neighbours with an inverted multi-index.

The two halves of a vector are quantised apart, each to the nearest of ``cells`` centroids, so
the pairs of centroids cut the space finely at little cost.  A query walks the pairs by the
sum of its halves' inner products with them, best first, with a heap.  It stops when the pairs
hold a given share of all vectors and at least ``k`` besides the query's own, and those vectors are ranked by their exact inner product.

Vectors that are null, zero, or hold a null or non-finite number take no part.  The centroids
are fitted on a sample of bounded size; every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm.tables import read_table
from revtally.llm.vector_blocks import query_vectors, search_blocks, usable_vectors

CELLS = 64
SAMPLE = 16_384
# Share of the vectors that a query looks at.  Vectors without much structure need this much
# for a recall above 0.9; well clustered ones do with far less.
SHARE = 0.55


def fit_centroids(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    centres = np.unique(sample, axis=0)
    centres = centres[np.random.default_rng(0).permutation(len(centres))[:cells]]
    for _ in range(rounds):
        nearest = nearest_centroid(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def last_cell_sum(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> float:
    """Sum of the last pair walked: pairs from the highest sum until they hold ``wanted`` vectors."""
    i_order, j_order = np.argsort(-first), np.argsort(-second)
    a, b, counts = first[i_order].tolist(), second[j_order].tolist(), counts[np.ix_(i_order, j_order)].tolist()
    heap, held, total = [(-a[0] - b[0], 0, 0)], 0, 0.0
    while heap:
        total, i, j = heappop(heap)
        held += counts[i][j]
        if held >= wanted:
            break
        if i + 1 < len(a) and j == 0:
            heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
        if j + 1 < len(b):
            heappush(heap, (-a[i] - b[j + 1], i, j + 1))
    return -total


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    cells: int = CELLS, share: float = SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score) of about the ``k`` largest inner products of each query."""
    nonzero = F.exists("vector", lambda x: x != 0)
    vectors = usable_vectors(table, id_col, vector_col).filter(nonzero)
    queries = query_vectors(queries, id_col, vector_col).filter(nonzero)
    sample = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE).collect()
    models = {}
    for width in {len(r.vector) for r in sample}:
        rows = np.array([r.vector for r in sample if len(r.vector) == width])
        models[width] = [fit_centroids(half, cells) for half in np.split(rows, [width // 2], axis=1)]

    def cells_of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        halves = np.split(rows, [rows.shape[1] // 2], axis=1)
        return tuple(nearest_centroid(h, c) for h, c in zip(halves, models[rows.shape[1]]))

    def cell_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["vector"].map(len)):
                if width in models:
                    first, second = cells_of(np.stack(rows["vector"]))
                    yield pd.DataFrame({"width": width, "first": first, "second": second, "n": 1}).groupby(
                        ["width", "first", "second"], as_index=False).sum()

    counts = {w: np.zeros((len(a), len(b)), np.int64) for w, (a, b) in models.items()}
    for r in vectors.mapInPandas(cell_counts, "width int, first int, second int, n long").groupBy("width", "first", "second").sum("n").collect():
        counts[r.width][r.first, r.second] = r["sum(n)"]

    def with_reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reach = []
            for vector in batch["vector"]:
                if len(vector) in models:
                    sums = [c @ half for c, half in zip(models[len(vector)], np.split(vector, [len(vector) // 2]))]
                    held = int(counts[len(vector)].sum())
                    # k others and the query's own vector at least, where there are as many
                    reach.append(last_cell_sum(*sums, counts[len(vector)], min(held, max(share * held, k + 1))))
                else:
                    reach.append(0.0)
            yield batch.assign(reach=reach)

    def search(queries, asked, ids, rows):
        if rows.shape[1] not in models:  # a length that the sample lacks is rare: look at all
            return [(ids, (rows * q).sum(axis=1)) for q in asked]
        half, (a, b) = rows.shape[1] // 2, models[rows.shape[1]]
        first, second = cells_of(rows)
        order = np.argsort(first * len(b) + second, kind="stable")
        ids, rows, cell = ids[order], rows[order], (first * len(b) + second)[order]
        lists = np.flatnonzero(np.diff(cell, prepend=-1))
        near_a, near_b, results = asked[:, :half] @ a.T, asked[:, half:] @ b.T, []
        for q, one, two, reached in zip(asked, near_a, near_b, queries["reach"].to_pylist()):
            visited = one[cell[lists] // len(b)] + two[cell[lists] % len(b)] >= reached - 1e-12
            seen = np.flatnonzero(np.repeat(visited, np.diff(np.append(lists, len(cell)))))
            results.append((ids[seen], (rows[seen] * q).sum(axis=1)))
        return results

    queries = queries.mapInPandas(with_reach, "id long, vector array<double>, reach double")
    return search_blocks(vectors, queries, k, search, "double")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    table = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(table, table.filter("vec_id % 20 = 0"))
