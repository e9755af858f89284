"""Clusters of vectors around centroids, assigned by a tournament of bisectors.

Vectors are turned into whole numbers, ``floor(scale * x)``, so every step is exact.  For each
pair of centroids the plane halfway between them is worked out once, as a whole normal and a
threshold.  A vector's tournament starts with centroid 0; each later centroid challenges the
winner so far, and the side of their plane on which the vector lies decides.  On the plane
itself the smaller number stays.  So k - 1 sign tests find the nearest centroid, and only its
distance is computed.

Each round sums the vectors of every cluster within the tasks and moves the centroids to the
floored means; only these sums, k times the number of components, reach the driver.

Defined cases: vectors that are null, of another length, or hold a null or non-finite number
take no part; repeated rows count each; with fewer vectors than ``k`` each is a centroid; an
empty cluster keeps its centroid; an empty table gives no rows.  A component beyond
``MAX_COMPONENT`` after scaling fails the job, since distances might not fit 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm.tables import read_table, saved

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
MAX_COMPONENT = 1 << 26


def whole_vectors(batch: pa.RecordBatch, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and whole components of the usable vectors in ``batch``."""
    column = batch["vector"]
    fits = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), width), False).to_numpy(zero_copy_only=False))
    numbers = column.take(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)  # null becomes NaN
    finite = np.isfinite(numbers).all(axis=1)
    whole = np.floor(scale * numbers[finite])
    if (np.abs(whole) > MAX_COMPONENT).any():
        raise ValueError(f"a component times {scale} is beyond {MAX_COMPONENT}")
    return fits[finite], whole.astype(np.int64)


class Bisectors:
    """The planes halfway between every two of ``centroids``, in whole numbers."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        k, width = centroids.shape
        self.normals = np.zeros((k, k, width), np.int64)
        self.thresholds = np.zeros((k, k), np.int64)
        for i, j in combinations(range(k), 2):
            self.normals[i, j] = 2 * (centroids[j] - centroids[i])
            self.thresholds[i, j] = (centroids[j] ** 2).sum() - (centroids[i] ** 2).sum()

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid."""
        winner = np.zeros(len(vectors), np.int64)
        for challenger in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, challenger]) - self.thresholds[winner, challenger]
            winner[side > 0] = challenger
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def _vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return table.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))


def first_centroids(vectors: DataFrame, k: int, width: int, scale: int, seed: int) -> np.ndarray:
    """The ``k`` usable vectors with the smallest SHA-256 of ``seed:id``, in that order."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = whole_vectors(batch, width, scale)
            order = batch["digest"].take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([order, pa.array(list(whole), pa.list_(pa.int64()))], ["digest", "whole"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    ranked = vectors.select("vector", digest.alias("digest")).mapInArrow(usable, "digest string, whole array<long>")
    rows = ranked.orderBy(F.col("digest").asc_nulls_last(), "whole").limit(k).collect()
    return np.array([r.whole for r in rows], np.int64).reshape(len(rows), width)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid at the floored mean of the vectors nearest to it."""
    planes, width = Bisectors(centroids), centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, whole = whole_vectors(batch, width, scale)
            cluster, _ = planes.nearest(whole)
            present = np.unique(cluster)
            total = [whole[cluster == c].sum(axis=0) for c in present]
            yield pa.RecordBatch.from_arrays(
                [pa.array(present), pa.array(np.bincount(cluster)[present]), pa.array(total, pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, n long, total array<long>")
    exact = parts.select("cluster", "n", F.posexplode("total").alias("component", "total")).groupBy("cluster", "component").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    for r in exact.collect():
        moved[r.cluster, r.component] = int(r.total) // r.n
    return moved


def fit_centroids(table: DataFrame, width: int, k: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 1,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """The centroids after ``rounds`` rounds over all usable vectors, one whole vector per row."""
    vectors = _vectors(table, id_col, vector_col)
    centroids = first_centroids(vectors, k, width, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids, scale)
    return centroids


def assign_clusters(table: DataFrame, centroids: np.ndarray, scale: int = SCALE, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(``id_col``, cluster, distance) of every usable vector; the distance is squared."""
    vectors, width = _vectors(table, id_col, vector_col), centroids.shape[1]
    kind = vectors.schema["id"].dataType.simpleString()
    if not len(centroids):
        return vectors.limit(0).select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    planes = Bisectors(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = whole_vectors(batch, width, scale)
            cluster, distance = planes.nearest(whole)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows)), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return vectors.mapInArrow(assigned, f"id {kind}, cluster int, distance long").withColumnRenamed("id", id_col)


def centroid_clusters_job(spark: SparkSession, tables_dir: str, width: int = 64) -> DataFrame:
    """Every vector's cluster and distance, the spread of its cluster and of all, and a digest of its centroid."""
    table = read_table(spark, tables_dir, "embeddings")
    centroids = fit_centroids(table, width)
    found = saved(assign_clusters(table, centroids), "vector-clusters")
    spread = {r.cluster: int(r.spread) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    figures = spark.createDataFrame([(c, s, sum(spread.values()), digests[c]) for c, s in spread.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
