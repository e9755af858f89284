"""Clusters against a plain computation in Python's whole numbers.  All vectors are made up."""

import hashlib
import math
import random

import numpy as np
import pytest

from revtally.llm.centroid_clusters import Bisectors, assign_clusters, fit_centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k, rounds, width, scale=64):
    kept = {i: [math.floor(scale * x) for x in v] for i, v in rows if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    for _ in range(rounds):
        near = {i: nearest(v)[1] for i, v in kept.items()}
        for n in set(near.values()):
            own = [kept[i] for i in kept if near[i] == n]
            centroids[n] = [sum(c) // len(own) for c in zip(*own)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centroids


def test_clusters_match_a_plain_computation(spark):
    pick = random.Random(2)
    rows = [(i, [pick.choice([-1.5, -0.25, 0.0, 0.5, 2.0]) for _ in range(4)]) for i in range(300)]  # few values, so many ties
    rows += [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0, None, 0.0, 0.0]), (304, [float("nan")] * 4), (305, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, v, "kept out") for i, v in rows], SCHEMA).repartition(3)
    want, centroids = plain_clusters(rows, 16, 3, 4)
    fitted = fit_centroids(table, 4)
    assert fitted.tolist() == centroids
    got = assign_clusters(table, fitted)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == want


def test_the_tournament_finds_the_nearest_and_prefers_the_smaller_number():
    random_ = np.random.default_rng(4)
    centroids, vectors = random_.integers(-3, 4, (9, 3)), random_.integers(-4, 5, (2000, 3))
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    winner, distance = Bisectors(centroids).nearest(vectors)
    assert (winner == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_small_and_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert assign_clusters(empty, fit_centroids(empty, 4)).count() == 0
    same = spark.createDataFrame([(1, [0.5, 1.0], "")] * 3 + [(None, [9.0, 9.0], "")], SCHEMA)
    got = assign_clusters(same, fit_centroids(same, 2)).collect()
    assert len(got) == 4 and {r.distance for r in got} == {0}
    with pytest.raises(Exception, match="is beyond"):
        fit_centroids(spark.createDataFrame([(1, [1e30, 0.0], "")], SCHEMA), 2)
