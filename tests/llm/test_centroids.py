"""Clusters of small vectors against step-by-step k-means in Python's integers."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from webcells.llm import centroids


def _by_hand(rows, clusters, rounds, seed=3):
    """(cluster, squared distance) of each row and the final centroids."""
    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(places))

    lot = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    places = [list(v) for _, v in lot[:clusters]]
    for _ in range(rounds):
        own = {}
        for _, vector in rows:
            own.setdefault(nearest(vector)[1], []).append(vector)
        for i, members in own.items():
            places[i] = [sum(column) // len(members) for column in zip(*members)]
    return [nearest(vector)[::-1] for _, vector in rows], places


@pytest.mark.parametrize("spread,copies", [(60, 1), (3, 4), (1 << 30, 1)])
def test_clusters_equal_plain_integer_steps(spark, spread, copies):
    rng = np.random.default_rng(spread)
    vectors = np.repeat(rng.integers(-spread, spread, (240 // copies, 6)), copies, axis=0).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, "x") for r in rows] + [(9000, None, "x")], "vec_id long, vector array<long>, cluster string")
    found = centroids.cluster_vectors(table, clusters=5, rounds=4)
    want, places = _by_hand(rows, 5, 4)
    got = {r.vec_id: (r.cluster, r.distance) for r in found.vectors.collect()}
    assert [got[i] for i, _ in rows] == [(c, min(d, centroids.LONG_MAX)) for c, d in want] and len(got) == len(rows)
    summed = {r.cluster: r for r in found.clusters.collect()}
    assert [summed[c].centroid for c in range(5)] == places
    assert sum(r.members for r in summed.values()) == len(rows)


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(4)
    for scale in (5, 1000, 10 ** 7):
        vectors, points = rng.integers(-scale, scale, (300, 64)), rng.integers(-scale, scale, (8, 64))
        pivots = vectors[:4]
        bounds = centroids.lower_bounds(centroids.pivot_distances(vectors, pivots), points, pivots)
        exact = centroids.pivot_distances(vectors, points)
        assert (bounds <= exact).all() and bounds.max() > 0


def test_few_equal_and_unusable_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert centroids.cluster_vectors(empty).vectors.count() == 0 and centroids.cluster_vectors(empty).clusters.count() == 0
    same = spark.createDataFrame([(1, [2, 2]), (1, [2, 2]), (None, [2, 2])], "vec_id long, vector array<long>")
    assert [(r.cluster, r.distance) for r in centroids.cluster_vectors(same).vectors.collect()] == [(0, 0)] * 3
    odd = spark.createDataFrame([([1.5, -0.001],), ([1.0],), ([1.0, float("nan")],), ([None, 1.0],), (None,), ([1e7, 3e38],)], "v array<float>")
    assert [r[0] for r in odd.select(centroids.quantized(F.col("v"), 2)).collect()] == [
        [1536, -2], None, None, None, None, [10240000000, centroids.LONG_MAX]]
