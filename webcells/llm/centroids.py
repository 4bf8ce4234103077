"""Exact k-means on integer vectors, with fewer distances thanks to Ptolemy's inequality.

For four points, the products of opposite sides bound the product of the
diagonals. With two fixed pivots p and s, a vector x and a centroid c that
gives a lower bound for their distance from distances to the pivots alone:

    |x c| >= | |x p| |c s| - |x s| |c p| | / |p s|

Distances from vectors to pivots never change, so they are computed once and
stored beside the vectors. A round needs the few distances from centroids to
pivots, bounds them against the nearest centroid found so far, rounded so that
no candidate is lost, and computes the distances that are left in integers.

Vectors stay where they are; a round sends the centroids out and gets sums for
each centroid back, both of a size that does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLUSTERS = 8
ROUNDS = 10
PIVOTS = 4
# Below this, the squared distance of two vectors of 64 components fits 64 bits; beyond it, Python's integers take over.
SMALL = 1 << 27
LONG_MAX = (1 << 63) - 1
# Relative error that rounding can leave in a bound, with room to spare.
ROUNDING = 1e-9


class Clustering(NamedTuple):
    """Vectors with ``cluster`` and squared ``distance``; clusters with ``cluster, centroid, members, inertia``."""

    vectors: DataFrame
    clusters: DataFrame


def quantized(vector: Column, length: int, scale: int = 1024) -> Column:
    """Components as longs floor(scale * x); null unless there are ``length`` of them, all finite.

    Components beyond the range of a long count as its end.
    """
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) == length) & finite, F.transform(numbers, lambda x: F.floor(x * float(scale))))


def _exact(vectors: np.ndarray) -> np.ndarray:
    """Integers in which squared distances can't overflow."""
    return vectors if vectors.dtype == object or not vectors.size or np.abs(vectors.astype(np.float64)).max() < SMALL else vectors.astype(object)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((vectors - point) ** 2).sum(axis=1)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot."""
    away = vectors.astype(np.float64)[:, None] - pivots.astype(np.float64)
    return np.sqrt((away ** 2).sum(axis=2))


def lower_bounds(cached: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Safe lower bound of the distance of every vector to every centroid."""
    bounds, to_pivots, apart = np.zeros((len(cached), len(centroids))), pivot_distances(centroids, pivots), pivot_distances(pivots, pivots)
    for p, s in combinations(range(len(pivots)), 2):
        if apart[p, s]:
            one, other = np.outer(cached[:, p], to_pivots[:, s]), np.outer(cached[:, s], to_pivots[:, p])
            np.maximum(bounds, (np.abs(one - other) - ROUNDING * (one + other)) / apart[p, s], out=bounds)
    return bounds * (1 - ROUNDING)


def nearest(vectors: np.ndarray, cached: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid; ties go to the smaller number."""
    vectors, centroids = _exact(vectors), _exact(centroids)
    bounds = lower_bounds(cached, centroids, pivots)
    # The centroid with the lowest bound sets the distance to beat.
    cluster = bounds.argmin(axis=1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    for c, centroid in enumerate(centroids):
        left = np.flatnonzero((bounds[:, c] ** 2 <= distance.astype(np.float64) * (1 + ROUNDING)) & (cluster != c))
        found = squared_distances(vectors[left], centroid)
        closer = (found < distance[left]) | (found == distance[left]) & (c < cluster[left])
        cluster[left[closer]], distance[left[closer]] = c, found[closer]
    return cluster, distance


def _next_centroids(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Componentwise floor of the mean of each centroid's vectors; those without vectors stay."""
    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for frame in frames:
            if len(frame):
                vectors, cached = np.stack(frame["vector"].to_numpy()), np.stack(frame["pivots"].to_numpy())
                cluster, _ = nearest(vectors, cached, centroids, pivots)
                for c in np.unique(cluster):
                    own = _exact(vectors[cluster == c])
                    members, total = totals.get(c, (0, 0))
                    totals[c] = members + len(own), total + own.sum(axis=0).astype(object)
        for c, (members, total) in totals.items():
            yield pd.DataFrame({"cluster": int(c), "place": range(len(total)), "total": [Decimal(int(t)) for t in total], "members": members})

    means = (stored.select("vector", "pivots").mapInPandas(sums, "cluster int, place int, total decimal(38,0), members long")
             .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")))
    moved = centroids.astype(object)
    for cluster, place, total, members in means.collect():
        moved[cluster, place] = int(total) // members
    return moved.astype(np.int64)


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, seed: int = 3, pivots: int = PIVOTS) -> Clustering:
    """k-means clusters of integer vectors of one length (``array<long>``).

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:key``. Each of ``rounds`` rounds assigns every vector to its nearest
    centroid and moves centroids to the floor of their mean; then vectors are
    assigned once more. All results are exact.

    Null vectors are left out. Null keys are kept and come last when centroids
    are picked; rows with equal keys go by their vectors. Fewer vectors than
    ``clusters`` give fewer clusters, no vectors none. Squared distances and
    sums of them that exceed a long are reported as the largest long. Other
    columns are left out.
    """
    usable = vectors.where(F.col(vector).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    drawn = usable.orderBy(lot.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in drawn], np.int64) if drawn else np.zeros((0, 0), np.int64)
    anchors = centroids[:pivots]

    @F.pandas_udf("array<double>")
    def to_pivots(found: pd.Series) -> pd.Series:
        return pd.Series(list(pivot_distances(np.stack(found.to_numpy()), anchors)) if len(found) else [])

    measured = usable.withColumn("pivots", to_pivots("vector")).checkpoint()
    for _ in range(rounds if drawn else 0):
        moved = _next_centroids(measured, centroids, anchors)
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved

    @F.pandas_udf("cluster int, distance long")
    def assign(found: pd.Series, cached: pd.Series) -> pd.DataFrame:
        if not len(found):
            return pd.DataFrame({"cluster": [], "distance": []})
        cluster, distance = nearest(np.stack(found.to_numpy()), np.stack(cached.to_numpy()), centroids, anchors)
        return pd.DataFrame({"cluster": cluster, "distance": np.minimum(distance, LONG_MAX).astype(np.int64)})

    assigned = (measured.withColumn("nearest", assign("vector", "pivots"))
                .select(F.col("id").alias(key), F.col("vector").alias(vector), "nearest.*").checkpoint())
    places = vectors.sparkSession.createDataFrame([(c, centroid.tolist()) for c, centroid in enumerate(centroids)],
                                                  "cluster int, centroid array<long>")
    inertia = F.least(F.sum(F.col("distance").cast("decimal(38,0)")), F.lit(Decimal(LONG_MAX))).cast("long")
    sums = assigned.groupBy("cluster").agg(F.count("*").alias("members"), inertia.alias("inertia"))
    return Clustering(assigned, places.join(F.broadcast(sums), "cluster", "left").fillna(0, ["members", "inertia"]))
