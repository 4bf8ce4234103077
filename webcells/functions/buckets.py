"""Ranges of an ordered value, so that a key with very many rows spreads over tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def points_below(value: Column, points: Sequence) -> Column:
    """How many of the sorted ``points`` are at or below ``value``.

    The points are one constant array, searched by halving, so the expression
    stays small and fast however many there are.
    """
    if not points:
        return F.lit(0)
    if isinstance(points[0], int):
        known = F.split(F.lit(",".join(map(str, points))), ",").cast("array<long>")
    else:
        known = F.array(*map(F.lit, points))
    # Each step adds a power of two to the number of points known to be at or below the value.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(points).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda below, step: F.when(
        F.get(known, below + step - 1) <= value, below + step).otherwise(below))


def quantile_points(rows: DataFrame, column: str, buckets: int) -> list[int]:
    """Points that cut the whole numbers of ``column`` into about equally full ``buckets``."""
    if buckets <= 1:
        return []
    shares = [i / buckets for i in range(1, buckets)]
    return sorted({int(c) for c in rows.approxQuantile(column, shares, min(0.001, 0.5 / buckets)) if c is not None})


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
