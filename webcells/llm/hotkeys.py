"""Joins of many rows with one row per group, where a few groups may hold most rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webcells.functions.buckets import shuffle_partitions
from webcells.llm.spans import free_name


def busy_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, shares`` of the groups with more rows than an even shuffle partition holds.

    A group has as many shares as it would fill partitions. There are always
    fewer busy groups than shuffle partitions, and at most twice as many shares.
    """
    partitions = shuffle_partitions(rows)
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("shares")).checkpoint()
    total = sizes.agg(F.sum("shares")).first()[0] or 0
    return (sizes.where(F.col("shares") * partitions > total)
            .withColumn("shares", F.ceil(F.col("shares") * partitions / F.lit(total)).cast("int")))


def _matching(left: str, right: str, keys: list[str]) -> Column:
    """Equal keys, where null equals null."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.`{k}`").eqNullSafe(F.col(f"{right}.`{k}`")) for k in keys])


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], spread_by: str,
                busy: DataFrame | None = None) -> DataFrame:
    """Left join of ``rows`` with ``groups``, which has one row for each distinct ``keys``.

    Null keys match null keys. The row of a busy group is copied once for each
    of its shares, and rows pick their share by a hash of ``spread_by``, so a
    large group spreads over many tasks while all others are joined as they
    are. ``busy`` saves finding the ``busy_groups`` of the same rows again.
    """
    # Fewer rows than there are shuffle partitions, so every task can hold them.
    busy = F.broadcast(busy_groups(rows, keys) if busy is None else busy).alias("busy")
    share = free_name(rows.columns + groups.columns, "share")
    shares = F.coalesce(F.col("busy.shares"), F.lit(1))
    placed = lambda side, place: side.alias("side").join(busy, _matching("side", "busy", keys), "left").select(
        *[F.col(f"side.`{c}`") for c in side.columns], place.alias(share))
    left = placed(rows, F.pmod(F.xxhash64(F.col(f"side.`{spread_by}`")), shares).cast("int")).alias("left")
    right = placed(groups, F.explode(F.sequence(F.lit(0), shares - 1))).alias("right")
    return left.join(right, _matching("left", "right", [*keys, share]), "left").select(
        *[F.col(f"left.`{c}`") for c in rows.columns], *[F.col(f"right.`{c}`") for c in groups.columns if c not in keys])
