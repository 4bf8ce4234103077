"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def _drawn(key: str) -> Column:
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_STEPS))


def bounded_sample(rows: DataFrame, key: str, at_most: int) -> DataFrame:
    """About ``at_most`` rows, chosen by a hash of ``key``; all rows when there are fewer.

    The same rows come back on every run and on every recomputation.
    """
    total = rows.count()
    if total <= at_most:
        return rows
    return rows.where(_drawn(key) < int(_STEPS * at_most / total))


def labelled_sample(rows: DataFrame, key: str, label: str, at_most: int, least: int) -> DataFrame:
    """Like ``bounded_sample``, with further rows of rare labels: about ``least`` of each, and never none.

    ``label`` has no nulls. Its distinct values come to the driver.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("n"), F.min(_drawn(key)).alias("first")).collect()
    total = sum(row["n"] for row in counts)
    if total <= at_most:
        return rows
    common = int(_STEPS * at_most / total)
    limits = {row[label]: max(int(_STEPS * min(least / row["n"], 1)), row["first"] + 1) for row in counts}
    rare = [F.when(F.col(label) == value, F.lit(limit)) for value, limit in limits.items() if limit > common]
    return rows.where(_drawn(key) < F.coalesce(*rare, F.lit(common)))
