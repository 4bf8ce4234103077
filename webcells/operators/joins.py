"""Joins by order instead of equality: the version valid at a moment, and keys inside ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webcells.functions.buckets import points_below, quantile_points, shuffle_partitions

RANGE_BUCKETS = 10_000
RANGES_A_BUCKET = 8


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, at: str, value: str,
               n_buckets: int | None = None) -> DataFrame:
    """Add to each fact the ``value`` of the newest version of its ``key`` that is not later than ``at``.

    Both sides have ``key`` and a whole number ``at``. A version of the very
    moment counts; of several versions of one moment the greatest value does.
    Facts without such a version, or with a null key or time, get null.

    Facts and versions are sorted together, in windows by key and bucket of
    time. The first facts of a bucket take the last version of earlier buckets
    from a small summary. So a key with many facts spreads over tasks, and no
    fact meets more than one version.
    """
    points = quantile_points(facts, at, n_buckets or shuffle_partitions(facts))
    row = F.struct(*facts.columns).alias("fact")
    none = lambda rows, column: F.lit(None).cast(rows.schema[column].dataType)
    together = (
        facts.select(F.col(key).alias("key"), F.col(at).alias("at"), row, none(versions, value).alias("value"), F.lit(1).alias("side"))
        .unionByName(versions.where(F.col(at).isNotNull() & F.col(value).isNotNull()).select(
            F.col(key).alias("key"), F.col(at).alias("at"), F.lit(None).cast(facts.schema).alias("fact"),
            F.col(value).alias("value"), F.lit(0).alias("side")))
        .withColumn("bucket", F.coalesce(points_below(F.col("at"), points), F.lit(0)))
    )
    inside = Window.partitionBy("key", "bucket").orderBy("at", "side", "value").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        together.groupBy("key", "bucket").agg(F.max(F.when(F.col("side") == 0, F.struct("at", "value"))).alias("newest"))
        .select("key", "bucket", F.last("newest", ignorenulls=True).over(earlier)["value"].alias("carried"))
        .where(F.col("carried").isNotNull())
    )
    seen = together.withColumn("seen", F.last("value", ignorenulls=True).over(inside)).where("side = 1")
    timed = F.col("fact")[at].isNotNull()
    return seen.join(carried, ["key", "bucket"], "left").select(
        "fact.*", F.when(timed, F.coalesce("seen", "carried")).alias(value))


def _split_points(ranges: DataFrame, start: str) -> list:
    """Starts of some ranges, in order, with about equally many ranges between them."""
    n = ranges.count()
    wanted = min(RANGE_BUCKETS, n // RANGES_A_BUCKET)
    if not wanted:
        return []
    # Twenty times as many as wanted make the distances even.
    drawn = ranges.select(start).sample(min(1.0, 20 * wanted / n), seed=1).orderBy(start).collect()
    return sorted({bytes(r[0]) if isinstance(r[0], bytearray) else r[0] for r in drawn[::max(1, len(drawn) // wanted)]})


def join_ranges(rows: DataFrame, ranges: DataFrame, key: Column, start: str = "start_key", stop: str = "stop_key") -> DataFrame:
    """Every row with every range that holds its ``key``: start <= key < stop.

    Keys are ordered (binary ones by unsigned bytes). The space of keys is cut
    at the starts of some of the ranges. A range goes to all buckets it
    touches, a row to its own, and only those meet; a wide range costs one
    copy for each bucket. Empty ranges and null bounds or keys match nothing.
    """
    usable = ranges.where(F.col(start) < F.col(stop))
    points = _split_points(usable, start)
    touched = usable.select(F.struct(*ranges.columns).alias("range"), F.explode(F.sequence(
        points_below(F.col(start), points), points_below(F.col(stop), points))).alias("bucket"))
    placed = (rows.select(F.struct(*rows.columns).alias("row"), key.alias("key")).where("key IS NOT NULL")
              .withColumn("bucket", points_below(F.col("key"), points)))
    inside = (F.col("key") >= F.col("range")[start]) & (F.col("key") < F.col("range")[stop])
    return placed.join(touched, "bucket").where(inside).select("range.*", "row.*")
