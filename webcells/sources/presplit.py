"""Cell tables laid out in key ranges given by split points.

``n`` split points give ``n + 1`` key ranges; a key belongs to the range
whose lower bound is the greatest split point at or below it (the first
range has none). Files are partitioned by range (``region``) and sorted by
key within each, so a key lookup reads one partition folder and Parquet
min/max statistics skip the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webcells.operators.cells import presplit_layout, undeclared_families


class UndeclaredFamilyError(ValueError):
    """Raised when a bulk load meets cells of families the table does not declare."""


def write_presplit(cells: DataFrame, path: str, families: Sequence[str], splits: Sequence) -> None:
    """Bulk-load distinct cell versions into ``path``, one folder per key range.

    ``path`` must be a new location. Cells of families outside ``families``
    abort the load before anything is written, with an error naming them.
    """
    bad = undeclared_families(cells, families)
    if bad:
        raise UndeclaredFamilyError(f"undeclared families: {', '.join(bad)}")
    presplit_layout(cells, splits).write.partitionBy("region").parquet(path)


def read_presplit(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a pre-split table; ``region`` is its partition column.

    With ``schema`` (which includes ``region``) an empty table reads as empty
    instead of failing schema inference.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def region_number(key, splits: Sequence) -> int:
    """Number of the key range that holds ``key``: the split points at or below it."""
    return sum(split <= key for split in splits)


def lookup_presplit(spark: SparkSession, path: str, splits: Sequence, key,
                    schema: T.StructType | None = None) -> DataFrame:
    """Cells of one row key, reading only the key's range folder.

    Catalyst cannot derive ``region`` from ``row_key``, so the region
    predicate is added here; it prunes partitions, and the key predicate is
    pushed into the Parquet scan of the one remaining folder.
    """
    table = read_presplit(spark, path, schema)
    return table.where((F.col("region") == region_number(key, splits)) & (F.col("row_key") == F.lit(key)))
