"""Typed views of binary user cells, and the inverse encoding.

User rows keep text columns (``info:name``, ``info:city``, ``info:email``) as
UTF-8 and numeric columns (``stat:age``, ``stat:income``) as 4-byte big-endian
ints. Decoding pivots a row's newest cells into typed columns; encoding turns
typed rows back into cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webcells.functions.codec import decimal_text_bytes, int32_from_bytes, int32_to_bytes, utf8_bytes, utf8_text
from webcells.operators.cells import cell_columns, newest_cells

# (output column, family, qualifier, kind) of the user table.
USER_COLUMNS: Sequence[tuple[str, str, str, str]] = (
    ("name", "info", "name", "text"),
    ("city", "info", "city", "text"),
    ("email", "info", "email", "text"),
    ("age", "stat", "age", "int"),
    ("income", "stat", "income", "int"),
)


def decode_rows(cells: DataFrame, table_name: str, columns=USER_COLUMNS) -> DataFrame:
    """One typed row per row key of ``table_name``; a missing cell gives null."""
    newest = newest_cells(cells.where(F.col("table_name") == table_name))
    raw = newest.groupBy("row_key").agg(*[
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(name)
        for name, fam, qual, _ in columns
    ])
    decoders = {"text": utf8_text, "int": int32_from_bytes}
    return raw.select("row_key", *[decoders[kind](name).alias(name) for name, _, _, kind in columns])


def encode_rows(rows: DataFrame, table_name: str, columns=USER_COLUMNS) -> DataFrame:
    """One cell per non-null field of each typed row."""
    encoders = {"text": utf8_bytes, "int": int32_to_bytes}
    cells = F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                 encoders[kind](name).alias("value"))
        for name, fam, qual, kind in columns
    ])
    return (
        rows.select("row_key", F.explode(cells).alias("c"))
        .where(F.col("c.value").isNotNull())
        .select(F.lit(table_name).alias("table_name"), "row_key",
                F.col("c.family").alias("family"), F.col("c.qualifier").alias("qualifier"),
                F.col("c.value").alias("value"))
    )


def migrate_keys(cells: DataFrame) -> DataFrame:
    """Move rows from 4-byte integer keys to the same number as decimal text.

    Keys of ASCII digits are text already, also when 4 bytes long; keys that
    are neither stay as they are. Rows under both keys become one with the
    versions of both, and for the same cell and time the text key's value wins.
    A second migration changes nothing.
    """
    digits = F.hex("row_key")
    legacy = (F.octet_length("row_key") == 4) & (digits < "8") & ~digits.rlike("^(3[0-9])+$")
    moved = cells.withColumn("_text", ~legacy).withColumn(
        "row_key", F.when(legacy, decimal_text_bytes(int32_from_bytes("row_key"))).otherwise(F.col("row_key")))
    version = [*cell_columns(cells), "ts"]
    return moved.groupBy(*version).agg(F.max(F.struct("_text", "value"))["value"].alias("value"))
