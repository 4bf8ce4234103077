"""Delimited text tables in the warehouse text format.

The format has no quoting: fields are split on a separator, ``\\N`` stands for
null, a missing field is null and extra fields are ignored. A numeric field
that is not an optional sign followed by decimal digits in range reads as
null; spaces, a byte order mark or letters make it unreadable. Text fields
are kept verbatim.

Writing is the inverse: null becomes ``\\N``, and a value that contains the
separator or a line break is refused, since it could not be read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "\\N"

_INTEGRAL = {
    "int": r"\A[+-]?[0-9]+\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "smallint": r"\A[+-]?[0-9]+\z",
    "tinyint": r"\A[+-]?[0-9]+\z",
}


def _field(text: Column, type_name: str) -> Column:
    nulled = F.when(text != F.lit(NULL_TEXT), text)
    if type_name == "string":
        return nulled
    if type_name in _INTEGRAL:
        return F.when(nulled.rlike(_INTEGRAL[type_name]), nulled.try_cast(type_name))
    return nulled.try_cast(type_name)


def parse_lines(lines: DataFrame, schema: T.StructType, sep: str = ",",
                line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Parse a column of text lines into typed columns of ``schema``."""
    fields = F.split(F.col(line_col), _regex_literal(sep), -1)
    typed = [
        _field(F.get(fields, i), f.dataType.simpleString()).cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return lines.select(*keep, *typed)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read text files as a typed table, one row per ``\\n``-terminated line.

    Only ``\\n`` ends a line; a ``\\r`` before it stays part of the last field.
    """
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return parse_lines(lines, schema, sep)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def format_lines(rows: DataFrame, columns: Sequence[str], sep: str = ",",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Format typed rows as text lines.

    Adds ``line`` (null when rejected) and ``rejected``: a row is rejected when
    a text value contains the separator, ``\\n`` or ``\\r``.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in columns]
    bad = F.lit(False)
    for c in columns:
        value = F.col(c).cast("string")
        bad = bad | F.coalesce(
            value.contains(sep) | value.contains("\n") | value.contains("\r"), F.lit(False)
        )
    return rows.select(
        *keep,
        F.when(~bad, F.concat_ws(sep, *texts)).alias("line"),
        bad.alias("rejected"),
    )


def write_delimited(formatted: DataFrame, path: str) -> None:
    """Write the accepted lines as text files; ``path`` must be a new location."""
    formatted.where(~F.col("rejected")).select("line").write.option("lineSep", "\n").text(path)
