"""Monthly usage from a call log kept as cells.

A call is one row, keyed ``caller_R_n``: R is the largest 64-bit integer minus
the call's epoch milliseconds, so newer calls sort first, and n tells calls of
the same moment apart. Its columns are ``f:kind``, ``f:duration`` and
``f:callee``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webcells.functions.codec import int32_from_bytes
from webcells.operators.cells import DAY_MS, TIME_END_MS

KEY = r"(?s)\A(.+)_([0-9]{19})_[0-9]+\z"
LONG_MAX = (1 << 63) - 1


def calls(cells: DataFrame) -> DataFrame:
    """One row per call: ``row_key, caller, month, kind, duration, callee``, the last three as newest bytes.

    ``caller`` and ``month`` are null when the key has another form or its time
    lies outside the years 1970 to 9999. A call has few cells, so one
    aggregation by key finds the newest value of each column.
    """
    def newest(qualifier: str):
        cell = (F.col("family") == "f") & (F.col("qualifier") == qualifier)
        return F.max(F.when(cell, F.struct("ts", "value")))["value"].alias(qualifier)

    key = F.when(F.is_valid_utf8(F.col("row_key").cast("string")), F.col("row_key").cast("string"))
    # Digits beyond the 64-bit range give null: they would lie before 1970.
    at = F.lit(LONG_MAX) - F.regexp_extract(key, KEY, 2).try_cast("long")
    rows = cells.groupBy("row_key").agg(*[newest(q) for q in ("kind", "duration", "callee")])
    timed = rows.select("*", F.regexp_extract(key, KEY, 1).alias("caller"), F.when(at < TIME_END_MS, at).alias("at"))
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("at") / DAY_MS).cast("int")), "month")
    return timed.select("row_key", F.when(F.col("at").isNotNull(), F.col("caller")).alias("caller"), month.alias("month"),
                        "kind", "duration", "callee")


def weeks_before(row_keys: DataFrame, span_ms: int = 7 * DAY_MS) -> DataFrame:
    """Key ranges ``start_key, stop_key`` from each call in ``row_keys`` back over ``span_ms``, the call included.

    Newer calls sort first, so a range starts at its call. Keys of another
    form give none, and equal ranges count once.
    """
    key = F.when(F.is_valid_utf8(F.col("row_key").cast("string")), F.col("row_key").cast("string"))
    at = F.regexp_extract(key, KEY, 2)
    # The end of a range can lie beyond the largest long.
    until = F.lpad((at.try_cast("decimal(20,0)") + F.lit(span_ms)).cast("string"), 19, "0")
    bound = lambda time: F.concat(F.regexp_extract(key, KEY, 1), F.lit("_"), time).cast("binary")
    valid = F.coalesce((F.lit(LONG_MAX) - at.try_cast("long")).between(0, TIME_END_MS - 1), F.lit(False))
    return row_keys.where(valid).select(bound(at).alias("start_key"), bound(until).alias("stop_key")).distinct()


def usage_by_month(well_formed: DataFrame) -> DataFrame:
    """Calls, missed calls, total duration and distinct callees per caller and calendar month (UTC)."""
    seconds = F.coalesce(int32_from_bytes("duration").cast("long"), F.lit(0))
    return well_formed.groupBy("caller", "month").agg(
        F.count("*").alias("n_calls"), F.count_if(F.coalesce(F.col("kind") == b"missed", F.lit(False))).alias("n_missed"),
        F.sum(seconds).alias("total_duration"), F.countDistinct("callee").alias("n_callees"))
