"""Bursts of demand: runs of searches for one topic with short pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webcells.functions.text import term_line

HOUR_US = 3_600_000_000
PAUSE_HOURS = 24


def topics(searches: DataFrame) -> DataFrame:
    """``topic, issued_at`` of every search with a term; case, spacing and punctuation make no difference."""
    return searches.select(term_line("query_text").alias("topic"), "issued_at").where("topic IS NOT NULL")


def bursts(asked: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Longest runs of a topic in which each search is under ``pause_hours`` after the one before.

    Columns: ``topic, started_at, ended_at, n_searches``. Searches of one hour
    always belong together, so they are summed up first, before any shuffle. A
    popular topic then has one row for each hour, not for each search.
    """
    at = F.unix_micros("issued_at")
    hours = (asked.where("issued_at IS NOT NULL").groupBy("topic", F.floor(at / HOUR_US).alias("hour"))
             .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n")))
    in_order = Window.partitionBy("topic").orderBy("hour")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= pause_hours * HOUR_US, F.lit(True))
    return (hours.withColumn("starts", starts.cast("int")).withColumn("burst", F.sum("starts").over(in_order))
            .groupBy("topic", "burst").agg(F.timestamp_micros(F.min("first")).alias("started_at"),
                                           F.timestamp_micros(F.max("last")).alias("ended_at"), F.sum("n").alias("n_searches"))
            .drop("burst"))
