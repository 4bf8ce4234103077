"""Jobs over the log of searches: demand as a stream, and spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webcells.functions.text import text_terms
from webcells.operators.spelling import nearest_terms
from webcells.plans.crawl_jobs import crawl_state
from webcells.plans.index_jobs import page_texts
from webcells.plans.storage import JobRun, read_stream
from webcells.sources.tables import SEARCH_LOG_SCHEMA, search_log, table_path
from webcells.streaming.bursts import bursts, topics

FILES_PER_TRIGGER = 64


def run_search_bursts(spark: SparkSession, source: str, run: JobRun,
                      max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Follow the searches in ``source`` until there are no new ones, and report all bursts so far.

    The topics of new searches are appended to the run's ``topics`` folder with
    exactly-once file commits. A rerun with the same run reads only what is new,
    also after a stop midway. Searches may arrive in any order, however late.
    """
    searches = read_stream(spark, source, SEARCH_LOG_SCHEMA, max_files_per_trigger)
    query = (topics(searches).writeStream.format("parquet").option("path", run.path("topics"))
             .option("checkpointLocation", run.path("checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return bursts(spark.read.schema("topic string, issued_at timestamp").parquet(run.path("topics")))


def search_bursts(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """When each topic was in demand: runs of the same search less than a day apart."""
    return run_search_bursts(spark, table_path(tables_dir, "search_log"), run or JobRun(spark, "search_bursts"))


def search_corrections(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Words of logged searches that no fetched page has, with the nearest spelling that one has.

    Of equally near spellings the one found on most pages is suggested.
    """
    run = run or JobRun(spark, "search_corrections")
    newest, pages = crawl_state(spark, tables_dir, "f", "p", "il")
    known = run.stage("terms", lambda: text_terms(page_texts(newest, pages), "text", "url").distinct()
                      .groupBy("term").agg(F.count("*").alias("weight")))
    asked = text_terms(search_log(spark, tables_dir), "query_text", "query_id").distinct()
    unknown = run.stage("unknown", lambda: asked.groupBy("term").agg(F.count("*").alias("n_searches"))
                        .join(known, "term", "left_anti"))
    return unknown.join(nearest_terms(unknown, known), "term", "left").select("term", "n_searches", "suggestion", "edits")
