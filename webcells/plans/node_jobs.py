"""Jobs over the coordination-service request log (``znode_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webcells.plans.storage import JobRun, last_committed_batch, read_stream
from webcells.sources.tables import ZNODE_LOG_SCHEMA, table_path, znode_log
from webcells.streaming import changes, corrections
from webcells.streaming import feed_stream

ALLOWED_LATENESS = "1 day"
FILES_PER_TRIGGER = 16
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Created, changed, deleted and children-changed notifications of the whole log."""
    return changes.change_feed(znode_log(spark, tables_dir))


def change_feed_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed as a live subscriber gets it, with events taken back when late requests arrive."""
    return corrections.feed_corrections(znode_log(spark, tables_dir))


def node_state_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes present after the whole log, with their data and version counters."""
    return changes.node_snapshot(znode_log(spark, tables_dir))


def run_change_feed_stream(spark: SparkSession, source: str, run: JobRun,
                           allowed_lateness: str = ALLOWED_LATENESS,
                           max_files_per_trigger: int | None = FILES_PER_TRIGGER,
                           finish: bool = True) -> DataFrame:
    """Run the streaming feed over ``source`` until it has no new data.

    Events are appended to the run's ``events`` folder with exactly-once file
    commits, and progress lives in the run's ``checkpoint`` folder, so a
    rerun with the same run resumes where the last one stopped. With
    ``finish`` the requests still held back are released as well, which is
    right when the input is complete. They stay in the stream's state, so a
    later run over more input goes on from there. Requests that arrive after a
    later one of their path was released are worked in at the end, by
    replaying those paths, however late they are. So files may arrive in any
    order.
    """
    requests = read_stream(spark, source, ZNODE_LOG_SCHEMA, max_files_per_trigger)
    events = feed_stream.change_feed_stream(requests, allowed_lateness)
    before = spark.conf.get(EMPTY_BATCHES)
    # Batches without new data would go on for as long as requests are held.
    spark.conf.set(EMPTY_BATCHES, "false")
    try:
        query = (
            events.writeStream.format("parquet")
            .option("path", run.path("events"))
            .option("checkpointLocation", run.path("checkpoint"))
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(EMPTY_BATCHES, before)
    query.awaitTermination()
    streamed = spark.read.schema(feed_stream.EVENT_SCHEMA).parquet(run.path("events"))
    if not finish:
        return streamed.where(F.col("event") != feed_stream.LATE)
    batch = last_committed_batch(spark, run.path("checkpoint"))
    if batch is None:
        return streamed  # no batch ran, so no request is held
    # The held requests belong to this batch; after another one they are others.
    tail = run.stage(f"drained-{batch}", lambda: feed_stream.drain(spark, run.path("checkpoint")))
    log = spark.read.schema(ZNODE_LOG_SCHEMA).parquet(source)
    return feed_stream.corrected(streamed.unionByName(tail), log)


def change_feed_stream(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """The change feed produced by reading the request log as a stream."""
    run = run or JobRun(spark, "change_feed_stream")
    return run_change_feed_stream(spark, table_path(tables_dir, "znode_log"), run)


# Reference SQL (DuckDB) over the stored tables, one statement per job.

_REQUESTS = """
WITH requests AS (SELECT DISTINCT ON (path, seq) path, seq, op, value FROM znode_log),
ordered AS (
  SELECT *, lag(op) OVER (PARTITION BY path ORDER BY seq) AS prev_op FROM requests)"""

CHANGE_FEED_SQL = _REQUESTS + """,
own AS (
  SELECT path, seq,
         CASE WHEN op = 'put' AND coalesce(prev_op, '') <> 'put' THEN 'created'
              WHEN op = 'put' THEN 'changed'
              WHEN prev_op = 'put' THEN 'deleted' END AS event
  FROM ordered)
SELECT path, seq, event FROM own WHERE event IS NOT NULL
UNION ALL
SELECT CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/'
            ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END, seq, 'children_changed'
FROM own WHERE event IN ('created', 'deleted')"""

NODE_STATE_SNAPSHOT_SQL = _REQUESTS + """,
last AS (
  SELECT path, arg_max(op, seq) AS last_op, max(seq) FILTER (WHERE op = 'delete') AS last_delete
  FROM requests GROUP BY path),
since AS (
  SELECT r.* FROM requests r JOIN last l USING (path)
  WHERE l.last_op = 'put' AND r.op = 'put' AND (l.last_delete IS NULL OR r.seq > l.last_delete))
SELECT path, arg_max(value, seq) AS value, min(seq) AS created_seq, max(seq) AS modified_seq,
       (count(*) - 1)::INTEGER AS version
FROM since GROUP BY path"""
