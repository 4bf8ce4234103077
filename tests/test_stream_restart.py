"""The streaming change feed, fed in arrival order and restarted midway, equals the batch feed."""

import datetime
import tempfile

import pytest

from pyspark.sql import functions as F

from compare import diff
from webcells.plans.node_jobs import run_change_feed_stream
from webcells.plans.storage import JobRun
from webcells.sources.tables import ZNODE_LOG_SCHEMA, znode_log
from webcells.streaming.changes import change_feed


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_restart_gives_batch_result(spark, sf001, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _restart_gives_batch_result(spark, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _restart_gives_batch_result(spark, sf001):
    log = znode_log(spark, sf001)
    source = tempfile.mkdtemp(prefix="webcells-stream-src-")
    # Cut the log into four arrival windows, each delivered as its own file.
    arrival = F.unix_micros("logged_at")
    bounds = [r[0] for r in log.select(F.percentile_approx(arrival, [0.25, 0.5, 0.75], 10000)).collect()][0]
    windows = [(None, bounds[0]), (bounds[0], bounds[1]), (bounds[1], bounds[2]), (bounds[2], None)]
    for i, (lo, hi) in enumerate(windows):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (arrival >= lo)
        if hi is not None:
            cond = cond & (arrival < hi)
        log.where(cond).coalesce(1).write.parquet(f"{source}/part-{i}")
    run = JobRun(spark, "stream-restart-test")
    # First run sees only the first two windows and is stopped without a final release.
    first = run_change_feed_stream(spark, f"{source}/part-[01]", run, finish=False,
                                   max_files_per_trigger=1)
    partial = first.count()
    # The rerun resumes from the checkpoint over all windows, then releases held requests.
    final = run_change_feed_stream(spark, f"{source}/part-*", run, max_files_per_trigger=1)
    batch = change_feed(log)
    assert 0 < partial <= final.count()
    problem = diff(final.collect(), batch.collect())
    assert not problem, problem


def test_empty_log_gives_no_events(spark):
    source = tempfile.mkdtemp(prefix="webcells-empty-log-")
    spark.createDataFrame([], ZNODE_LOG_SCHEMA).write.parquet(f"{source}/part-0")
    out = run_change_feed_stream(spark, f"{source}/part-*", JobRun(spark, "empty-stream-test"))
    assert out.count() == 0


def test_finished_run_goes_on_when_files_arrive(spark):
    # The requests are made up for the test.
    source, run = tempfile.mkdtemp(prefix="webcells-growing-log-"), JobRun(spark, "growing-stream-test")
    deliveries = [[("/a/x", 1, "put", "1"), ("/b", 2, "put", "1")], [("/b", 4, "put", "2"), ("/a/x", 3, "delete", None)],
                  [("/b", 5, "delete", None)]]
    for i, rows in enumerate(deliveries):
        stamped = [(*row, datetime.datetime(2026, 1, 1, i, row[1])) for row in rows]
        spark.createDataFrame(stamped, ZNODE_LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/part-{i}")
        events = run_change_feed_stream(spark, f"{source}/part-*", run)
        problem = diff(events.collect(), change_feed(spark.read.parquet(f"{source}/part-*")).collect())
        assert not problem, problem


def test_requests_of_any_lateness_count(spark):
    # The requests are made up for the test: seq 1 of /a/x comes days after seq 2 was released, seq 4 of /b is a late copy.
    source, run = tempfile.mkdtemp(prefix="webcells-late-log-"), JobRun(spark, "late-stream-test")
    deliveries = [[("/a/x", 2, "put", "1", 1), ("/b", 4, "put", "1", 1)], [("/c", 7, "put", "1", 5)], [("/d", 8, "put", "1", 9)],
                  [("/a/x", 1, "put", "0", 13), ("/b", 4, "put", "1", 13), ("/a/x", 9, "delete", None, 13)]]
    for i, rows in enumerate(deliveries):
        stamped = [(*row[:4], datetime.datetime(2026, 1, row[4])) for row in rows]
        spark.createDataFrame(stamped, ZNODE_LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/part-{i}")
        events = run_change_feed_stream(spark, f"{source}/part-*", run)
    problem = diff(events.collect(), change_feed(spark.read.parquet(f"{source}/part-*")).collect())
    assert not problem, problem
    assert ("/a/x", 2, "changed") in set(map(tuple, events.collect()))


def test_files_may_arrive_in_any_order(spark):
    # The requests are made up for the test: the oldest file comes last, weeks behind the newest request.
    source, run = tempfile.mkdtemp(prefix="webcells-unordered-log-"), JobRun(spark, "unordered-stream-test")
    for i, day in enumerate([20, 28, 1]):
        rows = [("/a/x", day, "put" if day > 1 else "delete", "", datetime.datetime(2026, 1, day)),
                (f"/only/{day}", 100 + day, "put", "", datetime.datetime(2026, 1, day))]
        spark.createDataFrame(rows, ZNODE_LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/part-{i}")
        events = run_change_feed_stream(spark, f"{source}/part-*", run)
    problem = diff(events.collect(), change_feed(spark.read.parquet(f"{source}/part-*")).collect())
    assert not problem, problem


def test_parent_of_a_path_with_a_line_break(spark):
    log = spark.createDataFrame([("/a\nb/c", 1, "put", "", None)], ZNODE_LOG_SCHEMA)
    assert ("/a\nb", 1, "children_changed") in set(map(tuple, change_feed(log).collect()))
