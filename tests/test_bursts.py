"""Search bursts against a plain walk over the sorted searches, with a restart midway."""

import datetime
import tempfile
from collections import defaultdict

import pytest

from compare import diff, duckdb_rows
from test_text_search import terms
from webcells.plans.search_jobs import run_search_bursts, search_bursts
from webcells.plans.storage import JobRun
from webcells.sources.tables import SEARCH_LOG_SCHEMA

DAY = datetime.timedelta(days=1)


def _walk(searches):
    times, found = defaultdict(list), []
    for text, at in searches:
        if terms(text):
            times[" ".join(terms(text))].append(at)
    for topic, asked in times.items():
        run = []
        for at in sorted(asked):
            if run and at - run[-1] >= DAY:
                found.append((topic, run[0], run[-1], len(run)))
                run = []
            run.append(at)
        found.append((topic, run[0], run[-1], len(run)))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bursts_equal_a_plain_walk(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, searches = duckdb_rows(tables, "SELECT query_text, issued_at::TIMESTAMP FROM search_log")
    assert not diff(search_bursts(spark, tables).collect(), _walk(searches))


def test_rerun_counts_new_searches_once(spark):
    # Searches made up for the test; the second file joins two bursts of the first one.
    source, run, rows = tempfile.mkdtemp(prefix="webcells-searches-"), JobRun(spark, "bursts-test"), []
    start = datetime.datetime(2026, 3, 1)
    files = [[("Red fox", 0), ("red-FOX", 30), ("red fox", 54), ("--", 1), (None, 1)], [("RED fox", 10), ("red fox", 10)]]
    for i, searches in enumerate(files):
        new = [(10 * i + n, start + datetime.timedelta(hours=h), text, "web") for n, (text, h) in enumerate(searches)]
        spark.createDataFrame(new, SEARCH_LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/part-{i}")
        rows += [(text, at) for _, at, text, _ in new]
        for _ in range(2):
            assert not diff(run_search_bursts(spark, f"{source}/part-*", run).collect(), _walk(rows))
