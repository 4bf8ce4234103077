"""Joins by order against brute force, and the jobs that use them."""

import random
from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows
from test_text_search import _anchors, terms
from webcells.functions.buckets import points_below
from webcells.operators.joins import join_as_of, join_ranges
from webcells.plans import cell_jobs, crawl_jobs, index_jobs


def test_points_below_equals_bisection(spark):
    draw = random.Random(1)
    for n in (0, 1, 2, 7, 3000):
        points = sorted(draw.sample(range(10_000), n))
        rows = spark.range(0, 10_000, 37).select("id", points_below(F.col("id"), points).alias("n")).collect()
        assert all(r.n == bisect_right(points, r.id) for r in rows)
    keys = [b"", b"a", b"a\x80", b"b"]
    rows = spark.createDataFrame([(k,) for k in [b"", b"a", b"a\x7f", b"a\xff", b"c"]], "k binary")
    assert [r[0] for r in rows.select(points_below(F.col("k"), keys)).collect()] == [1, 2, 2, 3, 4]


@pytest.mark.parametrize("buckets", [1, 50])
def test_newest_earlier_version(spark, buckets):
    draw = random.Random(2)
    # One key has most of the rows.
    key = lambda: draw.choice(["hub"] * 8 + ["b", "c", "unknown"])
    facts = [(i, key(), draw.randrange(300)) for i in range(800)] + [(900, None, 5), (901, "hub", None)]
    versions = [(draw.choice(["hub", "b", "c"]), draw.randrange(20, 300), draw.choice(["", "x", "y", "z"])) for _ in range(90)]
    got = join_as_of(spark.createDataFrame(facts, "value long, key string, at long"),
                     spark.createDataFrame(versions + [("hub", None, "never")], "key string, at long, title string"),
                     "key", "at", "title", buckets).collect()
    want = {i: max([(t, v) for k, t, v in versions if k == name and at is not None and t <= at], default=(None, None))[1]
            for i, name, at in facts}
    assert {r.value: r.title for r in got} == want and len(got) == len(facts)


def test_overlapping_wide_and_empty_ranges(spark):
    draw = random.Random(3)
    text = lambda: bytes(draw.choice(b"ab\x00\xff") for _ in range(draw.randrange(1, 6)))
    keys = [text() for _ in range(400)] + [None]
    ranges = {tuple(sorted((text(), text()))) for _ in range(150)} | {(b"", b"\xff" * 9), (b"b", b"a"), (b"a", b"a"), (None, b"b")}
    got = join_ranges(spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "row_key binary, bucket int"),
                      spark.createDataFrame(list(ranges), "start_key binary, stop_key binary"), F.col("row_key")).collect()
    want = [(a, b, k, i) for a, b in ranges if a is not None for i, k in enumerate(keys) if k is not None and a <= k < b]
    assert not diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scanned_ranges_equal_reference_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = cell_jobs.scan_key_ranges(spark, tables)
    columns, want = duckdb_rows(tables, cell_jobs.SCAN_KEY_RANGES_SQL)
    assert found.columns == columns and want and not diff(found.collect(), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_estimates_are_within_two_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, exact = duckdb_rows(tables, cell_jobs.ROWS_BY_PERIOD_SQL)
    got = {tuple(r)[:3]: r.n_rows_estimate for r in cell_jobs.approx_rows_by_period(spark, tables).collect()}
    assert got.keys() == {row[:3] for row in exact}
    assert all(abs(got[row[:3]] - row[3]) <= 0.02 * row[3] for row in exact)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_equal_plain_search(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lines = defaultdict(set)
    for url, title, _, anchor in _anchors(tables):
        lines[url] |= {f" {' '.join(terms(text))} " for text in (title, anchor)}
    ranks = dict(map(tuple, index_jobs.pagerank_iterated(spark, tables).collect()))
    _, searches = duckdb_rows(tables, "SELECT query_id, query_text FROM search_log")
    want = []
    for query, text in searches:
        phrase = f" {' '.join(terms(text))} "
        found = [u for u, own in lines.items() if u in ranks and phrase.strip() and any(phrase in line for line in own)]
        found.sort(key=lambda u: (-round(ranks[u], 9), u.encode()))
        want += [(query, i + 1, u, ranks[u]) for i, u in enumerate(found[:10])]
    got = index_jobs.search_phrases(spark, tables).collect()
    assert got and not diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_titles_then_equal_a_plain_lookup(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, versions = duckdb_rows(tables, f"""
        WITH pages AS ({crawl_jobs.EXTRACT_FETCHED_PAGES_SQL})
        SELECT p.url, w.ts, w.value FROM webtable w JOIN pages p USING (row_key) WHERE w.family = 'p' AND w.qualifier = 't'""")
    _, asked = duckdb_rows(tables, "SELECT query_id, epoch_us(issued_at) FROM search_log")
    own, at = defaultdict(list), dict(asked)
    for url, ts, value in versions:
        own[url].append((ts * 1000, bytes(value)))
    title = lambda found: max(found)[1].decode("utf-8", "replace") if found else None
    want = [(r.query_id, r.position, r.url, title([v for v in own[r.url] if v[0] <= at[r.query_id]]), title(own[r.url]))
            for r in index_jobs.search_page_text(spark, tables).collect()]
    assert want and not diff(index_jobs.search_titles_then(spark, tables).collect(), want)
