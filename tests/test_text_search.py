"""Terms, full-text search, frontier, inlink repair and call log against plain Python and hand-built rows."""

import struct
from collections import defaultdict

import pytest
import regex

from compare import diff, duckdb_rows
from webcells.operators import calls as U
from webcells.operators import cells as C
from webcells.operators import crawl as W
from webcells.plans import crawl_jobs, index_jobs
from webcells.sources.tables import CELLSTORE_SCHEMA, WEBTABLE_SCHEMA

TERM = regex.compile(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*")


def terms(text):
    return [t.casefold() for t in TERM.findall(text or "")]


def _anchors(tables):
    """(url, title, source, anchor) of the fetched pages; source and anchor are null without inlinks."""
    _, rows = duckdb_rows(tables, crawl_jobs.EXTRACT_FETCHED_PAGES_SQL)
    for _, url, _, title, inlinks, *_ in rows:
        if url is not None:
            yield url, title, None, None
            for source, anchor in inlinks.items():
                yield url, None, source, anchor


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_anchor_terms_equal_plain_counting(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    sources = defaultdict(set)
    for url, _, source, anchor in _anchors(tables):
        for term in terms(anchor):
            sources[term, url].add(source)
    got = crawl_jobs.anchor_text_terms(spark, tables).collect()
    assert got and not diff(got, [(term, url, len(s)) for (term, url), s in sources.items()])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_text_search_equals_plain_search(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    pages = defaultdict(set)
    for url, title, _, anchor in _anchors(tables):
        pages[url] |= {*terms(title), *terms(anchor)}
    ranks = dict(duckdb_rows(tables, index_jobs.PAGERANK_ITERATED_SQL)[1])
    _, searches = duckdb_rows(tables, "SELECT query_id, query_text FROM search_log")
    want = []
    for query, text in searches:
        if asked := set(terms(text)):
            found = [(-round(ranks[u], 9), u.encode(), u) for u, held in pages.items() if asked <= held and u in ranks]
            want += [(query, i, u, ranks[u]) for i, (_, _, u) in enumerate(sorted(found)[:10], 1)]
    got = index_jobs.search_page_text(spark, tables).collect()
    assert got and not diff(got, want)


@pytest.fixture(scope="module")
def crawl(spark):
    # Made up for the test: p and q are fetched, r is due for a retry, s is gone, t has no status.
    pages = {"p": (2, {"q": "to q", "r ": "", "s": "", "new": ""}, {"q": "old"}), "q": (2, {"new\t": ""}, {"p": "", "x": "ext"}),
             "r": (34, {}, {}), "s": (3, {}, {}), "t": (None, {"only": ""}, {})}
    rows = []
    for url, (status, outlinks, inlinks) in pages.items():
        rows.append((url, "f", "bas", 1, url.encode()))
        if status is not None:
            rows.append((url, "f", "st", 1, struct.pack(">i", status)))
        rows += [(url, "ol", to, 1, anchor.encode()) for to, anchor in outlinks.items()]
        rows += [(url, "il", source, 1, anchor.encode()) for source, anchor in inlinks.items()]
    newest = C.newest_cells(spark.createDataFrame(rows, WEBTABLE_SCHEMA))
    return newest, W.typed_pages(W.page_summary(newest))


def test_frontier(spark, crawl):
    newest, pages = crawl
    links = index_jobs.outlinks_of_fetched(newest, pages)
    ranks = spark.createDataFrame([("new", 2.0), ("elsewhere", 1.0)], "url string, rank double")
    got = {tuple(r) for r in W.crawl_frontier(links, pages, ranks).collect()}
    assert got == {("new", False, 2, 2.0), ("r", True, 1, None), ("t", True, 0, None)}


def test_inlinks_are_reconciled(crawl):
    newest, pages = crawl
    got = {tuple(r) for r in W.reconcile_inlinks(newest, W.fetched(pages)).collect()}
    assert got == {("p", "q", "both", "", "to q"), ("q", "p", "gone", "old", None), ("x", "q", "unchecked", "ext", None)}


def test_call_keys_and_months(spark):
    # Made up for the test: callers, times and call details.
    key = lambda caller, ms, n="0": f"{caller}_{(1 << 63) - 1 - ms:019d}_{n}".encode()
    march, april = 1_772_323_200_000, 1_775_001_600_000
    calls = {key("a_b", march): (b"missed", None, b"x"), key("a_b", april - 1): (b"in", 70_000, b"x"),
             key("a_b", april): (b"in", -5, b"y"), key("a_b", -1): (b"in", 1, b"x"), key("", march): (b"in", 1, b"x"),
             key("a_b", march, "7x"): (b"in", 1, b"x"), b"\xff" + key("c", march): (b"in", 1, b"x"), b"a_9999999999999999999_1": (b"in", 1, b"x")}
    rows = []
    for row, (kind, seconds, callee) in calls.items():
        rows += [("t", row, "f", "kind", 1, kind), ("t", row, "f", "callee", 1, callee), ("t", row, "f", "kind", 0, b"missed")]
        rows += [] if seconds is None else [("t", row, "f", "duration", 1, struct.pack(">i", seconds))]
    found = U.calls(spark.createDataFrame(rows, CELLSTORE_SCHEMA))
    assert found.where("caller IS NULL").count() == 5
    got = {(r.caller, str(r.month), *r[2:]) for r in U.usage_by_month(found.where("caller IS NOT NULL")).collect()}
    assert got == {("a_b", "2026-03-01", 2, 1, 70_000, 1), ("a_b", "2026-04-01", 1, 0, -5, 1)}
