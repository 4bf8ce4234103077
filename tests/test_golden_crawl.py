"""A hand-built eight-page crawl whose ranks and keywords are known.

Letters stand for URLs; ``x`` is never crawled. ``g`` is unfetched (status 1,
with an older version that said 2) and ``h`` has no status at all.
"""

import struct

import pytest

from webcells.operators import cells as C
from webcells.operators import crawl as W
from webcells.operators import graph as G
from webcells.plans.index_jobs import edges_from, outlinks_of_fetched, seed_from
from webcells.sources.tables import WEBTABLE_SCHEMA

# Made up for the test: letters stand in for URLs.
PAGES = {
    # url: (status, title, outlinks, inlinks {source: anchor})
    "a": (2, "A", ["b", "c"], {"c": "", "f": "home"}),
    "b": (2, None, ["c"], {"a": "docs"}),
    "c": (2, None, ["a", "d", "x"], {"a": "docs", "b": "api"}),
    "d": (2, "D", [], {"c": ""}),
    "e": (2, "E", ["f"], {}),
    "f": (2, "F", ["a"], {"e": "red, blue"}),
    "g": (1, "G", ["a"], {}),
    "h": (None, "H", ["a"], {}),
}

SEED = {"a": 11.483333333, "b": 4.4, "c": 12.9, "d": 2.983333333, "f": 8.65, "x": 2.983333333}
STEPS = {
    1: {"a": 11.1575, "b": 5.030416667, "c": 8.770416667, "d": 3.805, "e": 0.15, "f": 8.65, "x": 3.805},
    2: {"a": 9.987451389, "b": 4.8919375, "c": 9.167791667, "d": 2.634951389, "e": 0.15, "f": 0.2775,
        "x": 2.634951389},
    3: {"a": 2.983415972, "b": 4.394666840, "c": 8.552813715, "d": 2.747540972, "e": 0.15, "f": 0.2775,
        "x": 2.747540972},
}
UNDAMPED_1 = {"a": 12.95, "b": 5.741666667, "c": 10.141666667, "d": 4.3, "e": 0.0, "f": 8.65, "x": 4.3}
KEYWORDS = {"a": "home\tA", "b": "docs", "c": "docs", "d": "\tD", "f": "red, blue\tF"}


def _cells():
    rows = []
    for url, (status, title, outs, ins) in PAGES.items():
        key = f"example.test:{url}"
        rows.append((key, "f", "bas", 5, url.encode()))
        if status is not None:
            rows.append((key, "f", "st", 5, struct.pack(">i", status)))
        if title is not None:
            rows.append((key, "p", "t", 5, title.encode()))
        rows += [(key, "ol", t, 5, b"") for t in outs]
        rows += [(key, "il", s, 5, a.encode()) for s, a in ins.items()]
    rows.append(("example.test:g", "f", "st", 1, struct.pack(">i", 2)))  # older fetched status
    rows.append(("example.test:a", "ol", "b", 5, b""))  # exact repeat
    rows.append(("example.test:a", "s", "s", 5, struct.pack(">f", 0.5)))  # score, never read by ranks
    return rows


@pytest.fixture(scope="module")
def crawl(spark):
    cells = spark.createDataFrame(_cells(), WEBTABLE_SCHEMA)
    newest = C.newest_cells(cells)
    pages = W.typed_pages(W.page_summary(newest))
    links = outlinks_of_fetched(newest, pages)
    return newest, pages, links


def _ranks(df):
    return {r.url: r.rank for r in df.collect()}


def _close(got, want):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-8), k


def test_seed(crawl):
    _, pages, links = crawl
    _close(_ranks(seed_from(links, pages)), SEED)


def test_steps(crawl):
    _, pages, links = crawl
    edges = edges_from(links)
    graph = G.rank_graph(edges, G.adjacency(edges))
    ranks = seed_from(links, pages)
    for k in (1, 2, 3):
        ranks = G.rank_step(ranks, graph)
        _close(_ranks(ranks), STEPS[k])


def test_undamped_step(crawl):
    _, pages, links = crawl
    edges = edges_from(links)
    ranks = G.rank_step(seed_from(links, pages), G.rank_graph(edges, G.adjacency(edges)), damped=False)
    _close(_ranks(ranks), UNDAMPED_1)


def test_fetched_filter_and_degrees(crawl):
    newest, pages, _ = crawl
    fetched = {r.url for r in W.fetched(pages).collect()}
    assert fetched == {"a", "b", "c", "d", "e", "f"}
    ext = {r.url: r for r in W.extract_fetched(newest).collect()}
    assert ext["a"].out_degree == 2 and ext["a"].in_degree == 2
    assert ext["d"].outlinks == {} and ext["d"].out_degree == 0
    assert ext["f"].inlinks == {"e": "red, blue"}


def test_edges_keep_self_links_and_uncrawled(crawl):
    newest, pages, _ = crawl
    edges = {(r.src, r.dst) for r in W.link_edges(newest, W.fetched(pages)).collect()}
    assert ("c", "x") in edges and len(edges) == 8


def test_score_decodes_as_float(crawl):
    _, pages, _ = crawl
    scores = {r.url: r.score for r in pages.collect()}
    assert scores["a"] == 0.5 and scores["b"] is None


def test_trimmed_seed_merges_padded_targets(spark):
    rows = [
        ("k1", "f", "bas", 1, b"p"), ("k1", "f", "st", 1, struct.pack(">i", 2)),
        ("k1", "ol", "q ", 1, b""), ("k1", "ol", "\tq", 1, b""),
    ]
    cells = spark.createDataFrame(rows, WEBTABLE_SCHEMA)
    newest = C.newest_cells(cells)
    pages = W.typed_pages(W.page_summary(newest))
    links = outlinks_of_fetched(newest, pages)
    assert _ranks(seed_from(links, pages, trim_targets=True)) == pytest.approx({"q": 10.0 * 0.85 + 0.15})
    assert set(_ranks(seed_from(links, pages))) == {"q ", "\tq"}
