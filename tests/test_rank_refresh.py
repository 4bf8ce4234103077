"""Refreshed ranks against ranking the whole crawl anew."""

import pytest

from webcells.plans import index_jobs as X
from webcells.sources.tables import WEBTABLE_SCHEMA

SINCE = 1000


def page(key, url, ts, *targets, status=2):
    """Cells of one fetch of a page; a null URL leaves the page without one."""
    cells = [(key, "f", "st", ts, status.to_bytes(4, "big"))] + [(key, "ol", t, ts, b"") for t in targets]
    return cells + ([(key, "f", "bas", ts, url.encode())] if url else [])


def refreshed(spark, tables, since=SINCE):
    rows = {r.url: r for r in X.rank_refresh(spark, tables, since).collect()}
    anew = {r.url: r.rank for r in X.pagerank_converged(spark, tables).collect()}
    old = {r.url: r.rank for r in X.pagerank_converged(spark, tables, before=since).collect()}
    assert rows.keys() == anew.keys() | old.keys()
    assert {u: r.rank for u, r in rows.items() if r.rank is not None} == pytest.approx(anew, rel=1e-4)
    assert {u: r.old_rank for u, r in rows.items() if r.old_rank is not None} == pytest.approx(old, rel=1e-12)
    return rows


@pytest.fixture
def crawl(spark, tmp_path):
    def write(*pages):
        cells = [cell for cells in pages for cell in cells]
        spark.createDataFrame(cells, WEBTABLE_SCHEMA).write.parquet(f"{tmp_path}/webtable.parquet")
        return str(tmp_path)
    return write


BEFORE = [
    page("a", "a", 1, "b", "c"), page("b", "b", 1, "a"), page("c", "c", 1, "d", "gone"), page("d", "d", 1),
    # Apart from the rest: a circle, and a page that only a page without a URL links to.
    page("x", "x", 1, "y", "z"), page("y", "y", 1, "x"), page("n", None, 1, "fed", "x"), page("fed", "fed", 1, "y"),
    # Two rows with one URL share their outlinks.
    page("t1", "t", 1, "a"), page("t2", "t", 1, "b"),
]


def test_changes_move_only_what_they_reach(spark, crawl):
    rows = refreshed(spark, crawl(
        *BEFORE, page("a", "a", 2000, "new"), page("new", "new", 2000, "d"), page("c", "c", 2000, status=3),
        page("t2", "t", 2000, "d"), page("m", None, 2000, "late"), page("late", "late", 2000, "d")))
    assert all(rows[u].rank == rows[u].old_rank for u in ("x", "y", "z", "fed", "t"))
    assert rows["gone"].rank is None and rows["new"].old_rank is None and rows["d"].rank != rows["d"].old_rank


def test_without_new_cells_ranks_stay_exactly(spark, crawl):
    rows = refreshed(spark, crawl(*BEFORE))
    assert rows and all(r.rank == r.old_rank for r in rows.values())


def test_first_crawl_after_the_stored_ranks(spark, crawl):
    rows = refreshed(spark, crawl(*BEFORE), since=0)
    assert rows and all(r.old_rank is None for r in rows.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_crawls(spark, data_root, folder):
    rows = refreshed(spark, f"{data_root}/{folder}", X.COMPARED_WITH)
    assert any(row.rank != row.old_rank for row in rows.values())


def test_passes_work_with_numbers_for_urls(spark, crawl):
    run = X.JobRun(spark, "refresh-numbers-test")
    X.rank_refresh(spark, crawl(*BEFORE, page("a", "a", 2000, "new")), SINCE, run=run)
    assert run.done("moves-1") and dict(run.read("moves-1").dtypes)["url"] == "bigint"
