"""Plan shape checks: pushdown, pruning, partial aggregation and no Python in batch jobs."""

import re

import pytest

from webcells.operators import cells as C
from webcells.operators import crawl as W
from webcells.operators import graph as G
from webcells.plans import cell_jobs, crawl_jobs, index_jobs, node_jobs
from webcells.sources.tables import cellstore, webtable


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_lookup_reaches_the_scan(spark, sf001):
    plan = _plan(cell_jobs.get_row(spark, sf001))
    assert "EqualTo(row_key" in plan


def test_family_selection_reaches_the_scan(spark, sf001):
    plan = _plan(crawl_jobs.select_columns(spark, sf001))
    assert "PushedFilters: [Or(" in plan and "In(family, [il,ol])" in plan


def test_crawl_reports_read_only_their_families(spark, sf001):
    for job in (crawl_jobs.url_row_keys, crawl_jobs.duplicate_url_rows):
        assert "EqualTo(family,f)" in _plan(job(spark, sf001))
    assert "In(family, [f,ol])" in _plan(crawl_jobs.link_edges(spark, sf001))


def test_hot_keys_are_counted_in_shares(spark, sf001):
    stale = _plan(crawl_jobs.stale_inlinks(spark, sf001))
    assert "hashpartitioning(row_key" in stale and ", share#" in stale
    assert "hashpartitioning(path" in (nodes := _plan(node_jobs.node_state_snapshot(spark, sf001))) and ", bucket#" in nodes


def test_seed_ranks_need_no_join(spark):
    links = spark.createDataFrame([("a", "b", 1)], "row_key string, dst string, out_degree long")
    pages = spark.createDataFrame([("a", "a", 1)], "row_key string, url string, out_degree long")
    assert "Join" not in _plan(G.seed_ranks(links, pages))

def test_projection_prunes_columns(spark, sf001):
    plan = _plan(C.count_rows(cellstore(spark, sf001).select("table_name", "row_key")))
    assert "ReadSchema: struct<table_name:string,row_key:binary>" in plan


def test_newest_cells_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(C.newest_cells(webtable(spark, sf001)))
    assert plan.index("partial_max") > plan.index("Exchange")  # partial step sits under the exchange


@pytest.mark.parametrize("job", [
    crawl_jobs.status_counts,
    crawl_jobs.crawl_to_rows,
    crawl_jobs.link_degrees,
    crawl_jobs.scan_crawl_newest,
])
def test_crawl_is_not_sorted_in_whole_files(spark, sf001, job):
    below = _plan(job(spark, sf001)).split("REPARTITION_BY_COL")[1:]
    assert below and not any("Sort" in part.split("FileScan")[0] for part in below)


@pytest.mark.parametrize("job", [
    crawl_jobs.extract_fetched_pages,
    index_jobs.crawl_frontier,
    index_jobs.keyword_rank_postings,
    index_jobs.seed_page_ranks,
    index_jobs.seed_page_ranks_trimmed,
])
def test_stored_jobs_deal_out_the_crawl_first(spark, sf001, monkeypatch, job):
    class Reached(Exception):
        pass

    def stop(cells):
        raise Reached(_plan(cells))

    monkeypatch.setattr(C, "newest_cells", stop)
    with pytest.raises(Reached, match="REPARTITION_BY_COL"):
        job(spark, sf001)


@pytest.mark.parametrize("job", [
    crawl_jobs.crawl_to_rows,
    crawl_jobs.extract_fetched_pages,
    crawl_jobs.link_degrees,
    crawl_jobs.scan_crawl_newest,
    index_jobs.keyword_rank_postings,
    index_jobs.seed_page_ranks,
    index_jobs.seed_page_ranks_trimmed,
])
def test_larger_crawls_get_more_tasks(spark, sf0001, monkeypatch, job):
    class Reached(Exception):
        pass

    def stop(cells):
        raise Reached(_plan(cells))

    monkeypatch.setattr(C, "CELLS_A_TASK", 100)
    monkeypatch.setattr(C, "newest_cells", stop)
    with pytest.raises(Reached) as reached:
        job(spark, sf0001)
    tasks = re.search(r"hashpartitioning\(row_key#\d+, (\d+)\), REPARTITION_BY_NUM", reached.value.args[0])
    assert tasks and int(tasks[1]) > 8


def test_rows_larger_than_a_task_stay_whole_in_results(spark, sf0001, monkeypatch):
    rows = lambda: {r.row_key: r for r in crawl_jobs.crawl_to_rows(spark, sf0001).collect()}
    expected = rows()
    monkeypatch.setattr(C, "CELLS_A_TASK", 100)
    assert len(C.dealt_by_row(webtable(spark, sf0001))) == 2
    assert rows() == expected


@pytest.mark.parametrize("job, operator", [
    (crawl_jobs.anchor_text_terms, "page_links"),
    (crawl_jobs.link_traps, "link_edges"),
    (crawl_jobs.reconcile_inlinks, "reconcile_inlinks"),
    (crawl_jobs.related_pages, "link_edges"),
])
def test_pages_are_found_without_their_links(spark, sf001, monkeypatch, job, operator):
    class Reached(Exception):
        pass

    def stop(newest, pages, *_):
        raise Reached(_plan(pages), _plan(newest))

    monkeypatch.setattr(W, operator, stop)
    with pytest.raises(Reached) as reached:
        job(spark, sf001)
    pages, newest = reached.value.args
    assert "EqualTo(family,f)" in pages and "[f," not in newest


def test_cells_in_many_ranges_are_not_shuffled_for_each(spark, sf001):
    plan = _plan(cell_jobs.scan_key_ranges(spark, sf001))
    assert not re.search(r"hashpartitioning\(start_key#\d+, stop_key#\d+, row_key", plan)


def test_batch_index_has_no_python_udf(spark, sf001):
    newest = C.newest_cells(webtable(spark, sf001))
    pages = W.typed_pages(W.page_summary(newest))
    for df in [W.extract_fetched(newest), index_jobs.keywords_from(pages),
               index_jobs.seed_from(index_jobs.outlinks_of_fetched(newest, pages), pages)]:
        assert "EvalPython" not in _plan(df)


def test_dealt_graph_shuffles_links_once(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", "c"), ("b", "a")], "src string, dst string")
    rows = lambda graph: sorted(map(repr, graph.select("src", "dst", "n").collect()))
    graph = G.dealt_graph(edges, 4)
    assert rows(graph) == rows(G.rank_graph(edges, G.adjacency(edges)))
    assert _plan(graph).count("Exchange") == 1
