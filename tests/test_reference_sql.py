"""Each job against its reference SQL in DuckDB, on the sf0.01 tables and the odd tables."""

import pytest

from compare import diff, duckdb_rows
from webcells.plans import cell_jobs as C
from webcells.plans import crawl_jobs as W
from webcells.plans import index_jobs as X
from webcells.plans import node_jobs as N
from webcells.plans import text_jobs as T

CASES = [
    (C.scan_newest_cells, C.SCAN_NEWEST_CELLS_SQL),
    (C.get_row, C.GET_ROW_SQL),
    (C.get_rows_batch, C.GET_ROWS_BATCH_SQL),
    (C.filter_rows_by_key, C.FILTER_ROWS_BY_KEY_SQL),
    (C.filter_by_family, C.FILTER_BY_FAMILY_SQL),
    (C.get_versions, C.GET_VERSIONS_SQL),
    (C.scan_cell_versions, C.SCAN_CELL_VERSIONS_SQL),
    (C.decode_values, C.DECODE_VALUES_SQL),
    (C.encode_values, C.ENCODE_VALUES_SQL),
    (C.put_cells_upsert, C.PUT_CELLS_UPSERT_SQL),
    (C.delete_rows, C.DELETE_ROWS_SQL),
    (C.apply_mutation_batch, C.APPLY_MUTATION_BATCH_SQL),
    (C.tag_rows, C.TAG_ROWS_SQL),
    (C.retain_versions, C.RETAIN_VERSIONS_SQL),
    (C.presplit_bulk_load, C.PRESPLIT_BULK_LOAD_SQL),
    (C.presplit_row_lookup, C.PRESPLIT_ROW_LOOKUP_SQL),
    (C.table_row_counts, C.TABLE_ROW_COUNTS_SQL),
    (W.select_columns, W.SELECT_COLUMNS_SQL),
    (W.filter_rows_by_value, W.FILTER_ROWS_BY_VALUE_SQL),
    (W.get_page_row, W.GET_PAGE_ROW_SQL),
    (W.scan_crawl_newest, W.SCAN_CRAWL_NEWEST_SQL),
    (W.extract_fetched_pages, W.EXTRACT_FETCHED_PAGES_SQL),
    (W.crawl_to_rows, W.CRAWL_TO_ROWS_SQL),
    (W.link_edges, W.LINK_EDGES_SQL),
    (W.link_degrees, W.LINK_DEGREES_SQL),
    (W.url_row_keys, W.URL_ROW_KEYS_SQL),
    (W.fetched_pages_as_cells, W.FETCHED_PAGES_AS_CELLS_SQL),
    (W.status_counts, W.CRAWL_STATUS_COUNTS_SQL),
    (W.duplicate_url_rows, W.DUPLICATE_URL_ROWS_SQL),
    (W.stale_inlinks, W.STALE_INLINKS_SQL),
    (W.reconcile_inlinks, W.RECONCILE_INLINKS_SQL),
    (C.call_usage_by_month, C.CALL_USAGE_BY_MONTH_SQL),
    (C.migrate_user_keys, C.MIGRATE_USER_KEYS_SQL),
    (W.plan_key_ranges, W.PLAN_KEY_RANGES_SQL),
    (W.related_pages, W.RELATED_PAGES_SQL),
    (X.crawl_frontier, X.CRAWL_FRONTIER_SQL),
    (X.search_index_changes, X.SEARCH_INDEX_CHANGES_SQL),
    (X.host_rank_rollup, X.HOST_RANK_ROLLUP_SQL),
    (X.seed_page_ranks, X.SEED_PAGE_RANKS_SQL),
    (X.seed_page_ranks_trimmed, X.SEED_PAGE_RANKS_TRIMMED_SQL),
    (X.write_outlink_lists, X.WRITE_OUTLINK_LISTS_SQL),
    (X.rank_step_damped, X.RANK_STEP_DAMPED_SQL),
    (X.rank_step_undamped, X.RANK_STEP_UNDAMPED_SQL),
    (X.pagerank_iterated, X.PAGERANK_ITERATED_SQL),
    (X.pagerank_undamped_iterated, X.PAGERANK_UNDAMPED_ITERATED_SQL),
    (X.page_keywords, X.PAGE_KEYWORDS_SQL),
    (X.keyword_rank_postings, X.KEYWORD_RANK_POSTINGS_SQL),
    (X.build_search_index, X.BUILD_SEARCH_INDEX_SQL),
    (X.keyword_index, X.KEYWORD_INDEX_SQL),
    (X.search_top_pages, X.SEARCH_TOP_PAGES_SQL),
    (X.top_ranked_pages, X.TOP_RANKED_PAGES_SQL),
    (X.union_tagged, X.UNION_TAGGED_SQL),
    (T.load_delimited_table, T.LOAD_DELIMITED_TABLE_SQL),
    (T.write_delimited_table, T.WRITE_DELIMITED_TABLE_SQL),
    (T.rows_to_cells, T.ROWS_TO_CELLS_SQL),
    (N.change_feed, N.CHANGE_FEED_SQL),
    (N.node_state_snapshot, N.NODE_STATE_SNAPSHOT_SQL),
]


def _check(spark, tables_dir, job, sql):
    df = job(spark, tables_dir)
    cols, ref = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    problem = diff(df.collect(), ref)
    assert not problem, problem


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    _check(spark, sf001, job, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    _check(spark, odd, job, sql)


def test_rank_table_text_reads_back(spark, sf001):
    """rank_text is the shortest text of the row's own rank; ranks match the reference SQL."""
    rows = X.rank_table_as_cells(spark, sf001).collect()
    for r in rows:
        assert (r.rank_text is None) == (r.rank is None)
        if r.rank is not None:
            assert float(r.rank_text) == r.rank
            assert r.rank_text == repr(r.rank)
    _, ref = duckdb_rows(sf001, X.RANK_TABLE_AS_CELLS_SQL)
    spark_rows = [(r.url, r.rank, r.outlinks) for r in rows]
    problem = diff(spark_rows, [(u, rk, lst) for u, _, rk, lst in ref])
    assert not problem, problem


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_feed_stream_equals_batch(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    streamed = N.change_feed_stream(spark, tables)
    batch = N.change_feed(spark, tables)
    assert not diff(streamed.collect(), batch.collect())
