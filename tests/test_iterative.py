"""Queries without reference SQL, checked against brute-force versions of themselves."""

import struct

from pyspark.sql import functions as F

from compare import diff
from webcells.operators import graph as G
from webcells.plans import index_jobs


def test_converged_equals_iterated_at_its_step_count(spark, sf0001):
    converged = index_jobs.pagerank_converged(spark, sf0001, tol=1e-6)
    steps = converged.first().steps
    assert 1 < steps < index_jobs.MAX_STEPS
    at_t = index_jobs.pagerank_iterated(spark, sf0001, steps=steps)
    assert not diff(converged.select("url", "rank").collect(), at_t.collect())
    before = index_jobs.pagerank_iterated(spark, sf0001, steps=steps - 1)
    two_before = index_jobs.pagerank_iterated(spark, sf0001, steps=steps - 2)
    assert G.max_change(before, at_t).first().delta <= 1e-6
    assert G.max_change(two_before, before).first().delta > 1e-6


def test_converged_stops_at_the_step_limit(spark, sf0001):
    capped = index_jobs.pagerank_converged(spark, sf0001, tol=0.0, max_steps=2)
    assert {r.steps for r in capped.collect()} == {2}
    assert not diff(capped.select("url", "rank").collect(),
                    index_jobs.pagerank_iterated(spark, sf0001, steps=2).collect())


def test_postings_as_cells_round_trip(spark, sf001):
    cells = index_jobs.postings_as_cells(spark, sf001).collect()
    assert all(r.family == "page" for r in cells)
    assert all(struct.unpack(">d", bytes(r.value))[0] == r.rank for r in cells)
    posts = index_jobs.build_search_index(spark, sf001).collect()
    assert not diff([(r.row_key, r.qualifier, r.rank) for r in cells], posts)


def test_index_entries_match_postings(spark, sf001):
    index = index_jobs.keyword_index(spark, sf001)
    flat = index.select("keyword", F.explode("pages").alias("url", "rank"))
    posts = index_jobs.build_search_index(spark, sf001)
    assert not diff(flat.collect(), posts.collect())
    assert index.where(F.size("pages") != F.col("n_pages")).count() == 0


def test_numbered_steps_equal_steps_over_urls(spark):
    pages = [  # row_key, url, targets; made up for the test
        ("a", "a", ["b", "leaf1", "leaf2", "x"]), ("b", "b", ["a", "x", "lone"]), ("n", None, ["fed", "x2", "x3"]), ("fed", "fed", ["end"]),
        ("t1", "t", ["only1"]), ("t2", "t", ["only2", "b"]), ("u1", "u", ["c"]), ("u2", "u", ["c"]), ("c", "c", []), ("d", "d", [])]
    rows = [(key, url, len(targets), dst) for key, url, targets in pages for dst in targets]
    links = spark.createDataFrame(rows, "row_key string, url string, out_degree long, dst string").cache()
    senders = spark.createDataFrame([(url, len(t)) for _, url, t in pages], "url string, out_degree long").cache()
    lists = G.numbered_lists(senders).localCheckpoint()
    numbered = G.numbered_senders(links, lists).localCheckpoint()
    nodes = G.rank_nodes(numbered, senders, lists).localCheckpoint()
    number = {r.url: r.node for r in nodes.collect()}
    assert number["leaf1"] == number["leaf2"] != number["lone"] and number["only1"] != number["only2"]
    edges = index_jobs.edges_from(links)
    graphs = G.rank_graph(edges, G.adjacency(edges)), G.numbered_graph(numbered, nodes, lists, 4)
    by_url = G.seed_ranks(links, senders)
    by_number = nodes.where("rank IS NOT NULL").select(F.col("node").alias("url"), "rank").distinct()
    for damped in (True, True, False):
        by_url = G.rank_step(by_url, graphs[0], damped).localCheckpoint()
        by_number = G.rank_step(by_number, graphs[1], damped).localCheckpoint()
        ranks = {r.url: r["rank"] for r in by_number.collect()}
        assert not diff([(url, ranks[node]) for url, node in number.items() if node in ranks], by_url.collect())
