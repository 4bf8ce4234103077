"""Link traps against a search from every page."""

import random

from webcells.operators.traps import link_traps
from webcells.plans import crawl_jobs as W


def reachable(links, start):
    seen, todo = {start}, [start]
    while todo:
        for target in links.get(todo.pop(), ()):
            if target not in seen:
                seen.add(target)
                todo.append(target)
    return seen


def expected(urls, edges):
    """Component, size, links out and trap of every URL, from what each URL reaches."""
    edges = {(a, b) for a, b in edges if a is not None and b is not None and a != b}
    known = {(a, b) for a, b in edges if a in urls and b in urls}
    links, degree = {}, dict.fromkeys(urls, 0)
    for a, b in known:
        links.setdefault(a, set()).add(b)
        degree[a], degree[b] = degree[a] + 1, degree[b] + 1
    reach = {u: reachable(links, u) for u in urls}
    group = {u: frozenset(v for v in reach[u] if u in reach[v]) for u in urls}
    out = {g: sum(a in g and b not in g for a, b in edges) for g in set(group.values())}
    return {u: (min(g, key=lambda v: (-degree[v], v)), len(g), out[g], out[g] == 0) for u, g in group.items()}


def found(rows):
    got = rows.collect()
    assert len(got) == len({r.url for r in got})
    return {r.url: (r.component, r.n_pages, r.n_links_out, r.is_trap) for r in got}


def test_small_graphs_equal_a_search_from_every_page(spark):
    draw = random.Random(4)
    # Apart from each other: sparse graphs, a circle with a tail, a chain, and odd links.
    edges = [(f"{g}-{draw.randrange(12)}", f"{g}-{draw.randrange(12)}") for g in range(12) for _ in range(10 + g)]
    edges += [(f"c{i}", f"c{(i + 1) % 7}") for i in range(7)] + [("c3", "t0"), ("t0", "t1"), ("t1", "gone")]
    edges += [("t0", "t0"), ("c0", "c1"), (None, "c0"), ("c0", None), ("gone", "c0")]
    urls = {u for e in edges for u in e if u is not None} - {"gone"} | {"alone"}
    rows = link_traps(spark.createDataFrame([(u,) for u in [*urls, "c0", None]], "url string"),
                      spark.createDataFrame(edges, "src string, dst string"))
    got = found(rows)
    assert got == expected(urls, edges)
    assert got["c5"] == ("c3", 7, 1, False) and got["alone"] == ("alone", 1, 0, True)
    none = spark.createDataFrame([], "src string, dst string")
    assert found(link_traps(spark.createDataFrame([("a",)], "url string"), none)) == {"a": ("a", 1, 0, True)}
    assert link_traps(none.selectExpr("src AS url"), none).count() == 0


def test_traps_of_the_crawl(spark, sf0001):
    edges = {(r.src, r.dst) for r in W.link_edges(spark, sf0001).collect()}
    urls = {r.url for r in W.extract_fetched_pages(spark, sf0001).select("url").collect()} - {None}
    assert found(W.link_traps(spark, sf0001)) == expected(urls, edges)
