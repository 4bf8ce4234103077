"""Link traps: groups of pages that lead to each other but not out again.

A crawler or surfer that enters such a group stays in it, and rank that flows
in gathers there. The groups are the strongly connected components of the link
graph. Each page passes the name of its best-linked predecessor on along its
links; the pages with that name from which links lead back to the page so
named are its component. They leave the graph, and the rest goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOPS_A_PASS = 2


def _spread(links: DataFrame, names: DataFrame) -> DataFrame:
    """``url, own, name`` with the least name that reaches each URL over any number of links.

    Only names that changed in the last pass travel in the next one.
    """
    state = names.withColumn("changed", F.col("name").isNotNull()).checkpoint()
    while not state.where("changed").isEmpty():
        for _ in range(HOPS_A_PASS):
            received = (links.join(state.where("changed").select(F.col("url").alias("src"), "name"), "src")
                        .groupBy(F.col("dst").alias("url")).agg(F.min("name").alias("received")))
            better = F.col("received").isNotNull() & (F.col("name").isNull() | (F.col("received") < F.col("name")))
            state = state.join(received, "url", "left").select(
                "url", "own", F.when(better, F.col("received")).otherwise(F.col("name")).alias("name"), better.alias("changed"))
        # A stored state keeps the plan small and outlives lost executors.
        state = state.checkpoint()
    return state.drop("changed")


def _trimmed(links: DataFrame) -> DataFrame:
    """Links between pages that have links both in and out, which all pages of a larger component have."""
    left = links.count()
    while left:
        sources, targets = links.select(F.col("src").alias("dst")).distinct(), links.select(F.col("dst").alias("src")).distinct()
        links = links.join(sources, "dst", "left_semi").join(targets, "src", "left_semi").select("src", "dst").checkpoint()
        before, left = left, links.count()
        if left == before:
            break
    return links


def link_components(links: DataFrame) -> DataFrame:
    """``url, component`` for the pages of all components with more than one page.

    ``links`` holds ``src, dst``. A component is called after its page with
    the most links in and out, or the first of these in order of URL. Nulls,
    repeated links and links of a page to itself change nothing.
    """
    links = links.where("src <> dst").distinct().checkpoint()
    ends = links.select(F.explode(F.array("src", "dst")).alias("url"))
    own = ends.groupBy("url").agg(F.count("*").alias("n")).select("url", F.struct(-F.col("n"), "url").alias("own")).checkpoint()
    found = own.select("url", "url").toDF("url", "component").where("false")
    links = _trimmed(links)
    while not links.isEmpty():
        open_ones = own.join(links.select(F.col("src").alias("url")).distinct(), "url", "left_semi")
        named = _spread(links, open_ones.withColumn("name", F.col("own")))
        name_of = lambda end: named.select(F.col("url").alias(end), F.col("name").alias(f"{end}_name"))
        inside = (links.join(name_of("src"), "src").join(name_of("dst"), "dst").where("src_name = dst_name")
                  .select(F.col("dst").alias("src"), F.col("src").alias("dst")).checkpoint())
        # Back over the links from each page that kept its own name.
        back = _spread(inside, named.withColumn("name", F.when(F.col("name") == F.col("own"), F.col("own"))))
        members = back.where("name IS NOT NULL").select("url", F.col("name.url").alias("component")).checkpoint()
        found = found.unionByName(members)
        gone = lambda end: members.select(F.col("url").alias(end))
        links = _trimmed(links.join(gone("src"), "src", "left_anti").join(gone("dst"), "dst", "left_anti").select("src", "dst"))
    sizes = found.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").select("component")
    return found.join(sizes, "component", "left_semi").select("url", "component")


def link_traps(urls: DataFrame, links: DataFrame) -> DataFrame:
    """Every URL with its component, the component's size and how many links lead out of it.

    ``urls`` holds a column ``url``. A component without links out is a trap:
    its pages lead only to each other, or nowhere. Links to URLs that are not
    in ``urls`` lead out too.
    """
    urls = urls.where("url IS NOT NULL").distinct()
    known = lambda end: urls.select(F.col("url").alias(end))
    links = links.where("src <> dst").distinct().checkpoint()
    components = link_components(links.join(known("src"), "src", "left_semi").join(known("dst"), "dst", "left_semi"))
    placed = urls.join(components, "url", "left").withColumn("component", F.coalesce("component", "url")).checkpoint()
    place_of = lambda end: placed.select(F.col("url").alias(end), F.col("component").alias(f"{end}_component"))
    leaving = (links.join(place_of("src"), "src").join(place_of("dst"), "dst", "left")
               .where("NOT src_component <=> dst_component")
               .groupBy(F.col("src_component").alias("component")).agg(F.count("*").alias("n_links_out")))
    sizes = placed.groupBy("component").agg(F.count("*").alias("n_pages")).join(leaving, "component", "left")
    n_out = F.coalesce("n_links_out", F.lit(0).cast("long"))
    return placed.join(sizes, "component").select("url", "component", "n_pages", n_out.alias("n_links_out"), (n_out == 0).alias("is_trap"))
