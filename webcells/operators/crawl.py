"""Crawl operators: from crawl cells to typed pages, links and page keys.

The crawl is a cell table keyed by a reversed-host page key with families
``f`` (``bas`` URL, ``st`` status), ``p`` (``t`` title), ``s`` (``s`` score),
``il`` (inlink source URL -> anchor) and ``ol`` (outlink target URL -> anchor).
Everything reads the newest version of each cell.

Page attributes come from one aggregation over newest cells keyed by
``row_key``. Counts, the first non-empty anchor and the scalar columns are all
partial aggregates, so a hub page holding a tenth of all cells is reduced to
one partial row per map task before the shuffle. Link maps are built only by
the operators whose output is a map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webcells.functions.codec import (
    decimal_text_bytes,
    float32_from_bytes,
    int32_from_bytes,
    java_trim,
    utf8_text,
)
from webcells.functions.keys import url_row_key
from webcells.operators.cells import newest_cells

FETCHED = 2
FETCHED_BYTES = bytes([0, 0, 0, 2])
LINK_FAMILIES = ("il", "ol")
# Unfetched, and failed with a retry due.
DUE_STATUSES = (1, 34)
# Inlinks of one page that are joined in one task.
LINKS_A_SHARE = 1_000_000


def _is(family: str, qualifier: str | None = None) -> Column:
    cond = F.col("family") == family
    if qualifier is not None:
        cond = cond & (F.col("qualifier") == qualifier)
    return cond


def page_summary(newest: DataFrame) -> DataFrame:
    """One row per crawl row key with raw scalar cells and link statistics.

    Columns: ``row_key``, ``url_bytes``, ``status_bytes``, ``title_bytes``,
    ``score_bytes``, ``in_degree``, ``out_degree`` and ``first_anchor``, the
    first non-empty inlink anchor in ascending source-URL byte order.
    """
    return newest.groupBy("row_key").agg(*page_summary_aggregates())


def page_summary_aggregates() -> list[Column]:
    """The aggregates of :func:`page_summary`, for use in a wider grouping."""
    non_empty_inlink = _is("il") & (F.octet_length("value") > 0)
    return [
        F.max(F.when(_is("f", "bas"), F.col("value"))).alias("url_bytes"),
        F.max(F.when(_is("f", "st"), F.col("value"))).alias("status_bytes"),
        F.max(F.when(_is("p", "t"), F.col("value"))).alias("title_bytes"),
        F.max(F.when(_is("s", "s"), F.col("value"))).alias("score_bytes"),
        F.count(F.when(_is("il"), F.lit(1))).alias("in_degree"),
        F.count(F.when(_is("ol"), F.lit(1))).alias("out_degree"),
        F.min(F.when(non_empty_inlink, F.struct(F.col("qualifier"), F.col("value"))))
        .getField("value").alias("first_anchor"),
    ]


def typed_pages(summary: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Decode a page summary: ``url``, ``status``, ``title`` and ``score``."""
    return summary.select(
        "row_key",
        utf8_text("url_bytes").alias("url"),
        int32_from_bytes("status_bytes").alias("status"),
        utf8_text("title_bytes").alias("title"),
        float32_from_bytes("score_bytes").alias("score"),
        F.col("in_degree").cast("bigint").alias("in_degree"),
        F.col("out_degree").cast("bigint").alias("out_degree"),
        "first_anchor",
        *extra,
    )


def crawl_pages(crawl_cells: DataFrame) -> DataFrame:
    """Typed pages of every crawl row, any status, from raw crawl cells."""
    return typed_pages(page_summary(newest_cells(crawl_cells)))


def fetched(pages: DataFrame, status: int = FETCHED) -> DataFrame:
    """Pages whose newest status equals ``status``; rows without status drop out."""
    return pages.where(F.col("status") == status)


def link_edges(newest: DataFrame, pages: DataFrame) -> DataFrame:
    """One edge ``(src, dst)`` per stored outlink of the given pages.

    ``src`` is the page URL and ``dst`` the target verbatim; self-links and
    uncrawled targets stay, and pages with a null URL give no edges.
    """
    sources = pages.where(F.col("url").isNotNull()).select("row_key", F.col("url").alias("src"))
    outlinks = newest.where(F.col("family") == "ol").select("row_key", F.col("qualifier").alias("dst"))
    return outlinks.join(sources, "row_key").select("src", "dst")


def _link_map(family: str) -> Column:
    entry = F.struct(F.col("qualifier"), utf8_text("value").alias("anchor"))
    return F.map_from_entries(F.collect_list(F.when(F.col("family") == family, entry)))


def pages_with_links(newest: DataFrame) -> DataFrame:
    """Typed pages plus ``inlinks`` and ``outlinks`` maps, from one aggregation.

    The page columns, the counts and both maps come out of a single grouping
    by ``row_key`` over the newest cells, so there is one shuffle and no join.
    Maps are empty for pages without links. A map is one value per row, so
    the map of a very wide row is built in one task.
    """
    summary = newest.groupBy("row_key").agg(
        *page_summary_aggregates(), _link_map("il").alias("inlinks"), _link_map("ol").alias("outlinks")
    )
    return typed_pages(summary, extra=["inlinks", "outlinks"])


def extract_fetched(newest: DataFrame) -> DataFrame:
    """Fetched pages with URL, status, title, link maps and stored link counts.

    Maps are empty when a page has no links; counts are written even when zero.
    """
    return fetched(pages_with_links(newest)).select(
        "row_key", "url", "status", "title", "inlinks", "outlinks", "in_degree", "out_degree"
    )


def crawl_rows(newest: DataFrame) -> DataFrame:
    """Every crawl row as typed scalars plus one map per link family (null when none)."""
    return pages_with_links(newest).select(
        "row_key", "url", "status", "title", "score",
        F.when(F.size("inlinks") > 0, F.col("inlinks")).alias("inlinks"),
        F.when(F.size("outlinks") > 0, F.col("outlinks")).alias("outlinks"),
    )


def link_degrees(pages: DataFrame) -> DataFrame:
    """Stored inlink and outlink counts of every crawl row, any status."""
    return pages.select("row_key", "url", "in_degree", "out_degree")


def fetched_as_cells(newest: DataFrame, pages: DataFrame) -> DataFrame:
    """Fetched pages in cell form, with ``ilink:count`` and ``olink:count`` cells.

    Copies the newest stored bytes of ``f:bas``, ``f:st``, ``p:t`` and every
    link cell; the score family is not copied. Stays long-form throughout, so
    a page with millions of links is spread over many tasks.
    """
    fetched_pages = fetched(pages)
    keep = (
        _is("f", "bas") | _is("f", "st") | _is("p", "t") | F.col("family").isin(*LINK_FAMILIES)
    )
    copied = newest.where(keep).join(fetched_pages.select("row_key"), "row_key", "left_semi").select(
        "row_key", "family", "qualifier", "value"
    )
    counts = fetched_pages.select(
        "row_key",
        F.explode(F.array(
            F.struct(F.lit("ilink").alias("family"), decimal_text_bytes("in_degree").alias("value")),
            F.struct(F.lit("olink").alias("family"), decimal_text_bytes("out_degree").alias("value")),
        )).alias("c"),
    ).select("row_key", F.col("c.family").alias("family"), F.lit("count").alias("qualifier"),
             F.col("c.value").alias("value"))
    return copied.unionByName(counts)


def url_keys(pages: DataFrame) -> DataFrame:
    """Derived reversed-host key of each page URL, flagged against the stored key."""
    derived = url_row_key(F.col("url"))
    return pages.where(F.col("url").isNotNull()).select(
        "row_key",
        "url",
        derived.alias("derived_key"),
        F.coalesce(derived == F.col("row_key"), F.lit(False)).alias("key_matches"),
    )


def url_host(url: Column) -> Column:
    """Host of a ``scheme://host/...`` URL (null when the URL has no such form)."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]+)", 1)
    return F.when(host != "", host)


def duplicate_url_rows(pages: DataFrame) -> DataFrame:
    """URLs stored under more than one row key, with those keys in byte order.

    One aggregation keyed by URL; the key list of a URL is bounded by how
    often the same page was stored under a different key.
    """
    return (
        pages.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("n_keys"), F.array_sort(F.collect_list("row_key")).alias("row_keys"))
        .where(F.col("n_keys") > 1)
    )


def stale_inlinks(newest: DataFrame, most: int = LINKS_A_SHARE) -> DataFrame:
    """Pages whose inlink cells are older than the page's newest fetch.

    The fetch time is the ``ts`` of the newest status cell. Per page: the
    number of inlink cells and how many of them were last written before
    that fetch. Only pages with at least one stale inlink are listed. Pages
    with over ``most`` inlinks are joined and counted in shares of about that
    many, picked by source, so a hub page spreads over many tasks.
    """
    inlinks = newest.where(F.col("family") == "il").select("row_key", "ts", "qualifier")
    large = inlinks.groupBy("row_key").agg(F.count("*").alias("n")).where(F.col("n") > most).select(
        "row_key", F.ceil(F.col("n") / most).cast("int").alias("shares"))
    shares = F.coalesce("shares", F.lit(1))
    fetches = newest.where(_is("f", "st")).select("row_key", F.col("ts").alias("fetched_at")).join(large, "row_key", "left").select(
        "row_key", "fetched_at", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
    urls = newest.where(_is("f", "bas")).select("row_key", utf8_text("value").alias("url"))
    counted = (
        inlinks.join(large, "row_key", "left")
        .select("row_key", "ts", F.pmod(F.hash("qualifier"), shares).alias("share"))
        .join(fetches, ["row_key", "share"])
        .groupBy("row_key", "share", "fetched_at")
        .agg(F.count(F.lit(1)).alias("n_inlinks"),
             F.count(F.when(F.col("ts") < F.col("fetched_at"), F.lit(1))).alias("n_stale"))
        .groupBy("row_key", "fetched_at")
        .agg(F.sum("n_inlinks").alias("n_inlinks"), F.sum("n_stale").alias("n_stale"))
        .where(F.col("n_stale") > 0)
    )
    return counted.join(urls, "row_key", "left").select(
        "row_key", "url", "fetched_at", "n_inlinks", "n_stale"
    )


def page_links(newest: DataFrame, pages: DataFrame, family: str) -> DataFrame:
    """``row_key, url, other, anchor`` for every inlink (``il``) or outlink (``ol``) of pages with a URL."""
    named = pages.where(F.col("url").isNotNull()).select("row_key", "url")
    links = newest.where(F.col("family") == family).select(
        "row_key", F.col("qualifier").alias("other"), utf8_text("value").alias("anchor"))
    return links.join(named, "row_key").select("row_key", "url", "other", "anchor")


def crawl_frontier(links: DataFrame, pages: DataFrame, ranks: DataFrame) -> DataFrame:
    """URLs the next crawl should fetch: ``url, known, n_pages, rank``.

    ``links`` holds ``row_key, dst`` of fetched pages, ``pages`` all crawl rows
    and ``ranks`` a rank per URL. A URL is due when no row with it has a status
    other than unfetched, retry or none. URLs compare without surrounding
    white space. Link counts, statuses and ranks meet in one aggregation keyed
    by URL, so popular targets are combined before the shuffle.
    """
    def facts(rows: DataFrame, url: Column, **given: Column) -> DataFrame:
        return rows.select(url.alias("url"), *[
            given.get(name, F.lit(None)).cast(kind).alias(name)
            for name, kind in (("known", "boolean"), ("linked", "long"), ("settled", "boolean"), ("rank", "double"))])

    # Targets that differ only in white space are one link of their page.
    targets = links.select("row_key", java_trim("dst").alias("dst")).distinct()
    settled = F.coalesce(~F.col("status").isin(*DUE_STATUSES), F.lit(False))
    together = (facts(targets, F.col("dst"), known=F.lit(False), linked=F.lit(1))
                .unionByName(facts(pages, java_trim("url"), known=F.lit(True), settled=settled))
                .unionByName(facts(ranks, F.col("url"), rank=F.col("rank"))))
    merged = together.where(F.length("url") > 0).groupBy("url").agg(
        F.max("known").alias("known"), F.coalesce(F.sum("linked"), F.lit(0)).alias("n_pages"),
        F.max("settled").alias("settled"), F.max("rank").alias("rank"))
    # URLs that only have a rank are neither crawled nor linked under this spelling.
    return merged.where(F.col("known").isNotNull() & ~F.coalesce("settled", F.lit(False))).select(
        "url", "known", "n_pages", "rank")


def reconcile_inlinks(newest: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Stored inlinks against the outlinks of fetched pages: ``src, dst, state, inlink_anchor, outlink_anchor``.

    ``both`` sides agree; a link is ``missing`` when its target does not store
    it, ``gone`` when its fetched source no longer has it, and ``unchecked``
    when its source was not fetched. Links to pages not fetched are left out.
    Of several anchors for one pair the greatest is kept.
    """
    stored = page_links(newest, fetched_pages, "il").select(
        F.col("other").alias("src"), F.col("url").alias("dst"), F.col("anchor").alias("inlink_anchor"),
        F.lit(True).alias("stored"))
    actual = page_links(newest, fetched_pages, "ol").select(
        F.col("url").alias("src"), F.col("other").alias("dst"), F.col("anchor").alias("outlink_anchor"),
        F.lit(True).alias("actual"))
    pairs = stored.unionByName(actual, allowMissingColumns=True).groupBy("src", "dst").agg(
        *[F.max(c).alias(c) for c in ("inlink_anchor", "outlink_anchor", "stored", "actual")])
    # One lookup tells the rest: a stored link's target is fetched, an actual link's source is.
    urls = fetched_pages.where(F.col("url").isNotNull()).select(F.col("url").alias("asked")).distinct()
    asked = F.when(F.col("stored"), F.col("src")).otherwise(F.col("dst"))
    fetched_end = F.col("found.asked").isNotNull()
    state = (F.when(F.col("stored") & F.col("actual"), "both")
             .when(F.col("stored"), F.when(fetched_end, "gone").otherwise("unchecked"))
             .when(fetched_end, "missing"))
    return (pairs.withColumn("asked", asked).alias("pairs")
            .join(urls.alias("found"), F.col("pairs.asked") == F.col("found.asked"), "left")
            .select("src", "dst", state.alias("state"), "inlink_anchor", "outlink_anchor")
            .where(F.col("state").isNotNull()))
