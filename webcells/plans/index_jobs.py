"""The search indexer: fetched pages, ranks, keywords and postings.

The stages follow the indexer's data flow:

1. newest crawl cells -> page summary (one partial-aggregated pass);
2. outlinks of fetched pages -> ``links`` (``row_key, url, out_degree, dst``);
3. seed ranks from ``links``;
4. rank steps over the pooled adjacency of each URL;
5. keywords from the page summary;
6. postings = keywords joined with ranks.

Iterative jobs persist the ranks after every step in their run folder and
read them back, which both cuts lineage and lets a stopped run resume from
its last completed step.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from webcells.functions.text import text_terms
from webcells.operators import cells as C
from webcells.operators import crawl as W
from webcells.operators import graph as G
from webcells.operators import index as X
from webcells.operators import refresh as R
from webcells.plans.crawl_jobs import PAGES_CTE, crawl_state
from webcells.plans.sql_fragments import utf8 as _utf8
from webcells.plans.storage import JobRun
from webcells.sources.tables import search_log, webtable

DEFAULT_STEPS = 3
INDEXED_FAMILIES = ("f", "p", "il", "ol")
# All that ranks rest on.
RANKED_FAMILIES = ("f", "ol")
TOLERANCE = 1e-6
MAX_STEPS = 200
SEARCH_K = 10
TOP_K = 100
# 2026-07-01 UTC, in epoch milliseconds.
COMPARED_WITH = 1782864000000


def outlinks_of_fetched(newest: DataFrame, pages: DataFrame, *kept: str) -> DataFrame:
    """``row_key, url, out_degree, dst`` and columns ``kept`` of the page for every stored outlink of a fetched page."""
    senders = W.fetched(pages).select("row_key", "url", "out_degree", *kept)
    targets = newest.where(F.col("family") == "ol").select("row_key", F.col("qualifier").alias("dst"))
    return targets.join(senders, "row_key").select("row_key", "url", "out_degree", "dst", *kept)


def senders(pages: DataFrame) -> DataFrame:
    return W.fetched(pages).select("row_key", "url", "out_degree")


def seed_from(links: DataFrame, pages: DataFrame, trim_targets: bool = False) -> DataFrame:
    return G.seed_ranks(links.select("dst", "out_degree"), senders(pages), trim_targets=trim_targets)


def edges_from(links: DataFrame) -> DataFrame:
    """Edges ``src, dst`` of fetched pages with a URL (pooled by URL in the steps)."""
    return links.where(F.col("url").isNotNull()).select(F.col("url").alias("src"), "dst")


class RankRun:
    """Staged state of one rank computation: links, seed, graph and step ranks."""

    def __init__(self, spark: SparkSession, tables_dir: str, run: JobRun, before: int | None = None,
                 ranks_only: bool = False):
        """With ``before``, the crawl is taken as it stood at that time, in epoch milliseconds.

        With ``ranks_only``, titles, inlinks and anchors are not read.
        """
        self.spark = spark
        self.run = run
        # The newest-version aggregation is the widest shuffle of the indexer;
        # it is committed once and every later stage reads it. Score cells are
        # never read by the indexer, so the scan skips them.
        crawl = webtable(spark, tables_dir).where(F.col("family").isin(*(RANKED_FAMILIES if ranks_only else INDEXED_FAMILIES)))
        if ranks_only:
            crawl = crawl.withColumn("value", F.when(F.col("family") == "f", F.col("value")))
        if before is not None:
            crawl = crawl.where(F.col("ts") < before)
        kind = "-for-ranks" if ranks_only else ""
        self.newest = run.stage(f"newest{kind}", lambda: C.from_newest(C.dealt_by_row(crawl)))
        self.pages = run.stage(f"pages{kind}", lambda: W.typed_pages(W.page_summary(self.newest)))
        self.lists = run.stage("lists", lambda: G.numbered_lists(senders(self.pages)))
        self.links = run.stage("links", lambda: outlinks_of_fetched(
            self.newest, G.numbered_senders(self.pages, self.lists), "src", "n"))
        self._graph = None

    def seed_table(self) -> DataFrame:
        """Seed ranks by URL."""
        return self.run.stage("ranks-0", lambda: seed_from(self.links, self.pages))

    def trimmed_seed(self) -> DataFrame:
        return self.run.stage("ranks-0-trimmed", lambda: seed_from(self.links, self.pages, trim_targets=True))

    def nodes(self) -> DataFrame:
        """Numbers that stand for URLs in the rank steps, with seed ranks."""
        return self.run.stage("nodes", lambda: G.rank_nodes(self.links, senders(self.pages), self.lists))

    def seed(self) -> DataFrame:
        """Seed ranks for the steps, which have numbers in column ``url``."""
        seeded = self.nodes().where(F.col("rank").isNotNull())
        return seeded.groupBy(F.col("node").alias("url")).agg(F.max("rank").alias("rank"))

    def by_url(self, ranks: DataFrame) -> DataFrame:
        """The ranks of a step with its URLs instead of numbers."""
        return self.nodes().select("url", "node").join(ranks.withColumnRenamed("url", "node"), "node").drop("node")

    def graph(self) -> DataFrame:
        """The static rank graph (edges with list lengths, plus self rows), with numbers for URLs.

        Hash-partitioned by sender into the session's shuffle partitions and
        kept in memory and on disk. Every step joins it with the ranks on that
        key, so a step shuffles only rank-sized data and never the edges. A
        lost block, or a later run, rebuilds it from the committed links.
        """
        if self._graph is None:
            parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            self._graph = G.numbered_graph(self.links, self.nodes(), self.lists, parts).persist(
                StorageLevel.MEMORY_AND_DISK)
        return self._graph

    def close(self) -> None:
        """Release the in-memory graph; committed stages stay."""
        if self._graph is not None:
            self._graph.unpersist()
            self._graph = None

    def step_observed(self, k: int, previous: DataFrame) -> tuple[DataFrame, float | None]:
        """Damped step ``k`` from ``previous`` and its largest rank change.

        The change is gathered by ``observe`` while the step is written, so a
        step costs one job. Each URL's change is stored with its rank, so a
        later run can go on from this step alone.
        """
        name = f"converging-{k}"
        observation = Observation(f"{self.run.run_id}-{name}")
        stepped = G.rank_step_with_change(previous, self.graph()).observe(
            observation, F.max("change").alias("delta"))
        after = self.run.stage(name, lambda: stepped)
        return after.select("url", "rank"), observation.get["delta"]

    def last_observed(self, most: int) -> tuple[int, DataFrame, float | None]:
        """The last committed step of a converging run with its ranks and largest change; step 0 is the seed."""
        k = 0
        while k < most and self.run.done(f"converging-{k + 1}"):
            k += 1
        if k == 0:
            return 0, self.seed(), float("inf")
        stored = self.run.read(f"converging-{k}")
        return k, stored.select("url", "rank"), stored.agg(F.max("change")).first()[0]

    def step(self, k: int, damped: bool = True) -> DataFrame:
        """Ranks by URL after ``k`` steps; each step reads the committed previous one.

        Starts from the last step a previous run committed, so a stopped job
        resumes where it left off.
        """
        if k == 0:
            return self.seed_table()
        label = "ranks" if damped else "undamped"
        start = k
        while start > 0 and not self.run.done(f"{label}-{start}"):
            start -= 1
        ranks = self.seed() if start == 0 else self.run.read(f"{label}-{start}")
        for i in range(start + 1, k + 1):
            previous = ranks
            ranks = self.run.stage(f"{label}-{i}", lambda: G.rank_step(previous, self.graph(), damped=damped))
        return self.run.stage(f"{label}-{k}-by-url", lambda: self.by_url(ranks))


def _rank_run(spark: SparkSession, tables_dir: str, job: str, run: JobRun | None, ranks_only: bool = False) -> RankRun:
    return RankRun(spark, tables_dir, run or JobRun(spark, job), ranks_only=ranks_only)


def _stepped(rr: RankRun, steps: int, damped: bool) -> DataFrame:
    try:
        return rr.step(steps, damped=damped)
    finally:
        rr.close()


def seed_page_ranks(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """First damped rank pass from rank 10, written as the rank table."""
    return _rank_run(spark, tables_dir, "seed_page_ranks", run, ranks_only=True).seed_table()


def seed_page_ranks_trimmed(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """The seed pass with outlink targets trimmed of surrounding white space."""
    return _rank_run(spark, tables_dir, "seed_page_ranks_trimmed", run, ranks_only=True).trimmed_seed()


def write_outlink_lists(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Adjacency list per URL of fetched pages, written beside the ranks."""
    rr = _rank_run(spark, tables_dir, "write_outlink_lists", run, ranks_only=True)
    return rr.run.stage("outlinks", lambda: G.outlink_lists(edges_from(rr.links)))


def rank_step_damped(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Seed ranks followed by one damped step."""
    return _stepped(_rank_run(spark, tables_dir, "rank_step_damped", run, ranks_only=True), 1, True)


def rank_step_undamped(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Seed ranks followed by one undamped step."""
    return _stepped(_rank_run(spark, tables_dir, "rank_step_undamped", run, ranks_only=True), 1, False)


def pagerank_iterated(spark: SparkSession, tables_dir: str, steps: int = DEFAULT_STEPS,
                      run: JobRun | None = None) -> DataFrame:
    """Seed ranks, then ``steps`` damped steps, persisted after every step."""
    return _stepped(_rank_run(spark, tables_dir, "pagerank_iterated", run, ranks_only=True), steps, True)


def pagerank_undamped_iterated(spark: SparkSession, tables_dir: str, steps: int = DEFAULT_STEPS,
                               run: JobRun | None = None) -> DataFrame:
    """Seed ranks, then ``steps`` undamped steps, persisted after every step."""
    return _stepped(_rank_run(spark, tables_dir, "pagerank_undamped_iterated", run, ranks_only=True), steps, False)


def pagerank_converged(spark: SparkSession, tables_dir: str, tol: float = TOLERANCE, max_steps: int = MAX_STEPS,
                       run: JobRun | None = None, before: int | None = None) -> DataFrame:
    """Damped steps from the seed until no rank moves more than ``tol``.

    After each step one scalar, the largest change, comes back to the Spark driver.
    A stopped run goes on from the last step committed in its folder. With
    ``before``, the crawl is taken as it stood at that time.
    """
    rr = RankRun(spark, tables_dir, run or JobRun(spark, "pagerank_converged"), before, ranks_only=True)
    steps, ranks, delta = rr.last_observed(max_steps)
    try:
        while steps < max_steps and delta is not None and delta > tol:
            steps += 1
            ranks, delta = rr.step_observed(steps, ranks)
    finally:
        rr.close()
    return rr.by_url(ranks).select("url", "rank", F.lit(steps).cast("int").alias("steps"))


def rank_refresh(spark: SparkSession, tables_dir: str, since: int = COMPARED_WITH, precision: float = R.PRECISION,
                 run: JobRun | None = None) -> DataFrame:
    """Ranks stored before ``since`` (epoch milliseconds), brought up to date with the cells that came after.

    Starts from the stored ranks and follows only the changes; each pass is
    committed, and the refreshed ranks are written as a table.
    """
    run = run or JobRun(spark, "rank_refresh")
    then = JobRun(spark, "rank_refresh", f"{run.run_id}-until-{since}")
    ranks = run.stage("old-ranks", lambda: pagerank_converged(spark, tables_dir, run=then, before=since).select("url", "rank"))
    old = RankRun(spark, tables_dir, then, before=since, ranks_only=True)
    new = RankRun(spark, tables_dir, run, ranks_only=True)
    bases = run.stage("bases", lambda: R.rank_bases(new.links, senders(new.pages)))
    recrawled = webtable(spark, tables_dir).where(F.col("family").isin("f", "ol") & (F.col("ts") >= since)).select("row_key").distinct()
    # Pages with one URL share a list of outlinks, so changes are looked up by URL.
    touched = (old.pages.unionByName(new.pages).where(F.col("url").isNotNull()).join(recrawled, "row_key", "left_semi")
               .select(F.col("url").alias("src")).distinct())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    changed = lambda links: G.dealt_graph(edges_from(links), parts).join(touched, "src", "left_semi")
    first = run.stage("pending", lambda: R.pending_ranks(
        ranks, R.rank_bases(old.links, senders(old.pages)), bases, changed(old.links), changed(new.links)))
    moves = run.stage("moves-0", lambda: R.first_moves(first, new.nodes()))
    passes = 0
    try:
        while not moves.where(R.is_due(precision)).isEmpty():
            passes, before = passes + 1, moves
            moves = run.stage(f"moves-{passes}", lambda: R.pass_on(before, new.graph(), precision))
    finally:
        new.close()
    return run.stage("ranks", lambda: R.refreshed_ranks(ranks, R.moves_by_url(first, moves, new.nodes(), precision), bases))


def host_rank_rollup(spark: SparkSession, tables_dir: str, steps: int = DEFAULT_STEPS,
                     run: JobRun | None = None) -> DataFrame:
    """Rank per host after the seed and ``steps`` damped steps: sites, not pages."""
    ranks = pagerank_iterated(spark, tables_dir, steps, run or JobRun(spark, "host_rank_rollup"))
    return G.host_rollup(ranks, W.url_host(F.col("url")))


def keywords_from(pages: DataFrame) -> DataFrame:
    return X.page_keywords(W.fetched(pages))


def page_keywords(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """One keyword per fetched URL from its first non-empty anchor and title, written as a table."""
    run = run or JobRun(spark, "page_keywords")
    _, pages = crawl_state(spark, tables_dir, "f", "p", "il")
    return run.stage("keywords", lambda: keywords_from(pages))


def keyword_rank_postings(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Keywords joined with seed ranks, written in the result-table cell layout."""
    rr = _rank_run(spark, tables_dir, "keyword_rank_postings", run)
    keywords = rr.run.stage("keywords", lambda: keywords_from(rr.pages))
    posts = rr.run.stage("postings", lambda: X.postings(keywords, rr.seed_table()))
    rr.run.stage("result", lambda: X.postings_as_cells(posts).drop("rank"))
    return posts


def build_search_index(spark: SparkSession, tables_dir: str, steps: int = DEFAULT_STEPS,
                       run: JobRun | None = None) -> DataFrame:
    """The whole indexer, crawl to postings, every stage committed and resumable.

    Writes the fetched-page table, the ranks of every step, the keyword table,
    the postings and the result table in cell layout.
    """
    rr = _rank_run(spark, tables_dir, "build_search_index", run)
    rr.run.stage("fetched", lambda: W.fetched_as_cells(rr.newest, rr.pages))
    ranks = _stepped(rr, steps, True)
    keywords = rr.run.stage("keywords", lambda: keywords_from(rr.pages))
    posts = rr.run.stage("postings", lambda: X.postings(keywords, ranks))
    rr.run.stage("result", lambda: X.postings_as_cells(posts).drop("rank"))
    return posts


def index_postings(spark: SparkSession, tables_dir: str, job: str, run: JobRun | None = None,
                   before: int | None = None) -> DataFrame:
    """Postings after the seed and three damped steps (the indexer's ranks)."""
    rr = RankRun(spark, tables_dir, run or JobRun(spark, job), before)
    keywords = rr.run.stage("keywords", lambda: keywords_from(rr.pages))
    return rr.run.stage("postings", lambda: X.postings(keywords, _stepped(rr, DEFAULT_STEPS, True)))


def keyword_index(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """One entry per keyword mapping each posted URL to its rank."""
    return X.keyword_index(index_postings(spark, tables_dir, "keyword_index", run))


def search_top_pages(spark: SparkSession, tables_dir: str, k: int = SEARCH_K,
                     run: JobRun | None = None) -> DataFrame:
    """The ``k`` best pages for each logged search, by exact keyword match."""
    posts = index_postings(spark, tables_dir, "search_top_pages", run)
    return X.search_top_pages(posts, search_log(spark, tables_dir), k)


def top_ranked_pages(spark: SparkSession, tables_dir: str, k: int = TOP_K,
                     run: JobRun | None = None) -> DataFrame:
    """The ``k`` highest-ranked postings with the keyword each is filed under."""
    return X.top_ranked_pages(index_postings(spark, tables_dir, "top_ranked_pages", run), k)


def union_tagged(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Keyword rows tagged ``k`` stacked on seed-rank rows tagged ``p``."""
    rr = _rank_run(spark, tables_dir, "union_tagged", run)
    return X.union_tagged(keywords_from(rr.pages), rr.seed_table())


def postings_as_cells(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Postings in the result-table layout, written as a cell table."""
    run = run or JobRun(spark, "postings_as_cells")
    posts = index_postings(spark, tables_dir, "postings_as_cells", run)
    return run.stage("result", lambda: X.postings_as_cells(posts))


def rank_table_as_cells(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Seed ranks and adjacency lists in the rank-table layout, written as a table.

    The ``info:outlinks`` cell holds the list as a JSON array, so entries that
    contain commas stay whole.
    """
    rr = _rank_run(spark, tables_dir, "rank_table_as_cells", run, ranks_only=True)
    lists = rr.run.stage("outlinks", lambda: G.outlink_lists(edges_from(rr.links)))
    table = rr.run.stage("rank_table", lambda: X.rank_table(rr.seed_table(), lists))
    rr.run.stage("cells", lambda: table.select(
        F.col("url").alias("row_key"),
        F.explode(F.array(
            F.struct(F.lit("pagerank").alias("qualifier"), F.col("rank_text").cast("binary").alias("value")),
            F.struct(F.lit("outlinks").alias("qualifier"),
                     F.to_json("outlinks").cast("binary").alias("value")),
        )).alias("c"),
    ).where(F.col("c.value").isNotNull()).select(
        "row_key", F.lit("info").alias("family"), "c.qualifier", "c.value"
    ))
    return table


def search_index_changes(spark: SparkSession, tables_dir: str, since: int = COMPARED_WITH,
                         run: JobRun | None = None) -> DataFrame:
    """The index as it stood at ``since`` (epoch milliseconds) against the current one, page by page."""
    run = run or JobRun(spark, "search_index_changes")
    then = JobRun(spark, "search_index_changes", f"{run.run_id}-until-{since}")
    return X.index_changes(index_postings(spark, tables_dir, "search_index_changes", then, before=since),
                           index_postings(spark, tables_dir, "search_index_changes", run))


def page_texts(newest: DataFrame, pages: DataFrame) -> DataFrame:
    """``url, text`` of the titles and inlink anchors of fetched pages with a URL."""
    pages = W.fetched(pages).where(F.col("url").isNotNull())
    return pages.select("url", F.col("title").alias("text")).unionByName(
        W.page_links(newest, pages, "il").select("url", F.col("anchor").alias("text")))


def search_page_text(spark: SparkSession, tables_dir: str, k: int = SEARCH_K, run: JobRun | None = None) -> DataFrame:
    """The ``k`` best pages whose title and inlink anchors hold all words of each logged search."""
    rr = _rank_run(spark, tables_dir, "search_page_text", run)
    terms = rr.run.stage("terms", lambda: text_terms(page_texts(rr.newest, rr.pages), "text", "url").distinct())
    return X.search_page_text(terms, _stepped(rr, DEFAULT_STEPS, True), search_log(spark, tables_dir), k)


def search_phrases(spark: SparkSession, tables_dir: str, k: int = SEARCH_K, run: JobRun | None = None) -> DataFrame:
    """The ``k`` best pages that hold the words of each logged search side by side."""
    rr = _rank_run(spark, tables_dir, "search_phrases", run)
    texts = rr.run.stage("texts", lambda: page_texts(rr.newest, rr.pages).where("text IS NOT NULL").distinct())
    return X.search_phrases(texts, _stepped(rr, DEFAULT_STEPS, True), search_log(spark, tables_dir), k)


def search_titles_then(spark: SparkSession, tables_dir: str, k: int = SEARCH_K, run: JobRun | None = None) -> DataFrame:
    """The titles that each search's result pages had when it was made, beside those they have now."""
    run = run or JobRun(spark, "search_titles_then")
    found = run.stage("results", lambda: search_page_text(spark, tables_dir, k, run))
    pages = W.fetched(RankRun(spark, tables_dir, run).pages).where(F.col("url").isNotNull()).select("row_key", "url")
    titles = (webtable(spark, tables_dir).where((F.col("family") == "p") & (F.col("qualifier") == "t"))
              .join(pages, "row_key").select("url", (F.col("ts") * 1000).alias("at"), F.col("value").alias("title")))
    asked = search_log(spark, tables_dir).select("query_id", F.unix_micros("issued_at").alias("at"))
    return X.titles_as_of(found.join(asked, "query_id"), titles).select("query_id", "position", "url", "title_then", "title_now")


def crawl_frontier(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """URLs the next crawl should fetch, with the pages that link to them and their rank as priority."""
    rr = _rank_run(spark, tables_dir, "crawl_frontier", run, ranks_only=True)
    return W.crawl_frontier(rr.links, rr.pages, rr.trimmed_seed())


# Reference SQL (DuckDB) over the stored tables, one statement per job.

_GRAPH_CTE = PAGES_CTE + """,
links AS (
  SELECT n.row_key, f.url, f.out_degree, n.qualifier AS dst
  FROM newest n JOIN fetched f ON n.row_key = f.row_key WHERE n.family = 'ol'),
seed_msgs AS (
  SELECT dst AS url, 10.0::DOUBLE / out_degree AS share FROM links
  UNION ALL SELECT url, 0.0::DOUBLE FROM fetched WHERE out_degree = 0 AND url IS NOT NULL),
r0 AS (SELECT url, sum(share) * 0.85::DOUBLE + 0.15::DOUBLE AS rank FROM seed_msgs GROUP BY url),
adj AS (SELECT url, count(*) AS n FROM links WHERE url IS NOT NULL GROUP BY url),
edges AS (SELECT url AS src, dst FROM links WHERE url IS NOT NULL)"""

_KEYWORDS_CTE = f"""kw AS (
  SELECT url, max(coalesce({_utf8('first_anchor')}, '')
                  || CASE WHEN title IS NOT NULL THEN chr(9) || title ELSE '' END) AS keyword
  FROM fetched WHERE url IS NOT NULL AND in_degree > 0 GROUP BY url)"""


def _steps_cte(k: int, damped: bool = True) -> str:
    """Unrolled rank steps ``r1`` .. ``rk`` as CTEs, each reading the one before."""
    parts = []
    receive = "sum(share) * 0.85::DOUBLE + 0.15::DOUBLE" if damped else "sum(share)"
    for i in range(1, k + 1):
        p = f"r{i - 1}"
        parts.append(f"""nodes{i} AS (
  SELECT coalesce(r.url, a.url) AS url, r.rank, a.n FROM {p} r FULL JOIN adj a ON r.url = a.url),
msgs{i} AS (
  SELECT e.dst AS url, r.rank / a.n AS share
  FROM edges e JOIN {p} r ON e.src = r.url JOIN adj a ON a.url = e.src
  UNION ALL SELECT url, 0.0::DOUBLE FROM nodes{i} WHERE rank IS NULL OR n IS NULL),
recv{i} AS (SELECT url, {receive} AS rank FROM msgs{i} GROUP BY url),
r{i} AS (
  SELECT coalesce(s.url, r.url) AS url, coalesce(s.rank, r.rank) AS rank
  FROM recv{i} s FULL JOIN {p} r ON s.url = r.url)""")
    return ",\n".join(parts)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c for c in ctes if c)


SEED_PAGE_RANKS_SQL = _with(_GRAPH_CTE) + "\nSELECT url, rank FROM r0"

SEED_PAGE_RANKS_TRIMMED_SQL = _with(_GRAPH_CTE) + """
SELECT url, sum(share) * 0.85::DOUBLE + 0.15::DOUBLE AS rank FROM (
  SELECT regexp_replace(dst, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS url,
         10.0::DOUBLE / out_degree AS share FROM links
  UNION ALL SELECT url, 0.0::DOUBLE FROM fetched WHERE out_degree = 0 AND url IS NOT NULL)
GROUP BY url"""

WRITE_OUTLINK_LISTS_SQL = _with(_GRAPH_CTE) + "\nSELECT src AS url, list_sort(list(dst)) AS outlinks FROM edges GROUP BY src"

RANK_STEP_DAMPED_SQL = _with(_GRAPH_CTE, _steps_cte(1)) + "\nSELECT url, rank FROM r1"

RANK_STEP_UNDAMPED_SQL = _with(_GRAPH_CTE, _steps_cte(1, damped=False)) + "\nSELECT url, rank FROM r1"

PAGERANK_ITERATED_SQL = _with(_GRAPH_CTE, _steps_cte(DEFAULT_STEPS)) + f"\nSELECT url, rank FROM r{DEFAULT_STEPS}"

PAGERANK_UNDAMPED_ITERATED_SQL = (
    _with(_GRAPH_CTE, _steps_cte(DEFAULT_STEPS, damped=False)) + f"\nSELECT url, rank FROM r{DEFAULT_STEPS}"
)

PAGE_KEYWORDS_SQL = _with(PAGES_CTE, _KEYWORDS_CTE) + "\nSELECT url, keyword FROM kw"

KEYWORD_RANK_POSTINGS_SQL = _with(_GRAPH_CTE, _KEYWORDS_CTE) + """
SELECT k.keyword, k.url, r.rank FROM kw k JOIN r0 r ON k.url = r.url WHERE length(k.keyword) > 0"""

_INDEX_CTE = _with(_GRAPH_CTE, _steps_cte(DEFAULT_STEPS), _KEYWORDS_CTE) + f""",
postings AS (
  SELECT k.keyword, k.url, r.rank FROM kw k JOIN r{DEFAULT_STEPS} r ON k.url = r.url
  WHERE length(k.keyword) > 0)"""

BUILD_SEARCH_INDEX_SQL = _INDEX_CTE + "\nSELECT keyword, url, rank FROM postings"

KEYWORD_INDEX_SQL = _INDEX_CTE + """
SELECT keyword, count(*)::BIGINT AS n_pages, map_from_entries(list((url, rank))) AS pages
FROM postings GROUP BY keyword"""

SEARCH_TOP_PAGES_SQL = _INDEX_CTE + f""",
ranked AS (
  SELECT keyword, url, rank,
         row_number() OVER (PARTITION BY keyword ORDER BY round(rank, 9) DESC, url) AS position
  FROM postings)
SELECT s.query_id, r.position::INTEGER AS position, r.url, r.rank
FROM search_log s JOIN ranked r ON s.query_text = r.keyword WHERE r.position <= {SEARCH_K}"""

TOP_RANKED_PAGES_SQL = _INDEX_CTE + f"""
SELECT (row_number() OVER (ORDER BY round(rank, 9) DESC, url))::INTEGER AS position, url, keyword, rank
FROM postings ORDER BY round(rank, 9) DESC, url LIMIT {TOP_K}"""

UNION_TAGGED_SQL = _with(_GRAPH_CTE, _KEYWORDS_CTE) + """
SELECT 'k' AS tag, url, keyword, NULL::DOUBLE AS rank FROM kw
UNION ALL SELECT 'p', url, NULL::VARCHAR, rank FROM r0"""

RANK_TABLE_AS_CELLS_SQL = _with(_GRAPH_CTE) + """,
lists AS (SELECT src AS url, list_sort(list(dst)) AS outlinks FROM edges GROUP BY src)
SELECT coalesce(r.url, l.url) AS url, r.rank::VARCHAR AS rank_text, r.rank, l.outlinks
FROM r0 r FULL JOIN lists l ON r.url = l.url"""

HOST_RANK_ROLLUP_SQL = _with(_GRAPH_CTE, _steps_cte(DEFAULT_STEPS)) + f""",
hosts AS (
  SELECT nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]+)', 1), '') AS host, url, rank
  FROM r{DEFAULT_STEPS})
SELECT host, count(*) AS n_urls, sum(rank) AS total_rank, max(rank) AS best_rank,
       arg_min(url, (-rank, url)) AS best_url
FROM hosts WHERE host IS NOT NULL GROUP BY host"""

SEARCH_INDEX_CHANGES_SQL = f"""
WITH new AS ({BUILD_SEARCH_INDEX_SQL}),
old AS ({BUILD_SEARCH_INDEX_SQL.replace('FROM webtable', f'FROM (SELECT * FROM webtable WHERE ts < {COMPARED_WITH})')})
SELECT coalesce(old.url, new.url) AS url,
       CASE WHEN old.url IS NULL THEN 'added' WHEN new.url IS NULL THEN 'removed'
            WHEN old.keyword <> new.keyword THEN 'refiled' ELSE 'kept' END AS change,
       old.keyword AS old_keyword, new.keyword AS new_keyword, old.rank AS old_rank, new.rank AS new_rank
FROM old FULL JOIN new ON old.url = new.url"""

_TRIMMED = "regexp_replace({}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

CRAWL_FRONTIER_SQL = f"""
WITH ranks AS ({SEED_PAGE_RANKS_TRIMMED_SQL}),
crawl AS (WITH {PAGES_CTE} SELECT row_key, status, {_TRIMMED.format('url')} AS url FROM pages),
targets AS (
  WITH {PAGES_CTE} SELECT {_TRIMMED.format('n.qualifier')} AS url, count(DISTINCT n.row_key) AS n_pages
  FROM newest n JOIN fetched f ON n.row_key = f.row_key WHERE n.family = 'ol' GROUP BY ALL),
candidates AS (SELECT url FROM targets UNION SELECT url FROM crawl WHERE url IS NOT NULL)
SELECT c.url, c.url IN (SELECT url FROM crawl WHERE url IS NOT NULL) AS known,
       coalesce(t.n_pages, 0) AS n_pages, r.rank
FROM candidates c LEFT JOIN targets t ON t.url = c.url LEFT JOIN ranks r ON r.url = c.url
WHERE c.url <> '' AND c.url NOT IN (
  SELECT url FROM crawl WHERE url IS NOT NULL AND status IS NOT NULL AND status NOT IN (1, 34))"""
