"""Jobs over the crawl table (``webtable``): scans, page rows and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webcells.operators import cells as C
from webcells.operators import crawl as W
from webcells.operators import graph as G
from webcells.operators import index as X
from webcells.operators import traps as T
from webcells.plans.sql_fragments import float32 as _f32
from webcells.plans.sql_fragments import int32 as _i32
from webcells.plans.sql_fragments import utf8 as _utf8
from webcells.plans.storage import JobRun
from webcells.sources.tables import webtable

HUB_KEY = "example.quillhaven.bbs:https/"
# The page-key URL form, spelled for DuckDB's regular expressions.
URL_PATTERN_SQL = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/]+)/(.*)$"
KEY_RANGES = 16
RELATED_PAGES = 10
EXTRACTED_COLUMNS = [("f", "bas"), ("f", "st"), ("p", "t")]


def dealt_crawl(spark: SparkSession, tables_dir: str, *families: str) -> list[DataFrame]:
    """Stored crawl cells of certain ``families`` or of all, dealt out by row."""
    cells = webtable(spark, tables_dir)
    return C.dealt_by_row(cells.where(F.col("family").isin(*families)) if families else cells)


def newest_crawl(spark: SparkSession, tables_dir: str, *families: str) -> DataFrame:
    """Newest version of every crawl cell, of certain ``families`` or of all."""
    return C.from_newest(dealt_crawl(spark, tables_dir, *families))


def crawl_state(spark: SparkSession, tables_dir: str, *families: str) -> tuple[DataFrame, DataFrame]:
    """Newest crawl cells and the typed page summary built from them.

    With ``families`` only those are read, and what rests on others is null or 0.
    """
    cells = dealt_crawl(spark, tables_dir, *families)
    return C.from_newest(cells), W.typed_pages(C.from_newest(cells, W.page_summary))


def fetched_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched pages with ``row_key`` and ``url``, read without their links."""
    return W.fetched(crawl_state(spark, tables_dir, "f")[1]).select("row_key", "url")


def scan_crawl_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every crawl cell, all families."""
    return newest_crawl(spark, tables_dir)


def get_page_row(spark: SparkSession, tables_dir: str, key: str = HUB_KEY) -> DataFrame:
    """Newest cells of one page row; exact key match, case and spaces matter."""
    return C.get_row(webtable(spark, tables_dir), key)


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns the extraction reads: URL, status, title and both link families."""
    return C.select_columns(webtable(spark, tables_dir), EXTRACTED_COLUMNS, W.LINK_FAMILIES)


def filter_rows_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows whose newest status is fetched (the 4 bytes of 2)."""
    return C.filter_rows_by_value(webtable(spark, tables_dir), "f", "st", "=", W.FETCHED_BYTES)


def extract_fetched_pages(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Fetched pages with URL, status, title, link maps and link counts, written as a table."""
    run = run or JobRun(spark, "extract_fetched_pages")
    return run.stage("fetched", lambda: C.from_newest(dealt_crawl(spark, tables_dir), W.extract_fetched))


def crawl_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawl row as typed scalars plus one map per link family."""
    return C.from_newest(dealt_crawl(spark, tables_dir), W.crawl_rows)


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One directed edge per stored outlink of a fetched page with a URL."""
    newest, pages = crawl_state(spark, tables_dir, "f", "ol")
    return W.link_edges(newest, W.fetched(pages))


def link_traps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched pages with the group of pages they lead to and back from, and whether links lead out of it."""
    fetched = fetched_urls(spark, tables_dir)
    return T.link_traps(fetched.select("url"), W.link_edges(newest_crawl(spark, tables_dir, "ol"), fetched))


def link_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored inlink and outlink counts of every crawl row, any status."""
    _, pages = crawl_state(spark, tables_dir)
    return W.link_degrees(pages)


def url_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived reversed-host key of each page URL, flagged against the stored key."""
    _, pages = crawl_state(spark, tables_dir, "f")
    return W.url_keys(pages)


def fetched_pages_as_cells(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Fetched pages in cell form with link-count cells, written as a cell table."""
    run = run or JobRun(spark, "fetched_pages_as_cells")
    # Read twice, so it is stored instead of being found twice; scores are not copied.
    newest = run.stage("newest", lambda: newest_crawl(spark, tables_dir, "f", "p", *W.LINK_FAMILIES))
    return run.stage("cells", lambda: W.fetched_as_cells(newest, W.typed_pages(W.page_summary(newest))))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per newest status code, a crawl health report (null: no readable status)."""
    _, pages = crawl_state(spark, tables_dir)
    return pages.groupBy("status").agg(F.count(F.lit(1)).alias("n_pages"))


def duplicate_url_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages stored under more than one row key with the same newest URL."""
    _, pages = crawl_state(spark, tables_dir, "f")
    return W.duplicate_url_rows(pages)


def stale_inlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with inlink cells last written before the page's newest fetch."""
    return W.stale_inlinks(newest_crawl(spark, tables_dir))


def anchor_text_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of the inlink anchors of fetched pages with the pages each term points to."""
    return X.anchor_terms(W.page_links(newest_crawl(spark, tables_dir, "il"), fetched_urls(spark, tables_dir), "il"))


def reconcile_inlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored inlinks checked against the outlinks of fetched pages, with both anchors."""
    return W.reconcile_inlinks(newest_crawl(spark, tables_dir, "il", "ol"), fetched_urls(spark, tables_dir))


def plan_key_ranges(spark: SparkSession, tables_dir: str, n: int = KEY_RANGES, run: JobRun | None = None) -> DataFrame:
    """Split points for a pre-split copy of the crawl, in at most ``n`` ranges of about equally many cells."""
    run = run or JobRun(spark, "plan_key_ranges")
    sizes = run.stage("sizes", lambda: C.sliced_row_sizes(webtable(spark, tables_dir)))
    return C.even_key_ranges(sizes, n)


def related_pages(spark: SparkSession, tables_dir: str, k: int = RELATED_PAGES, run: JobRun | None = None) -> DataFrame:
    """The ``k`` fetched pages most often linked together with each fetched page."""
    run = run or JobRun(spark, "related_pages")
    newest, pages = newest_crawl(spark, tables_dir, "ol"), fetched_urls(spark, tables_dir)
    urls = pages.select(F.col("url").alias("dst")).distinct()
    links = run.stage("links", lambda: W.link_edges(newest, pages).where("src != dst").distinct().join(urls, "dst", "left_semi"))
    return G.related_pages(links, k)


# Reference SQL (DuckDB) over the stored tables, one statement per job.

NEWEST_CRAWL_CELLS_CTE = """newest AS (
  SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value
  FROM webtable GROUP BY row_key, family, qualifier)"""

PAGES_CTE = NEWEST_CRAWL_CELLS_CTE + f""",
raw_pages AS (
  SELECT row_key,
    max(value) FILTER (WHERE family = 'f' AND qualifier = 'bas') AS url_b,
    max(value) FILTER (WHERE family = 'f' AND qualifier = 'st') AS st_b,
    max(value) FILTER (WHERE family = 'p' AND qualifier = 't') AS title_b,
    max(value) FILTER (WHERE family = 's' AND qualifier = 's') AS score_b,
    count(*) FILTER (WHERE family = 'il') AS in_degree,
    count(*) FILTER (WHERE family = 'ol') AS out_degree,
    arg_min(value, qualifier) FILTER (WHERE family = 'il' AND octet_length(value) > 0) AS first_anchor
  FROM newest GROUP BY row_key),
pages AS (
  SELECT row_key, {_utf8('url_b')} AS url, {_i32('st_b')} AS status, {_utf8('title_b')} AS title,
         {_f32('score_b')} AS score, in_degree::BIGINT AS in_degree, out_degree::BIGINT AS out_degree,
         first_anchor
  FROM raw_pages),
fetched AS (SELECT * FROM pages WHERE status = 2)"""

SCAN_CRAWL_NEWEST_SQL = f"WITH {NEWEST_CRAWL_CELLS_CTE} SELECT row_key, family, qualifier, ts, value FROM newest"

GET_PAGE_ROW_SQL = (
    f"WITH {NEWEST_CRAWL_CELLS_CTE} SELECT row_key, family, qualifier, ts, value FROM newest "
    f"WHERE row_key = '{HUB_KEY}'"
)

SELECT_COLUMNS_SQL = (
    f"WITH {NEWEST_CRAWL_CELLS_CTE} SELECT row_key, family, qualifier, ts, value FROM newest "
    "WHERE family IN ('il', 'ol') OR (family = 'f' AND qualifier IN ('bas', 'st')) "
    "OR (family = 'p' AND qualifier = 't')"
)

FILTER_ROWS_BY_VALUE_SQL = (
    f"WITH {NEWEST_CRAWL_CELLS_CTE} SELECT row_key, family, qualifier, ts, value FROM newest "
    "WHERE row_key IN (SELECT row_key FROM newest WHERE family = 'f' AND qualifier = 'st' "
    "AND value = '\\x00\\x00\\x00\\x02'::BLOB)"
)

LINK_EDGES_SQL = f"""WITH {PAGES_CTE}
SELECT f.url AS src, n.qualifier AS dst
FROM newest n JOIN fetched f ON n.row_key = f.row_key
WHERE n.family = 'ol' AND f.url IS NOT NULL"""

LINK_DEGREES_SQL = f"WITH {PAGES_CTE} SELECT row_key, url, in_degree, out_degree FROM pages"

URL_ROW_KEYS_SQL = f"""WITH {PAGES_CTE},
parts AS (
  SELECT row_key, url, regexp_extract(url, '{URL_PATTERN_SQL}', 1) AS scheme,
         regexp_extract(url, '{URL_PATTERN_SQL}', 2) AS host,
         regexp_extract(url, '{URL_PATTERN_SQL}', 3) AS rest,
         regexp_full_match(url, '{URL_PATTERN_SQL}') AS ok
  FROM pages WHERE url IS NOT NULL),
keyed AS (
  SELECT row_key, url,
         CASE WHEN ok THEN array_to_string(list_reverse(string_split(host, '.')), '.')
                           || ':' || scheme || '/' || rest END AS derived_key
  FROM parts)
SELECT row_key, url, derived_key, coalesce(derived_key = row_key, false) AS key_matches FROM keyed"""

EXTRACT_FETCHED_PAGES_SQL = f"""WITH {PAGES_CTE},
links AS (
  SELECT row_key, family, map_from_entries(list((qualifier, {_utf8('value')}))) AS m
  FROM newest WHERE family IN ('il', 'ol') GROUP BY row_key, family)
SELECT f.row_key, f.url, f.status, f.title,
       coalesce(i.m, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS inlinks,
       coalesce(o.m, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS outlinks,
       f.in_degree, f.out_degree
FROM fetched f
LEFT JOIN links i ON i.row_key = f.row_key AND i.family = 'il'
LEFT JOIN links o ON o.row_key = f.row_key AND o.family = 'ol'"""

CRAWL_TO_ROWS_SQL = f"""WITH {PAGES_CTE},
links AS (
  SELECT row_key, family, map_from_entries(list((qualifier, {_utf8('value')}))) AS m
  FROM newest WHERE family IN ('il', 'ol') GROUP BY row_key, family)
SELECT p.row_key, p.url, p.status, p.title, p.score, i.m AS inlinks, o.m AS outlinks
FROM pages p
LEFT JOIN links i ON i.row_key = p.row_key AND i.family = 'il'
LEFT JOIN links o ON o.row_key = p.row_key AND o.family = 'ol'"""

FETCHED_PAGES_AS_CELLS_SQL = f"""WITH {PAGES_CTE}
SELECT n.row_key, n.family, n.qualifier, n.value
FROM newest n JOIN fetched f ON n.row_key = f.row_key
WHERE n.family IN ('il', 'ol') OR (n.family = 'f' AND n.qualifier IN ('bas', 'st'))
   OR (n.family = 'p' AND n.qualifier = 't')
UNION ALL SELECT row_key, 'ilink', 'count', encode(in_degree::VARCHAR) FROM fetched
UNION ALL SELECT row_key, 'olink', 'count', encode(out_degree::VARCHAR) FROM fetched"""

CRAWL_STATUS_COUNTS_SQL = f"WITH {PAGES_CTE} SELECT status, count(*) AS n_pages FROM pages GROUP BY status"

DUPLICATE_URL_ROWS_SQL = f"""WITH {PAGES_CTE}
SELECT url, count(*) AS n_keys, list_sort(list(row_key)) AS row_keys
FROM pages WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1"""

STALE_INLINKS_SQL = f"""WITH {NEWEST_CRAWL_CELLS_CTE},
fetches AS (SELECT row_key, ts AS fetched_at FROM newest WHERE family = 'f' AND qualifier = 'st'),
urls AS (SELECT row_key, {_utf8('value')} AS url FROM newest WHERE family = 'f' AND qualifier = 'bas'),
counted AS (
  SELECT i.row_key, f.fetched_at, count(*) AS n_inlinks, count(*) FILTER (WHERE i.ts < f.fetched_at) AS n_stale
  FROM newest i JOIN fetches f ON i.row_key = f.row_key
  WHERE i.family = 'il' GROUP BY i.row_key, f.fetched_at)
SELECT c.row_key, u.url, c.fetched_at, c.n_inlinks, c.n_stale
FROM counted c LEFT JOIN urls u ON u.row_key = c.row_key WHERE c.n_stale > 0"""

RECONCILE_INLINKS_SQL = f"""WITH {PAGES_CTE},
named AS (SELECT row_key, url FROM fetched WHERE url IS NOT NULL),
urls AS (SELECT DISTINCT url FROM named),
stored AS (
  SELECT n.qualifier AS src, f.url AS dst, max({_utf8('n.value')}) AS anchor
  FROM newest n JOIN named f ON n.row_key = f.row_key WHERE n.family = 'il' GROUP BY ALL),
actual AS (
  SELECT f.url AS src, n.qualifier AS dst, max({_utf8('n.value')}) AS anchor
  FROM newest n JOIN named f ON n.row_key = f.row_key
  WHERE n.family = 'ol' AND n.qualifier IN (SELECT url FROM urls) GROUP BY ALL)
SELECT coalesce(s.src, a.src) AS src, coalesce(s.dst, a.dst) AS dst,
       CASE WHEN s.src IS NOT NULL AND a.src IS NOT NULL THEN 'both' WHEN s.src IS NULL THEN 'missing'
            WHEN s.src IN (SELECT url FROM urls) THEN 'gone' ELSE 'unchecked' END AS state,
       s.anchor AS inlink_anchor, a.anchor AS outlink_anchor
FROM stored s FULL JOIN actual a ON s.src = a.src AND s.dst = a.dst"""

PLAN_KEY_RANGES_SQL = f"""
WITH sizes AS (
  SELECT row_key, count(*) AS n_cells FROM (SELECT DISTINCT row_key, family, qualifier, ts FROM webtable) GROUP BY row_key),
placed AS (
  SELECT *, (sum(n_cells) OVER (ORDER BY row_key) - n_cells) * {KEY_RANGES} // sum(n_cells) OVER () AS part FROM sizes),
ranges AS (
  SELECT row_number() OVER (ORDER BY part) - 1 AS region, min(row_key) AS first_key, count(*) AS n_rows, sum(n_cells)::BIGINT AS n_cells
  FROM placed GROUP BY part)
SELECT region::INTEGER AS region, CASE WHEN region = 0 THEN '' ELSE first_key END AS start_key,
       lead(first_key) OVER (ORDER BY region) AS end_key, n_rows, n_cells
FROM ranges"""

RELATED_PAGES_SQL = f"""WITH {PAGES_CTE},
links AS (
  SELECT DISTINCT f.url AS src, n.qualifier AS dst FROM newest n JOIN fetched f ON n.row_key = f.row_key
  WHERE n.family = 'ol' AND f.url != n.qualifier AND n.qualifier IN (SELECT url FROM fetched WHERE url IS NOT NULL)),
spread AS (SELECT dst, count(*) AS n_links FROM links GROUP BY dst),
pairs AS (
  SELECT a.dst AS url, b.dst AS related_url, count(*) AS n_common
  FROM links a JOIN links b ON a.src = b.src AND a.dst != b.dst GROUP BY a.dst, b.dst)
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY n_common DESC, n_links, related_url))::INTEGER AS position, related_url, n_common
FROM pairs JOIN spread ON related_url = dst QUALIFY position <= {RELATED_PAGES}"""
