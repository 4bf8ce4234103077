"""Jobs over the client cell store (``cellstore``) and its mutation batches.

Each job takes the session and the folder holding the tables, and returns a
DataFrame. Jobs whose product is a new table version write it through
:class:`~webcells.plans.storage.JobRun` and return the committed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webcells.operators import calls as U
from webcells.operators import cells as C
from webcells.operators.users import decode_rows, encode_rows, migrate_keys
from webcells.plans.sql_fragments import int32 as _i32
from webcells.plans.sql_fragments import int32_bytes as _i32b
from webcells.plans.sql_fragments import utf8 as _utf8
from webcells.plans.storage import JobRun
from webcells.sources.presplit import lookup_presplit, read_presplit, region_number, write_presplit
from webcells.sources.tables import CELLSTORE_SCHEMA, cell_mutations, cellstore, webtable

CELL_COLUMNS = ["table_name", "row_key", "family", "qualifier", "ts", "value"]

USER_TABLE = "crm:user"
CALL_TABLE = "telecom:calllog"
LOOKUP_KEY = "1000".encode()
TAG_FAMILY, TAG_QUALIFIER, TAG_VALUE, TAG_TS = "t", "tag", b"p", 1790812800000
VERSION_LIMITS = {"hist": 5}
DECLARED_FAMILIES = ("info", "stat", "hist")
SPLIT_POINTS = (b"1000", b"2000", b"3000")
PRESPLIT_SCHEMA = T.StructType([T.StructField("region", T.IntegerType()), *CELLSTORE_SCHEMA.fields])


def scan_newest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full scan of the cell store, newest version of every cell."""
    return C.newest_cells(cellstore(spark, tables_dir))


def get_row(spark: SparkSession, tables_dir: str, table_name: str = USER_TABLE,
            key: bytes = LOOKUP_KEY) -> DataFrame:
    """Point lookup of one row's newest cells; keys match as exact bytes."""
    return C.get_row(cellstore(spark, tables_dir), key, table_name)


def mutation_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(table_name, row_key)`` pairs named by the mutation batch."""
    return cell_mutations(spark, tables_dir).select("table_name", "row_key").distinct()


def get_rows_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest cells of every stored row that the mutation batch names."""
    return C.get_rows(cellstore(spark, tables_dir), mutation_keys(spark, tables_dir))


def filter_rows_by_key(spark: SparkSession, tables_dir: str, table_name: str = USER_TABLE,
                       key: bytes = LOOKUP_KEY) -> DataFrame:
    """Rows of one table whose key sorts after ``key`` in byte order, no upper bound."""
    return C.filter_rows_by_key(cellstore(spark, tables_dir), ">", key, table_name)


def filter_by_family(spark: SparkSession, tables_dir: str, pattern: str = "^info") -> DataFrame:
    """Newest cells whose family matches a regular expression, across all tables."""
    return C.filter_by_family(cellstore(spark, tables_dir), pattern)


def get_versions(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Up to ``n`` newest versions of every cell of the rows the batch names."""
    store = cellstore(spark, tables_dir)
    keys = mutation_keys(spark, tables_dir)
    rows = store.join(keys, ["table_name", "row_key"], "left_semi")
    return C.cell_versions(rows, n)


def scan_cell_versions(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Up to ``n`` newest versions of every cell of the store."""
    return C.cell_versions(cellstore(spark, tables_dir), n)


def _puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        cell_mutations(spark, tables_dir).where(F.col("op") == "put")
        .select(*CELL_COLUMNS)
        .dropDuplicates()
    )


def put_cells_upsert(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Upsert the batch's puts; the new table version goes to a new location."""
    run = run or JobRun(spark, "put_cells_upsert")
    return run.stage("table", lambda: C.put_cells(cellstore(spark, tables_dir), _puts(spark, tables_dir)))


def delete_rows(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Delete whole rows named by the batch's deletes; unknown keys are ignored."""
    run = run or JobRun(spark, "delete_rows")
    deletes = cell_mutations(spark, tables_dir).where(F.col("op") == "delete")
    return run.stage("table", lambda: C.delete_rows(cellstore(spark, tables_dir), deletes))


def apply_mutation_batch(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Apply puts and row deletes in mutation order and publish the new table.

    The table is committed once, to the run's folder; rerunning a stopped run
    with the same ``run_id`` returns the committed table unchanged.
    """
    run = run or JobRun(spark, "apply_mutation_batch")
    return run.stage(
        "table",
        lambda: C.apply_mutations(cellstore(spark, tables_dir), cell_mutations(spark, tables_dir)),
    )


def migrate_user_keys(spark: SparkSession, tables_dir: str, table_name: str = USER_TABLE,
                      run: JobRun | None = None) -> DataFrame:
    """Users under legacy integer keys moved to text keys, so that each user is one row; written as a new table."""
    run = run or JobRun(spark, "migrate_user_keys")
    users = cellstore(spark, tables_dir).where(F.col("table_name") == table_name)
    return run.stage("table", lambda: migrate_keys(users))


def tag_rows(spark: SparkSession, tables_dir: str, table_name: str = USER_TABLE,
             run: JobRun | None = None) -> DataFrame:
    """Add the constant ``t:tag`` cell to every row of one table and write it."""
    run = run or JobRun(spark, "tag_rows")
    rows = cellstore(spark, tables_dir).where(F.col("table_name") == table_name)
    return run.stage("table", lambda: C.tag_rows(rows, TAG_FAMILY, TAG_QUALIFIER, TAG_VALUE, TAG_TS))


def retain_versions(spark: SparkSession, tables_dir: str, limits=None,
                    run: JobRun | None = None) -> DataFrame:
    """Enforce per-family version limits over the whole store and write the result."""
    run = run or JobRun(spark, "retain_versions")
    limits = VERSION_LIMITS if limits is None else limits
    return run.stage("table", lambda: C.retain_versions(cellstore(spark, tables_dir), limits))


def presplit_bulk_load(spark: SparkSession, tables_dir: str, table_name: str = USER_TABLE,
                       families=DECLARED_FAMILIES, splits=SPLIT_POINTS,
                       run: JobRun | None = None) -> DataFrame:
    """Bulk-load one table into key ranges given by split points.

    Cells of undeclared families abort the load with an error naming them.
    Files are partitioned by ``region`` and sorted by key within each.
    """
    rows = cellstore(spark, tables_dir).where(F.col("table_name") == table_name)
    run = run or JobRun(spark, "presplit_bulk_load")
    if not run.done("table"):
        write_presplit(rows, run.new_attempt("table"), families, splits)
    return read_presplit(spark, run.committed("table"), PRESPLIT_SCHEMA).select("region", *CELL_COLUMNS)


def presplit_row_lookup(spark: SparkSession, tables_dir: str, key: bytes = LOOKUP_KEY,
                        run: JobRun | None = None) -> DataFrame:
    """Newest cells of one user row, read from the one key range that can hold it."""
    run = run or JobRun(spark, "presplit_row_lookup")
    presplit_bulk_load(spark, tables_dir, run=run)
    found = lookup_presplit(spark, run.committed("table"), SPLIT_POINTS, key, PRESPLIT_SCHEMA)
    region = F.lit(region_number(key, SPLIT_POINTS)).alias("region")
    return C.newest_cells(found.select(*CELL_COLUMNS)).select(region, *CELL_COLUMNS)


def _all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = cellstore(spark, tables_dir).select("table_name", "row_key")
    crawl = C.rows_as_key_bytes(webtable(spark, tables_dir), "webtable")
    return store.unionByName(crawl)


def table_row_counts(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Rows (not cells) of every table; counts are stored as ``info:number`` cells."""
    run = run or JobRun(spark, "table_row_counts")
    counts = run.stage("counts", lambda: C.count_rows(_all_tables(spark, tables_dir)))
    run.stage("count_cells", lambda: counts.select(
        F.col("table_name").cast("binary").alias("row_key"),
        F.lit("info").alias("family"),
        F.lit("number").alias("qualifier"),
        F.col("n_rows").cast("string").cast("binary").alias("value"),
    ))
    return counts.select("table_name", F.col("n_rows").cast("bigint").alias("n_rows"))


def approx_table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per table estimated from fixed-size sketches."""
    return C.approx_count_rows(_all_tables(spark, tables_dir))


def approx_rows_by_period(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Estimated rows of every table written in any period of months, from stored daily sketches."""
    run = run or JobRun(spark, "approx_rows_by_period")
    crawl = webtable(spark, tables_dir).select(F.lit("webtable").alias("table_name"), F.col("row_key").cast("binary").alias("row_key"), "ts")
    cells = cellstore(spark, tables_dir).select("table_name", "row_key", "ts").unionByName(crawl)
    return C.rows_by_period(run.stage("daily", lambda: C.daily_row_sketches(cells)))


def scan_key_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every call that the mutation batch corrects, the caller's calls of the week up to it."""
    of_calls = F.col("table_name") == CALL_TABLE
    weeks = U.weeks_before(cell_mutations(spark, tables_dir).where(of_calls).select("row_key"))
    return C.scan_ranges(cellstore(spark, tables_dir).where(of_calls).drop("table_name"), weeks)


def decode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per user, decoding text and 4-byte integer cells."""
    return decode_rows(cellstore(spark, tables_dir), USER_TABLE)


def encode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed user rows encoded back into binary cells."""
    return encode_rows(decode_values(spark, tables_dir), USER_TABLE)


def call_usage_by_month(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Calls, missed calls, duration and callees per caller and month; calls with malformed keys are set apart.

    Those calls go to the run's ``malformed`` table.
    """
    run = run or JobRun(spark, "call_usage_by_month")
    log = cellstore(spark, tables_dir).where(F.col("table_name") == CALL_TABLE)
    calls = run.stage("calls", lambda: U.calls(log))
    run.stage("malformed", lambda: calls.where(F.col("caller").isNull()).drop("caller", "month"))
    return U.usage_by_month(calls.where(F.col("caller").isNotNull()))


# Reference SQL (DuckDB) over the stored tables, one statement per job.

_CELL = "table_name, row_key, family, qualifier"
_NEWEST = (f"SELECT {_CELL}, max(ts) AS ts, arg_max(value, ts) AS value "
           f"FROM {{src}} GROUP BY {_CELL}")
_VERSIONS = f"SELECT DISTINCT {_CELL}, ts, value FROM cellstore"
_TOP_VERSIONS = (f"SELECT {_CELL}, ts, value FROM (SELECT *, dense_rank() OVER "
                 f"(PARTITION BY {_CELL} ORDER BY ts DESC) AS r FROM ({{src}})) WHERE r <= {{limit}}")

SCAN_NEWEST_CELLS_SQL = _NEWEST.format(src="cellstore")

GET_ROW_SQL = _NEWEST.format(
    src="(SELECT * FROM cellstore WHERE table_name = 'crm:user' AND row_key = '1000'::BLOB)")

GET_ROWS_BATCH_SQL = _NEWEST.format(
    src="(SELECT * FROM cellstore WHERE (table_name, row_key) IN "
        "(SELECT (table_name, row_key) FROM cell_mutations))")

FILTER_ROWS_BY_KEY_SQL = _NEWEST.format(
    src="(SELECT * FROM cellstore WHERE table_name = 'crm:user' AND row_key > '1000'::BLOB)")

FILTER_BY_FAMILY_SQL = _NEWEST.format(
    src="(SELECT * FROM cellstore WHERE regexp_matches(family, '^info'))")

GET_VERSIONS_SQL = _TOP_VERSIONS.format(
    src=f"{_VERSIONS} WHERE (table_name, row_key) IN (SELECT (table_name, row_key) FROM cell_mutations)",
    limit=3)

SCAN_CELL_VERSIONS_SQL = _TOP_VERSIONS.format(src=_VERSIONS, limit=3)

RETAIN_VERSIONS_SQL = (
    f"SELECT {_CELL}, ts, value FROM (SELECT *, dense_rank() OVER (PARTITION BY {_CELL} "
    f"ORDER BY ts DESC) AS r FROM ({_VERSIONS})) "
    "WHERE r <= CASE WHEN family = 'hist' THEN 5 ELSE 1 END"
)

_PUTS = f"SELECT DISTINCT {_CELL}, ts, value FROM cell_mutations WHERE op = 'put'"

PUT_CELLS_UPSERT_SQL = f"""
SELECT {_CELL}, ts, first(value ORDER BY src DESC, value DESC NULLS LAST) AS value FROM (
  SELECT {_CELL}, ts, value, 0 AS src FROM cellstore
  UNION ALL SELECT {_CELL}, ts, value, 1 AS src FROM ({_PUTS}))
GROUP BY {_CELL}, ts"""

DELETE_ROWS_SQL = f"""
SELECT DISTINCT {_CELL}, ts, value FROM cellstore
WHERE (table_name, row_key) NOT IN
  (SELECT (table_name, row_key) FROM cell_mutations WHERE op = 'delete')"""

APPLY_MUTATION_BATCH_SQL = f"""
WITH muts AS (SELECT DISTINCT * FROM cell_mutations),
last_delete AS (
  SELECT table_name, row_key, max(mutation_id) AS del_id FROM muts WHERE op = 'delete'
  GROUP BY table_name, row_key),
survivors AS (
  SELECT {_CELL}, ts, value, -1 AS mut_at FROM cellstore c
  WHERE NOT EXISTS (SELECT 1 FROM last_delete d
                    WHERE d.table_name = c.table_name AND d.row_key = c.row_key)
  UNION ALL
  SELECT m.table_name, m.row_key, m.family, m.qualifier, m.ts, m.value, m.mutation_id AS mut_at
  FROM muts m LEFT JOIN last_delete d ON d.table_name = m.table_name AND d.row_key = m.row_key
  WHERE m.op = 'put' AND (d.del_id IS NULL OR m.mutation_id > d.del_id))
SELECT {_CELL}, ts, first(value ORDER BY mut_at DESC) AS value FROM survivors GROUP BY {_CELL}, ts"""

TAG_ROWS_SQL = f"""
SELECT {_CELL}, ts, arg_max(value, src) AS value FROM (
  SELECT DISTINCT {_CELL}, ts, value, 0 AS src FROM cellstore WHERE table_name = 'crm:user'
  UNION ALL
  SELECT DISTINCT table_name, row_key, 't', 'tag', 1790812800000, 'p'::BLOB, 1
  FROM cellstore WHERE table_name = 'crm:user')
GROUP BY {_CELL}, ts"""

PRESPLIT_ROW_LOOKUP_SQL = f"""
SELECT 1::INTEGER AS region, {_CELL}, max(ts) AS ts, arg_max(value, ts) AS value
FROM cellstore WHERE table_name = 'crm:user' AND row_key = '1000'::BLOB GROUP BY {_CELL}"""

PRESPLIT_BULK_LOAD_SQL = f"""
SELECT ((row_key >= '1000'::BLOB)::INT + (row_key >= '2000'::BLOB)::INT
        + (row_key >= '3000'::BLOB)::INT)::INTEGER AS region, {_CELL}, ts, value
FROM (SELECT DISTINCT {_CELL}, ts, value FROM cellstore WHERE table_name = 'crm:user')"""

TABLE_ROW_COUNTS_SQL = """
SELECT table_name, count(DISTINCT row_key)::BIGINT AS n_rows FROM cellstore GROUP BY table_name
UNION ALL SELECT 'webtable', count(DISTINCT row_key)::BIGINT FROM webtable HAVING count(*) > 0"""

_USER_PIVOT = f"""
WITH newest AS ({_NEWEST.format(src="(SELECT * FROM cellstore WHERE table_name = 'crm:user')")}),
raw AS (
  SELECT row_key,
    max(value) FILTER (WHERE family = 'info' AND qualifier = 'name') AS name,
    max(value) FILTER (WHERE family = 'info' AND qualifier = 'city') AS city,
    max(value) FILTER (WHERE family = 'info' AND qualifier = 'email') AS email,
    max(value) FILTER (WHERE family = 'stat' AND qualifier = 'age') AS age,
    max(value) FILTER (WHERE family = 'stat' AND qualifier = 'income') AS income
  FROM newest GROUP BY row_key),
users AS (
  SELECT row_key, {_utf8('name')} AS name, {_utf8('city')} AS city, {_utf8('email')} AS email,
         {_i32('age')} AS age, {_i32('income')} AS income FROM raw)"""

DECODE_VALUES_SQL = _USER_PIVOT + " SELECT * FROM users"

ENCODE_VALUES_SQL = _USER_PIVOT + """
SELECT 'crm:user' AS table_name, row_key, family, qualifier, value FROM (
  SELECT row_key, 'info' AS family, 'name' AS qualifier, encode(name) AS value FROM users
  UNION ALL SELECT row_key, 'info', 'city', encode(city) FROM users
  UNION ALL SELECT row_key, 'info', 'email', encode(email) FROM users
  UNION ALL SELECT row_key, 'stat', 'age', """ + _i32b("age") + """ FROM users
  UNION ALL SELECT row_key, 'stat', 'income', """ + _i32b("income") + """ FROM users)
WHERE value IS NOT NULL"""

CALL_USAGE_BY_MONTH_SQL = f"""
WITH newest AS ({_NEWEST.format(src="(SELECT * FROM cellstore WHERE table_name = 'telecom:calllog')")}),
calls AS (
  SELECT try(decode(row_key)) AS key,
    max(value) FILTER (WHERE family = 'f' AND qualifier = 'kind') AS kind,
    max(value) FILTER (WHERE family = 'f' AND qualifier = 'duration') AS duration,
    max(value) FILTER (WHERE family = 'f' AND qualifier = 'callee') AS callee
  FROM newest GROUP BY row_key),
timed AS (
  SELECT regexp_extract(key, '(?s)^(.+)_([0-9]{{19}})_[0-9]+$', 1) AS caller,
         9223372036854775807::HUGEINT - regexp_extract(key, '(?s)^(.+)_([0-9]{{19}})_[0-9]+$', 2)::HUGEINT AS ms,
         kind, callee, {_i32('duration')} AS seconds
  FROM calls WHERE regexp_full_match(key, '(?s)(.+)_([0-9]{{19}})_[0-9]+'))
SELECT caller, date_trunc('month', make_timestamp((ms * 1000)::BIGINT))::DATE AS month, count(*) AS n_calls,
       count(*) FILTER (WHERE kind = 'missed'::BLOB) AS n_missed,
       coalesce(sum(seconds), 0)::BIGINT AS total_duration, count(DISTINCT callee) AS n_callees
FROM timed WHERE ms BETWEEN 0 AND 253402300799999 GROUP BY ALL"""

SCAN_KEY_RANGES_SQL = f"""
WITH named AS (
  SELECT DISTINCT try(decode(row_key)) AS key FROM cell_mutations WHERE table_name = 'telecom:calllog'),
parts AS (
  SELECT regexp_extract(key, '(?s)^(.+)_([0-9]{{19}})_[0-9]+$', 1) AS caller,
         regexp_extract(key, '(?s)^(.+)_([0-9]{{19}})_[0-9]+$', 2)::HUGEINT AS r
  FROM named WHERE regexp_full_match(key, '(?s)(.+)_([0-9]{{19}})_[0-9]+')),
ranges AS (
  SELECT DISTINCT encode(caller || '_' || lpad(r::VARCHAR, 19, '0')) AS start_key,
         encode(caller || '_' || lpad((r + 604800000)::VARCHAR, 19, '0')) AS stop_key
  FROM parts WHERE 9223372036854775807::HUGEINT - r BETWEEN 0 AND 253402300799999),
newest AS ({_NEWEST.format(src="(SELECT * FROM cellstore WHERE table_name = 'telecom:calllog')")})
SELECT start_key, stop_key, row_key, family, qualifier, ts, value
FROM ranges JOIN newest ON row_key >= start_key AND row_key < stop_key"""

# The exact numbers that approx_rows_by_period estimates.
ROWS_BY_PERIOD_SQL = """
WITH cells AS (
  SELECT table_name, row_key, ts FROM cellstore
  UNION ALL SELECT 'webtable', encode(row_key), ts FROM webtable),
written AS (
  SELECT DISTINCT table_name, row_key, date_trunc('month', make_timestamp(ts * 1000))::DATE AS month
  FROM cells WHERE ts BETWEEN 0 AND 253402300799999),
months AS (SELECT DISTINCT table_name, month FROM written)
SELECT a.table_name, a.month AS first_month, b.month AS last_month, count(DISTINCT w.row_key)::DOUBLE AS n_rows
FROM months a JOIN months b ON a.table_name = b.table_name AND a.month <= b.month
JOIN written w ON w.table_name = a.table_name AND w.month BETWEEN a.month AND b.month
GROUP BY ALL"""

MIGRATE_USER_KEYS_SQL = f"""
WITH keyed AS (
  SELECT *, octet_length(row_key) = 4 AND hex(row_key) < '8' AND NOT regexp_full_match(hex(row_key), '(3[0-9])+') AS legacy
  FROM cellstore WHERE table_name = '{USER_TABLE}')
SELECT table_name, CASE WHEN legacy THEN encode({_i32('row_key')}::VARCHAR) ELSE row_key END AS row_key,
       family, qualifier, ts, arg_min(value, legacy::INTEGER) AS value
FROM keyed GROUP BY 1, 2, 3, 4, 5"""
