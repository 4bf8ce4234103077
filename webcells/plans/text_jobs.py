"""Jobs over delimited text tables: the student roster ``t_student(id INT, name STRING)``.

The raw lines live in ``roster_lines`` (file name, line number, text). The
jobs parse them with the warehouse text rules, format typed rows back to
lines, and load the table into cell form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webcells.plans.storage import JobRun
from webcells.sources.delimited import format_lines, parse_lines, write_delimited
from webcells.sources.tables import roster_lines

STUDENT_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])
STUDENT_TABLE = "default:t_student"
LINE_KEYS = ["file_name", "line_no"]


def load_delimited_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``(id, name)`` per raw line, blank and header lines included."""
    return parse_lines(roster_lines(spark, tables_dir), STUDENT_SCHEMA, ",", keep=LINE_KEYS)


def write_delimited_table(spark: SparkSession, tables_dir: str, run: JobRun | None = None) -> DataFrame:
    """Format typed rows back into lines; write accepted lines, quarantine the rest."""
    run = run or JobRun(spark, "write_delimited_table")
    columns = STUDENT_SCHEMA.fieldNames()
    formatted = run.stage(
        "formatted",
        lambda: format_lines(load_delimited_table(spark, tables_dir), columns, ",", keep=[*LINE_KEYS, *columns]),
    )
    # Each output is a stage of its own, so a stop between them leaves neither out.
    run.stage("rejected", lambda: formatted.where("rejected").select(*LINE_KEYS, *columns))
    if not run.done("text"):
        write_delimited(formatted, run.new_attempt("text"))
    return formatted.select(*LINE_KEYS, "line", "rejected")


def rows_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student table as cells keyed by decimal id: one ``info:name`` cell per id.

    Rows with a null id, and null names, give no cell; when several rows give
    the same cell the greatest value in byte order wins.
    """
    rows = load_delimited_table(spark, tables_dir).where(F.col("id").isNotNull() & F.col("name").isNotNull())
    cells = rows.select(
        F.col("id").cast("string").cast("binary").alias("row_key"),
        F.col("name").cast("binary").alias("value"),
    )
    return cells.groupBy("row_key").agg(F.max("value").alias("value")).select(
        F.lit(STUDENT_TABLE).alias("table_name"),
        "row_key",
        F.lit("info").alias("family"),
        F.lit("name").alias("qualifier"),
        F.lit(0).cast("bigint").alias("ts"),
        "value",
    )


# Reference SQL (DuckDB) over the stored tables, one statement per job.

_PARSED = r"""
WITH split AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM roster_lines),
parsed AS (
  SELECT file_name, line_no,
         CASE WHEN f[1] <> '\N' AND regexp_full_match(f[1], '[+-]?[0-9]+')
              THEN TRY_CAST(f[1] AS INTEGER) END AS id,
         CASE WHEN len(f) >= 2 AND f[2] <> '\N' THEN f[2] END AS name
  FROM split)"""

LOAD_DELIMITED_TABLE_SQL = _PARSED + " SELECT file_name, line_no, id, name FROM parsed"

WRITE_DELIMITED_TABLE_SQL = _PARSED + r"""
SELECT file_name, line_no,
       CASE WHEN NOT bad THEN coalesce(id::VARCHAR, '\N') || ',' || coalesce(name, '\N') END AS line,
       bad AS rejected
FROM (SELECT *, coalesce(contains(name, ',') OR contains(name, chr(10)) OR contains(name, chr(13)), false)
              AS bad FROM parsed)"""

ROWS_TO_CELLS_SQL = _PARSED + """
SELECT 'default:t_student' AS table_name, id::VARCHAR::BLOB AS row_key, 'info' AS family,
       'name' AS qualifier, 0::BIGINT AS ts, max(encode(name)) AS value
FROM parsed WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY id"""
