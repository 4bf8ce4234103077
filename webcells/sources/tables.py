"""Readers for the stored tables, each with its declared schema.

Every reader takes the folder that holds the tables and reads
``<folder>/<name>.parquet`` with an explicit schema, so nothing is inferred and
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The crawl: one row per stored cell version, text row keys.
WEBTABLE_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

# Client cell tables, binary row keys, several tables in one store.
CELLSTORE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

# A batch of puts and whole-row deletes against the cell store.
CELL_MUTATIONS_SCHEMA = T.StructType([
    T.StructField("mutation_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

# Put and delete requests on coordination-service node paths.
ZNODE_LOG_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

# Raw lines of delimited text files.
ROSTER_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Keyword searches against the index.
SEARCH_LOG_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("client", T.StringType()),
])

SCHEMAS = {
    "webtable": WEBTABLE_SCHEMA,
    "cellstore": CELLSTORE_SCHEMA,
    "cell_mutations": CELL_MUTATIONS_SCHEMA,
    "znode_log": ZNODE_LOG_SCHEMA,
    "roster_lines": ROSTER_LINES_SCHEMA,
    "search_log": SEARCH_LOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def webtable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "webtable")


def cellstore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cellstore")


def cell_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_mutations")


def znode_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "znode_log")


def roster_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roster_lines")


def search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_log")
