"""Compare a Spark result with rows of reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("webtable", "cellstore", "cell_mutations", "znode_log", "roster_lines", "search_log")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0.0 or math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple(sorted((_norm(k, digits), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, ref_rows, digits: int = 10, show: int = 5) -> str:
    """Empty when equal as multisets; otherwise a short description."""
    a, b = normalize(spark_rows, digits), normalize(ref_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"spark {sum(a.values())} rows, reference {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
