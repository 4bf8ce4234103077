"""Bulk operators on long-form cell tables.

A cell table holds one row per stored cell version:
``[table_name,] row_key, family, qualifier, ts, value``. A *row* is identified
by ``row_key`` (within ``table_name`` when present) and a *cell* by the row plus
``family`` and ``qualifier``. Reads see the newest version of a cell, the one
with the greatest ``ts``; exact repeated rows count once.

Every operator is a DataFrame-to-DataFrame function built from grouping,
windows and joins, so Catalyst pushes key and family predicates into the scan
and partial aggregation absorbs hot rows before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webcells.functions.buckets import shuffle_partitions
from webcells.operators.joins import join_ranges

VERSION_COLUMNS = ["ts", "value"]
DAY_MS = 86_400_000
# First millisecond of the year 10000.
TIME_END_MS = 253_402_300_800_000
# Cells of a large table that one task sorts, about.
CELLS_A_TASK = 250_000


def row_columns(cells: DataFrame) -> list[str]:
    """Columns that identify a row: the table name, if any, and the key."""
    return ["table_name", "row_key"] if "table_name" in cells.columns else ["row_key"]


def cell_columns(cells: DataFrame) -> list[str]:
    """Columns that identify a cell: the row, the family and the qualifier."""
    return row_columns(cells) + ["family", "qualifier"]


def _cell_order(cells: DataFrame) -> list[str]:
    return cell_columns(cells) + VERSION_COLUMNS


def distinct_versions(cells: DataFrame) -> DataFrame:
    """One row per stored version ``(cell, ts)``; the greatest value wins a tie."""
    keys = cell_columns(cells) + ["ts"]
    return cells.groupBy(*keys).agg(F.max("value").alias("value")).select(*_cell_order(cells))


def _dealt(cells: DataFrame, n_cells: int, *keys: str) -> DataFrame:
    """``cells`` dealt out by ``keys``, to more tasks than usual if those would get too many."""
    if n_cells <= CELLS_A_TASK * shuffle_partitions(cells):
        return cells.repartition(*keys)
    return cells.repartition(-(-n_cells // CELLS_A_TASK), *keys)


def dealt_by_row(cells: DataFrame) -> list[DataFrame]:
    """The same cells in one or two parts, dealt out to tasks of bounded size.

    The first part has whole rows, each in one task. Rows with more cells than
    a task should sort make up the second part, which is dealt out by cell.
    Tasks get more in number as a table grows, not larger.
    """
    sizes = cells.groupBy("row_key").agg(F.count("*").alias("n"))
    # At most one row in so many cells is large, so their keys are few.
    large = F.col("n") > CELLS_A_TASK
    total, n_large, keys = sizes.agg(
        F.sum("n"), F.sum(F.when(large, F.col("n"))), F.collect_list(F.when(large, F.col("row_key")))).first()
    if not keys:
        return [_dealt(cells, total or 0, "row_key")]
    is_large = F.coalesce(F.col("row_key").isin(keys), F.lit(False))
    return [_dealt(cells.where(~is_large), total - n_large, "row_key"),
            _dealt(cells.where(is_large), n_large, *cell_columns(cells))]


def from_newest(parts: list[DataFrame], build: Callable[[DataFrame], DataFrame] = lambda newest: newest) -> DataFrame:
    """What ``build`` makes of the newest version of every cell of a table in ``parts`` (:func:`dealt_by_row`).

    ``build`` must treat each row on its own. It sees rows that are already
    together, so grouping by row shuffles nothing again, except for large rows.
    """
    return reduce(DataFrame.unionByName, [build(newest_cells(part)) for part in parts])


def newest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell.

    One aggregation keyed by the cell: partial aggregation keeps a single
    candidate per cell and map task, so wide rows never gather in one task.
    """
    keys = cell_columns(cells)
    newest = F.max(F.struct("ts", "value")).alias("_newest")
    return (
        cells.groupBy(*keys)
        .agg(newest)
        .select(*keys, F.col("_newest.ts").alias("ts"), F.col("_newest.value").alias("value"))
    )


def cell_versions(cells: DataFrame, n: int | Column) -> DataFrame:
    """Up to ``n`` newest distinct versions of every cell.

    ``n`` may be a column expression (a per-family limit, say). Repeated rows
    share a ``dense_rank`` and are removed after the cut, on data that is
    already clustered by cell, so no second shuffle is needed.
    """
    keys = cell_columns(cells)
    limit = n if isinstance(n, Column) else F.lit(int(n))
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    kept = cells.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= limit)
    return (
        kept.groupBy(*keys, "ts")
        .agg(F.max("value").alias("value"))
        .select(*_cell_order(cells))
    )


def get_row(cells: DataFrame, key, table_name: str | None = None) -> DataFrame:
    """Newest cells of one row; an unknown key gives no rows.

    The key predicate is a plain equality, which reaches the Parquet scan.
    """
    cond = F.col("row_key") == F.lit(key)
    if table_name is not None:
        cond = cond & (F.col("table_name") == F.lit(table_name))
    return newest_cells(cells.where(cond))


def get_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Newest cells of every row named in ``keys``, treated as a set.

    A semi join keeps repeated keys from multiplying output, and runs before
    the aggregation. How the sides meet is left to adaptive execution, which
    measures them.
    """
    rows = row_columns(cells)
    wanted = keys.select(*rows).distinct()
    return newest_cells(cells.join(wanted, rows, "left_semi"))


def scan_ranges(cells: DataFrame, ranges: DataFrame) -> DataFrame:
    """Newest cells of all rows in each key range: ``start_key``, ``stop_key`` and the cell.

    A range holds the rows with start_key <= row_key < stop_key. Rows in
    several ranges appear in each. Equal ranges count once. Versions are
    compared before the join, so what lies in many ranges is not shuffled
    for each.
    """
    bounds = ["start_key", "stop_key"]
    return join_ranges(newest_cells(cells), ranges.select(*bounds).distinct(), F.col("row_key"))


def daily_row_sketches(cells: DataFrame, lg_k: int = 16) -> DataFrame:
    """One mergeable sketch of the row keys written on each day: ``table_name, day, rows``.

    A sketch has a fixed size of at most 2 ** ``lg_k`` / 2 bytes; its standard
    error is 0.4 % at 16. Cells with a time outside the years 1970 to 9999 are
    left out.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / DAY_MS).cast("int"))
    return (cells.where(F.col("ts").between(0, TIME_END_MS - 1)).groupBy("table_name", day.alias("day"))
            .agg(F.hll_sketch_agg("row_key", lg_k).alias("rows")))


def rows_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct rows written from any month to any later one, from daily sketches alone.

    There are as many rows as pairs of months with cells: ``table_name,
    first_month, last_month, n_rows_estimate``.
    """
    months = (sketches.groupBy("table_name", F.trunc("day", "month").alias("month"))
              .agg(F.hll_union_agg("rows").alias("rows")))
    ends = months.select("table_name", F.col("month").alias("first_month")).join(
        months.select("table_name", F.col("month").alias("last_month")), "table_name").where("first_month <= last_month")
    return (ends.join(months, "table_name").where("month BETWEEN first_month AND last_month")
            .groupBy("table_name", "first_month", "last_month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("rows")).cast("double").alias("n_rows_estimate")))


def cell_filter(columns: Iterable[tuple[str, str]] = (), families: Iterable[str] = ()) -> Column:
    """Predicate that keeps named ``(family, qualifier)`` columns and whole families."""
    cond = F.lit(False)
    fams = list(families)
    if fams:
        cond = cond | F.col("family").isin(fams)
    for family, qualifier in columns:
        cond = cond | ((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return cond


def select_columns(
    cells: DataFrame, columns: Iterable[tuple[str, str]] = (), families: Iterable[str] = ()
) -> DataFrame:
    """Keep named columns and whole families, newest version of each cell."""
    return newest_cells(cells.where(cell_filter(columns, families)))


_COMPARATORS = {
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}


def filter_rows_by_value(
    cells: DataFrame,
    family: str,
    qualifier: str,
    op: str,
    value,
    drop_missing: bool = True,
) -> DataFrame:
    """Keep whole rows whose newest value of one column compares true.

    Only the newest version of the tested column counts. Rows without the
    column are dropped, or kept when ``drop_missing`` is false. The result
    holds the newest version of every cell of the passing rows.
    """
    newest = newest_cells(cells)
    rows = row_columns(cells)
    tested = newest.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    passes = _COMPARATORS[op](F.col("value"), F.lit(value))
    if drop_missing:
        return newest.join(tested.where(passes).select(*rows), rows, "left_semi")
    failing = tested.where(~passes | F.col("value").isNull()).select(*rows)
    return newest.join(failing, rows, "left_anti")


def filter_rows_by_key(
    cells: DataFrame, op: str, key, table_name: str | None = None
) -> DataFrame:
    """Keep rows whose key compares true against ``key``, newest cells.

    Binary and string keys compare as unsigned bytes, a proper prefix being
    smaller. The predicate is pushed to the scan, where Parquet statistics
    skip row groups outside the range.
    """
    cond = _COMPARATORS[op](F.col("row_key"), F.lit(key))
    if table_name is not None:
        cond = cond & (F.col("table_name") == F.lit(table_name))
    return newest_cells(cells.where(cond))


def filter_by_family(cells: DataFrame, pattern: str) -> DataFrame:
    """Keep cells whose family name matches a Java regular expression."""
    return newest_cells(cells.where(F.col("family").rlike(pattern)))


def put_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert cell versions.

    The result holds every distinct stored version plus every put. A put at
    the coordinates of a stored version replaces its value; among puts that
    share coordinates the greatest value wins. One aggregation keyed by
    ``(cell, ts)`` does the merge, so reapplying the same puts changes nothing.
    """
    order = _cell_order(cells)
    stored = cells.select(*order).withColumn("_src", F.lit(0))
    added = puts.select(*order).withColumn("_src", F.lit(1))
    keys = cell_columns(cells) + ["ts"]
    merged = stored.unionByName(added).groupBy(*keys).agg(
        F.max(F.struct("_src", "value")).alias("_w")
    )
    return merged.select(*keys, F.col("_w.value").alias("value")).select(*order)


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove whole rows, all families and versions; unknown keys are ignored."""
    rows = row_columns(cells)
    doomed = keys.select(*rows).distinct()
    return distinct_versions(cells.join(doomed, rows, "left_anti"))


def apply_mutations(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Apply puts and whole-row deletes in ascending ``mutation_id``.

    Sequential semantics in closed form: a row's stored versions survive only
    if the batch never deletes the row; a put survives unless a later delete
    names its row; among survivors at the same coordinates the latest
    mutation wins, and any put beats the stored version.
    """
    rows = row_columns(cells)
    order = _cell_order(cells)
    muts = mutations.dropDuplicates(["mutation_id"])
    last_delete = (
        muts.where(F.col("op") == "delete")
        .groupBy(*rows)
        .agg(F.max("mutation_id").alias("_deleted_at"))
    )
    stored = (
        cells.join(last_delete.select(*rows), rows, "left_anti")
        .select(*order)
        .withColumn("_at", F.lit(-1).cast("bigint"))
    )
    puts = (
        muts.where(F.col("op") == "put")
        .join(last_delete, rows, "left")
        .where(F.col("_deleted_at").isNull() | (F.col("mutation_id") > F.col("_deleted_at")))
        .select(*order, F.col("mutation_id").alias("_at"))
    )
    keys = cell_columns(cells) + ["ts"]
    merged = stored.unionByName(puts).groupBy(*keys).agg(
        F.max(F.struct("_at", "value")).alias("_w")
    )
    return merged.select(*keys, F.col("_w.value").alias("value")).select(*order)


def tag_rows(
    cells: DataFrame, family: str, qualifier: str, value, ts: int
) -> DataFrame:
    """Add one constant cell to every row, replacing a version at the same ``ts``."""
    rows = row_columns(cells)
    tags = cells.select(*rows).distinct().select(
        *rows,
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.lit(ts).cast("bigint").alias("ts"),
        F.lit(value).alias("value"),
    )
    return put_cells(cells, tags)


def family_limit(limits: Mapping[str, int], default: int = 1) -> Column:
    """Per-family version limit as a column expression."""
    expr = None
    for family, limit in limits.items():
        expr = (F.when(F.col("family") == family, F.lit(int(limit))) if expr is None
                else expr.when(F.col("family") == family, F.lit(int(limit))))
    return F.lit(int(default)) if expr is None else expr.otherwise(F.lit(int(default)))


def retain_versions(cells: DataFrame, limits: Mapping[str, int], default: int = 1) -> DataFrame:
    """Keep each cell's newest L versions, L being its family's limit."""
    return cell_versions(cells, family_limit(limits, default))


def region_of(key: Column, splits: Sequence) -> Column:
    """Key range index: the number of split points less than or equal to ``key``."""
    region = F.lit(0)
    for split in splits:
        region = region + F.when(key >= F.lit(split), 1).otherwise(0)
    return region.cast("int")


def undeclared_families(cells: DataFrame, families: Sequence[str]) -> list[str]:
    """Names of all families outside the declared set, for an error message."""
    found = (
        cells.where(~F.col("family").isin(list(families)))
        .select("family").distinct().orderBy("family").collect()
    )
    return [r.family for r in found]


def presplit_layout(cells: DataFrame, splits: Sequence) -> DataFrame:
    """Distinct cell versions with their key-range ``region``, range-partitioned by key.

    Range partitioning on ``(region, row_key)`` keeps each output file to one
    contiguous key range, and the sort within partitions makes files sorted by
    key, so readers can skip by Parquet min/max statistics.
    """
    versions = distinct_versions(cells)
    with_region = versions.select(region_of(F.col("row_key"), splits).alias("region"), *versions.columns)
    return with_region.repartitionByRange("region", "row_key").sortWithinPartitions(
        "region", *cell_columns(cells), "ts"
    )


def count_rows(tables: DataFrame) -> DataFrame:
    """Rows, not cells, per ``table_name``; an empty table gives no output row."""
    return (
        tables.select("table_name", "row_key").distinct()
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))
    )


def approx_count_rows(tables: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated rows per ``table_name`` from a fixed-size HyperLogLog++ sketch.

    Each task keeps one sketch per table and only sketches are shuffled, so a
    hot table costs no more than a small one. ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return tables.groupBy("table_name").agg(
        F.approx_count_distinct("row_key", rsd).cast("double").alias("n_rows_estimate")
    )


def rows_as_key_bytes(df: DataFrame, table_name: str) -> DataFrame:
    """Name a keyed table for :func:`count_rows`: ``table_name`` plus binary ``row_key``."""
    return df.select(F.lit(table_name).alias("table_name"), F.col("row_key").cast("binary").alias("row_key"))


def cells_to_rows(cells: DataFrame, columns: Mapping[str, tuple[str, str]] = {},
                  families: Mapping[str, str] = {}) -> DataFrame:
    """One wide row per row key from the newest cells.

    ``columns`` maps an output column to a ``(family, qualifier)`` cell, read
    as raw bytes (null when missing); ``families`` maps an output column to a
    family gathered as a ``qualifier -> value`` map (null when the row has
    none). Scalar columns are partial aggregates; each map is built only for
    the families asked for.
    """
    newest = newest_cells(cells)
    rows = row_columns(cells)
    scalars = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(name)
        for name, (fam, qual) in columns.items()
    ]
    maps = [
        F.map_from_entries(F.collect_list(
            F.when(F.col("family") == fam, F.struct("qualifier", "value")))).alias(name)
        for name, fam in families.items()
    ]
    out = newest.groupBy(*rows).agg(*(scalars + maps or [F.count(F.lit(1)).alias("_cells")]))
    for name in families:
        out = out.withColumn(name, F.when(F.size(name) > 0, F.col(name)))
    return out.drop("_cells") if not (scalars or maps) else out


def _entry_cell(family: str):
    def cell(entry: Column) -> Column:
        return F.struct(F.lit(family).alias("family"), entry["key"].alias("qualifier"),
                        entry["value"].cast("binary").alias("value"))
    return cell


def rows_to_cells(df: DataFrame, key: str, columns: Mapping[str, tuple[str, str]] = {},
                  families: Mapping[str, str] = {}, ts: int | Column = 0,
                  table_name: str | None = None) -> DataFrame:
    """Flatten wide rows into cells; a null value gives no cell.

    ``columns`` maps a scalar column to its ``(family, qualifier)`` cell and
    ``families`` maps a map column to the family whose qualifiers are its
    keys. Values are cast to binary; text becomes UTF-8 bytes.
    """
    parts = []
    for name, (fam, qual) in columns.items():
        parts.append(F.array(F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                                      F.col(name).cast("binary").alias("value"))))
    for name, fam in families.items():
        entries = F.map_entries(F.coalesce(F.col(name), F.create_map().cast(df.schema[name].dataType)))
        parts.append(F.transform(entries, _entry_cell(fam)))
    stamp = ts if isinstance(ts, Column) else F.lit(ts)
    cells = (
        df.select(F.col(key).alias("row_key"), F.explode(F.concat(*parts)).alias("c"))
        .where(F.col("c.value").isNotNull())
        .select("row_key", F.col("c.family").alias("family"), F.col("c.qualifier").alias("qualifier"),
                stamp.cast("bigint").alias("ts"), F.col("c.value").alias("value"))
    )
    if table_name is not None:
        cells = cells.select(F.lit(table_name).alias("table_name"), "*")
    return cells


def sliced_row_sizes(cells: DataFrame) -> DataFrame:
    """``row_key, n_cells, slice``: distinct cell versions of each row, in slices that follow each other in key order."""
    versions = cells.select("row_key", "family", "qualifier", "ts").distinct()
    sizes = versions.groupBy("row_key").agg(F.count("*").alias("n_cells"))
    return sizes.repartitionByRange(shuffle_partitions(cells), "row_key").withColumn("slice", F.spark_partition_id())


def even_key_ranges(sizes: DataFrame, n: int) -> DataFrame:
    """At most ``n`` key ranges with about equally many cells: ``region, start_key, end_key, n_rows, n_cells``.

    ``sizes`` is a stored result of :func:`sliced_row_sizes`. A row belongs to
    the range that its first cell falls in when all cells are counted in key
    order, so a range exceeds its share by less than its last row. The count
    runs within each slice and goes on from the total of the slices before.
    """
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sizes.groupBy("slice").agg(F.sum("n_cells").alias("cells")).select(
        "slice", F.coalesce(F.sum("cells").over(earlier), F.lit(0)).alias("before"),
        F.sum("cells").over(Window.partitionBy()).alias("total"))
    above = Window.partitionBy("slice").orderBy("row_key").rowsBetween(Window.unboundedPreceding, -1)
    counted = sizes.withColumn("above", F.coalesce(F.sum("n_cells").over(above), F.lit(0))).join(slices, "slice")
    ranges = counted.groupBy(F.expr(f"(before + above) * {int(n)} div total").alias("part")).agg(
        F.min("row_key").alias("first_key"), F.count("*").alias("n_rows"), F.sum("n_cells").alias("n_cells"))
    order = Window.orderBy("part")
    region = F.row_number().over(order) - 1
    return ranges.select(
        region.cast("int").alias("region"), F.when(region == 0, "").otherwise(F.col("first_key")).alias("start_key"),
        F.lead("first_key").over(order).alias("end_key"), "n_rows", "n_cells")
