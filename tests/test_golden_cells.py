"""Small cell tables with known results: keys, filters, versions, upserts and deletes."""

import struct

import pytest
from pyspark.sql import functions as F

from webcells.functions import codec
from webcells.functions.keys import url_row_key
from webcells.operators import cells as C
from webcells.sources.tables import CELLSTORE_SCHEMA, CELL_MUTATIONS_SCHEMA

# Every cell below is made up for the test.
T = "t:plants"


def _cells(spark, rows):
    return spark.createDataFrame([(T, *r) for r in rows], CELLSTORE_SCHEMA)


def _keys(df):
    return sorted({bytes(r.row_key) for r in df.select("row_key").collect()})


def test_binary_and_text_keys_are_different_rows(spark):
    cells = _cells(spark, [(b"\x00\x00\x03\xe8", "info", "name", 1, b"int"), (b"1000", "info", "name", 1, b"txt")])
    keys = spark.createDataFrame([(T, b"1000")], "table_name string, row_key binary")
    got = C.get_rows(cells, keys).collect()
    assert [bytes(r.value) for r in got] == [b"txt"]
    assert len(C.newest_cells(cells).collect()) == 2


def test_regions_from_split_points(spark):
    cells = _cells(spark, [(k.encode(), "info", "name", 1, b"v") for k in ["100", "1000", "1100", "2000", "99"]])
    out = cells.select(C.region_of(F.col("row_key"), [b"1000", b"2000", b"3000"]).alias("r"), "row_key")
    assert {bytes(r.row_key).decode(): r.r for r in out.collect()} == {
        "100": 0, "1000": 1, "1100": 1, "2000": 2, "99": 3}


def test_puts_then_deletes(spark):
    empty = _cells(spark, [])
    puts = _cells(spark, [(b"moss", "leaf", "shade", 1, b"green"), (b"moss", "root", "depth", 1, b"2"),
                          (b"fern", "root", "depth", 1, b"17")])
    stored = C.put_cells(empty, puts)
    assert stored.count() == 3 and len(_keys(stored)) == 2
    deletes = spark.createDataFrame([(T, b"moss"), (T, b"reed")], "table_name string, row_key binary")
    left = C.delete_rows(stored, deletes)
    assert _keys(left) == [b"fern"]
    assert C.delete_rows(left, deletes).count() == left.count()
    counts = C.count_rows(left).collect()
    assert [(r.table_name, r.n_rows) for r in counts] == [(T, 1)]


def test_empty_table_gives_no_count_row(spark):
    assert C.count_rows(_cells(spark, [])).count() == 0


def test_filter_uses_only_newest_value(spark):
    cells = _cells(spark, [(b"r", "f", "st", 1, struct.pack(">i", 2)), (b"r", "f", "st", 2, struct.pack(">i", 1))])
    assert C.filter_rows_by_value(cells, "f", "st", "=", struct.pack(">i", 2)).count() == 0


def test_key_filter_compares_bytes(spark):
    cells = _cells(spark, [(k.encode(), "info", "n", 1, b"v") for k in ["100", "1000", "1100", "99"]]
                   + [(b"\x00\x00\x04\x00", "info", "n", 1, b"v")])
    assert _keys(C.filter_rows_by_key(cells, ">", b"1000")) == [b"1100", b"99"]


def test_retain_then_read_versions(spark):
    cells = _cells(spark, [(b"r", "hist", "x", ts, f"v{ts}".encode()) for ts in range(1, 8)]
                   + [(b"r", "hist", "x", 7, b"v7")])
    kept = C.retain_versions(cells, {"hist": 5})
    assert sorted(r.ts for r in kept.collect()) == [3, 4, 5, 6, 7]
    assert sorted(r.ts for r in C.cell_versions(kept, 3).collect()) == [5, 6, 7]
    assert C.retain_versions(kept, {"hist": 5}).count() == 5


def test_apply_mutations_in_order(spark):
    cells = _cells(spark, [(b"a", "info", "x", 1, b"old"), (b"b", "info", "x", 1, b"keep")])
    muts = spark.createDataFrame([
        (1, "put", T, b"a", "info", "x", 5, b"early"),
        (2, "delete", T, b"a", None, None, 9, None),
        (3, "put", T, b"a", "info", "x", 2, b"late-old-ts"),
        (4, "put", T, b"b", "info", "x", 1, b"replaced"),
        (5, "put", T, b"b", "info", "x", 1, b"again"),
        (5, "put", T, b"b", "info", "x", 1, b"again"),
        (6, "delete", T, b"zzz", None, None, 9, None),
        (7, "put", T, b"c", "info", None, 1, b"no qualifier"),
    ], CELL_MUTATIONS_SCHEMA)
    out = {(bytes(r.row_key), r.ts): bytes(r.value) for r in C.apply_mutations(cells, muts).collect()}
    assert out == {(b"a", 2): b"late-old-ts", (b"b", 1): b"again", (b"c", 1): b"no qualifier"}
    again = C.apply_mutations(C.apply_mutations(cells, muts), muts)
    assert {(bytes(r.row_key), r.ts): bytes(r.value) for r in again.collect()} == out


def test_puts_with_null_parts_are_kept(spark):
    puts = _cells(spark, [(b"a", None, "x", 1, b"1"), (b"a", "info", None, 1, b"2"), (b"a", "info", "x", 1, None)])
    assert C.put_cells(_cells(spark, [(b"a", "info", "x", 1, b"old")]), puts).count() == 3


def test_put_upsert_is_idempotent(spark):
    cells = _cells(spark, [(b"a", "info", "x", 1, b"old"), (b"a", "info", "x", 0, b"older")])
    puts = _cells(spark, [(b"a", "info", "x", 1, b"b-new"), (b"a", "info", "x", 1, b"a-new"),
                          (b"a", "info", "y", 3, b"")])
    once = C.put_cells(cells, puts)
    got = {(r.qualifier, r.ts): bytes(r.value) for r in once.collect()}
    assert got == {("x", 1): b"b-new", ("x", 0): b"older", ("y", 3): b""}
    assert sorted(map(tuple, C.put_cells(once, puts).collect())) == sorted(map(tuple, once.collect()))


def test_tag_rows_adds_one_cell_per_row(spark):
    cells = _cells(spark, [(b"a", "info", "x", 1, b"v"), (b"a", "info", "y", 1, b"v"), (b"b", "info", "x", 1, b"v")])
    tagged = C.tag_rows(cells, "t", "tag", b"p", 99)
    assert tagged.where("family = 't'").count() == 2 and tagged.count() == 5


def test_codecs(spark):
    df = spark.createDataFrame(
        [(b"\x00\x00\x00\x02", b"\x40\x11\x99\x99\x99\x99\x99\x9a"), (b"\xff\xff\xff\xfe", b"12"), (b"12", None)],
        "i binary, d binary")
    out = df.select(codec.int32_from_bytes("i").alias("i"), codec.double_from_bytes("d").alias("d")).collect()
    assert [(r.i, r.d) for r in out] == [(2, 4.4), (-2, None), (None, None)]
    back = spark.createDataFrame([(2,), (-2,), (2147483647,)], "i int").select(
        codec.int32_to_bytes("i").alias("b"), codec.double_to_bytes(F.lit(4.4)).alias("d")).collect()
    assert [bytes(r.b) for r in back] == [b"\x00\x00\x00\x02", b"\xff\xff\xff\xfe", b"\x7f\xff\xff\xff"]
    assert bytes(back[0].d) == b"\x40\x11\x99\x99\x99\x99\x99\x9a"


def test_float_bits(spark):
    values = [0.5, -2.25, 1e-40, 3.4028234663852886e38, float("inf")]
    df = spark.createDataFrame([(struct.pack(">f", v),) for v in values], "b binary")
    got = [r.f for r in df.select(codec.float32_from_bytes("b").alias("f")).collect()]
    assert got == [struct.unpack(">f", struct.pack(">f", v))[0] for v in values]


def test_utf8_repair_and_java_trim(spark):
    # Deliberately broken UTF-8, made up for the test.
    df = spark.createDataFrame([(b"ok \xc3\xa9",), (b"bad\xe9\xff",)], "b binary")
    got = [r.s for r in df.select(codec.utf8_text("b").alias("s")).collect()]
    assert got == ["ok é", "bad��"]
    t = spark.createDataFrame([("\t a \n",)], "s string").select(codec.java_trim("s").alias("s")).first().s
    assert t == "a"
    # Only characters up to U+0020 at the very ends go, also next to a line separator.
    kept = spark.createDataFrame([("a \u2028",)], "s string").select(codec.java_trim("s").alias("s")).first().s
    assert kept == "a \u2028"


@pytest.mark.parametrize("url,key", [
    ("http://bbs.example.com/read/1.html?p=2#top", "com.example.bbs:http/read/1.html?p=2#top"),
    ("https://bbs.a.example/x?y", "example.a.bbs:https/x?y"),
    ("https://Bbs.A.Example/", "Example.A.Bbs:https/"),
    ("https://no-slash.example", None),
    ("not a url", None),
    ("https://a.example/x\n", "example.a:https/x\n"),
    ("https://a.example/x\ny", "example.a:https/x\ny"),
])
def test_url_row_key(spark, url, key):
    got = spark.createDataFrame([(url,)], "u string").select(url_row_key(F.col("u")).alias("k")).first().k
    assert got == key


def test_cells_to_rows_and_back(spark):
    cells = _cells(spark, [(b"r1", "info", "name", 1, b"ann"), (b"r1", "info", "name", 2, b"anne"),
                           (b"r1", "il", "http://x/", 1, b"hi"), (b"r2", "info", "age", 1, b"\x00\x00\x00\x07")])
    rows = C.cells_to_rows(cells, {"name": ("info", "name"), "age": ("info", "age")}, {"links": "il"})
    got = {bytes(r.row_key): (r.name and bytes(r.name), r.age and bytes(r.age), r.links and
                              {k: bytes(v) for k, v in r.links.items()}) for r in rows.collect()}
    assert got == {b"r1": (b"anne", None, {"http://x/": b"hi"}), b"r2": (None, b"\x00\x00\x00\x07", None)}
    back = C.rows_to_cells(rows, "row_key", {"name": ("info", "name"), "age": ("info", "age")},
                           {"links": "il"}, ts=2, table_name=T)
    expected = C.newest_cells(cells).withColumn("ts", F.lit(2).cast("bigint"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.select(*back.columns).collect()))


def test_presplit_write_lookup_and_rejection(spark):
    import tempfile

    from webcells.sources.presplit import UndeclaredFamilyError, lookup_presplit, write_presplit

    splits = [b"1000", b"2000", b"3000"]
    cells = _cells(spark, [(k.encode(), "info", "name", 1, k.encode()) for k in ["100", "1000", "1100", "2000", "99"]])
    path = tempfile.mkdtemp(prefix="webcells-presplit-") + "/t"
    write_presplit(cells, path, ["info"], splits)
    hit = lookup_presplit(spark, path, splits, b"1100")
    assert [bytes(r.value) for r in hit.collect()] == [b"1100"]
    assert "PartitionFilters: [isnotnull(region" in hit._jdf.queryExecution().executedPlan().toString()
    many = _cells(spark, [(b"7", f"odd{i:03}", "x", 1, b"") for i in range(130)])
    with pytest.raises(UndeclaredFamilyError, match="odd000.*odd129"):
        write_presplit(many, path + "3", ["info"], splits)
    with pytest.raises(UndeclaredFamilyError, match="secret"):
        write_presplit(cells.union(_cells(spark, [(b"7", "secret", "x", 1, b"")])), path + "2", ["info"], splits)


def test_value_filter_can_keep_rows_without_the_column(spark):
    two, one = struct.pack(">i", 2), struct.pack(">i", 1)
    cells = _cells(spark, [(b"pass", "f", "st", 1, two), (b"fail", "f", "st", 1, one),
                           (b"none", "p", "t", 1, b"title")])
    kept = _keys(C.filter_rows_by_value(cells, "f", "st", "=", two, drop_missing=False))
    assert kept == [b"none", b"pass"]
    assert _keys(C.filter_rows_by_value(cells, "f", "st", "!=", two)) == [b"fail"]


def test_unknown_key_gives_no_rows(spark):
    cells = _cells(spark, [(b"a", "info", "x", 1, b"v")])
    assert C.get_row(cells, b"zzz", T).count() == 0
    assert C.get_row(cells, b"a", "other:table").count() == 0


def test_family_regex_and_column_selection(spark):
    cells = _cells(spark, [(b"a", "info", "x", 1, b"1"), (b"a", "info1", "y", 1, b"2"),
                           (b"a", "Info", "z", 1, b"3"), (b"a", "xinfo", "w", 1, b"4"),
                           (b"a", "f", "bas", 1, b"5"), (b"a", "f", "other", 1, b"6")])
    assert sorted(r.family for r in C.filter_by_family(cells, "^info").collect()) == ["info", "info1"]
    picked = C.select_columns(cells, [("f", "bas")], ["info"]).collect()
    assert sorted((r.family, r.qualifier) for r in picked) == [("f", "bas"), ("info", "x")]


def test_cells_to_rows_without_columns_lists_row_keys(spark):
    cells = _cells(spark, [(b"r1", "info", "x", 1, b"a"), (b"r1", "info", "x", 2, b"b"), (b"r2", "hist", "y", 1, b"c")])
    rows = C.cells_to_rows(cells)
    assert rows.columns == ["table_name", "row_key"]
    assert sorted(bytes(r.row_key) for r in rows.collect()) == [b"r1", b"r2"]
