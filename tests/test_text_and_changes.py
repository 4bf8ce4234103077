"""Delimited text rules and the change feed on small hand-built inputs."""

from pyspark.sql import types as T

from webcells.sources.delimited import format_lines, parse_lines
from webcells.streaming.changes import change_feed, node_snapshot

STUDENT = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
LOG_SCHEMA = "path string, seq long, op string, value string, logged_at timestamp"


def test_parse_rules(spark):
    # Made-up roster lines, including malformed ones.
    lines = ["1,ann", "2,\\N", "x,bob", "4", "5,cy,extra", "7,", " 8,sp", "99999999999,big", "-3,neg",
             "\ufeff9,bom", "", "id,name", "10,cr\r"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "n int, line string")
    got = [(r.id, r.name) for r in parse_lines(df, STUDENT, keep=["n"]).orderBy("n").collect()]
    assert got == [(1, "ann"), (2, None), (None, "bob"), (4, None), (5, "cy"), (7, ""), (None, "sp"),
                   (None, "big"), (-3, "neg"), (None, "bom"), (None, None), (None, "name"), (10, "cr\r")]


def test_format_round_trip(spark):
    rows = spark.createDataFrame([(1, "ann"), (None, "x"), (3, None), (4, "a,b"), (5, "l\nx"), (6, "")],
                                 "id int, name string")
    out = {(r.line, r.rejected) for r in format_lines(rows, ["id", "name"]).collect()}
    assert out == {("1,ann", False), ("\\N,x", False), ("3,\\N", False), (None, True), ("6,", False)}
    accepted = format_lines(rows, ["id", "name"]).where("not rejected")
    back = parse_lines(accepted, STUDENT).collect()
    assert sorted((r.id or 0, r.name or "") for r in back) == [(0, "x"), (1, "ann"), (3, ""), (6, "")]


def test_carriage_return_makes_a_number_unreadable(spark):
    lines = spark.createDataFrame([("7\r",), ("7\r,bob",), ("7,bob\r",)], "line string")
    assert [(r.id, r.name) for r in parse_lines(lines, STUDENT).collect()] == [(None, None), (None, "bob"), (7, "bob\r")]


def _log(spark, reqs):
    """A request log made up for the test."""
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(p, s, o, v, t0) for p, s, o, v in reqs], LOG_SCHEMA)


def test_change_feed_states(spark):
    log = _log(spark, [("/lamps/hall", 1, "put", "off"), ("/lamps/hall", 2, "put", "dim"),
                       ("/lamps/hall", 3, "delete", None), ("/lamps/hall", 4, "delete", None),
                       ("/lamps/hall", 2, "put", "dim"), ("/a/b", 5, "delete", None), ("/a/b", 6, "put", "")])
    got = sorted((r.path, r.seq, r.event) for r in change_feed(log, n_buckets=2).collect())
    assert got == sorted([
        ("/lamps/hall", 1, "created"), ("/lamps", 1, "children_changed"), ("/lamps/hall", 2, "changed"),
        ("/lamps/hall", 3, "deleted"), ("/lamps", 3, "children_changed"),
        ("/a/b", 6, "created"), ("/a", 6, "children_changed"),
    ])


def test_change_feed_does_not_depend_on_buckets(spark):
    reqs = [("/hot", s, "put" if s % 3 else "delete", str(s)) for s in range(1, 60)]
    reqs += [("/cold", s, "put", "v") for s in range(5, 60, 7)]
    log = _log(spark, reqs)
    one = sorted(map(tuple, change_feed(log, n_buckets=1).collect()))
    many = sorted(map(tuple, change_feed(log, n_buckets=16).collect()))
    assert one == many


def test_thousands_of_buckets(spark):
    reqs = [(f"/p{s % 5}", s * s, "put" if s % 3 else "delete", str(s)) for s in range(1, 6000)]
    log, present, events, nodes = _log(spark, reqs), {}, [], {}
    for path, seq, op, value in reqs:
        if op == "put":
            events.append((path, seq, "changed" if path in present else "created"))
            nodes[path] = (value, nodes[path][1] if path in present else seq, seq, nodes[path][3] + 1 if path in present else 0)
        elif path in present:
            events.append((path, seq, "deleted"))
        if (op == "put") != (path in present):
            events.append(("/", seq, "children_changed"))
        present = present | {path: 1} if op == "put" else {p: 1 for p in present if p != path}
    assert sorted(map(tuple, change_feed(log, n_buckets=10_000).collect())) == sorted(events)
    got = {r.path: (r.value, r.created_seq, r.modified_seq, r.version) for r in node_snapshot(log, n_buckets=10_000).collect()}
    assert got == {p: nodes[p] for p in present}


def test_snapshot(spark):
    log = _log(spark, [("/n", 1, "put", "a"), ("/n", 2, "put", "b"), ("/n", 3, "delete", None),
                       ("/n", 4, "put", "c"), ("/n", 5, "put", None), ("/gone", 1, "put", "x"),
                       ("/gone", 2, "delete", None), ("/p/c", 7, "put", "")])
    got = {r.path: (r.value, r.created_seq, r.modified_seq, r.version) for r in node_snapshot(log).collect()}
    assert got == {"/n": (None, 4, 5, 1), "/p/c": ("", 7, 7, 0)}
