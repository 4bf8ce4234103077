"""Corrections of the change feed against a replay after every arrival."""

import datetime
import random
from collections import Counter

import pytest

from compare import diff
from webcells.plans import node_jobs
from webcells.sources.tables import ZNODE_LOG_SCHEMA
from webcells.streaming import corrections
from webcells.streaming.corrections import feed_corrections


def _feed(requests):
    """Change feed of (path, seq, op) rows, by replaying them."""
    events, present = set(), set()
    for path, seq, op in sorted(requests, key=lambda r: r[1]):
        if op == "put" or path in present:
            events.add((path, seq, "deleted" if op == "delete" else "changed" if path in present else "created"))
        if (op == "put") != (path in present):
            events.add((path.rpartition("/")[0] or "/", seq, "children_changed"))
        present = present | {path} if op == "put" else present - {path}
    return events


@pytest.mark.parametrize("late,buckets", [(0, 6), (20, 1), (20, 12), (10_000, 9)])
def test_every_arrival_is_corrected(spark, late, buckets):
    # Requests made up for the test; "late" is how many seconds one can be late.
    draw = random.Random(late)
    rows = [(draw.choice(["/a/hot"] * 3 + ["/a/b", "/c"]), seq, draw.choice(["put", "put", "delete"]), seq + draw.randint(0, late)) for seq in range(250)]
    want, sent, arrived = [], set(), []
    for path, seq, op, _ in sorted(rows, key=lambda r: (r[3], r[1])):
        arrived.append((path, seq, op))
        feed = _feed(arrived)
        want += [(seq, "send", *e) for e in feed - sent] + [(seq, "retract", *e) for e in sent - feed]
        sent = feed
    stamped = [(p, s, o, "", datetime.datetime(2026, 1, 1) + datetime.timedelta(seconds=t)) for p, s, o, t in rows]
    log = spark.createDataFrame(stamped + stamped[:20], ZNODE_LOG_SCHEMA)
    got = feed_corrections(log, buckets).collect()
    assert not diff(got, want)
    assert late or all(r.action == "send" for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sent_less_retracted_is_the_feed(spark, data_root, folder):
    left = Counter()
    for r in node_jobs.change_feed_corrections(spark, f"{data_root}/{folder}").collect():
        left[r.path, r.seq, r.event] += 1 if r.action == "send" else -1
    feed = Counter(map(tuple, node_jobs.change_feed(spark, f"{data_root}/{folder}").collect()))
    assert +left == feed and min(left.values()) >= 0


def test_small_paths_share_a_pass_and_large_ones_are_cut(spark, monkeypatch):
    # Requests made up for the test: one path has half of them, the others a few each.
    monkeypatch.setattr(corrections, "REQUESTS_A_PATH", 50)
    monkeypatch.setattr(corrections, "REQUESTS_A_PASS", 25)
    draw, start = random.Random(5), datetime.datetime(2026, 1, 1)
    rows = [(draw.choice(["/hot", f"/p/{draw.randrange(60)}"]), seq, draw.choice(["put", "delete"]), "",
             start + datetime.timedelta(seconds=seq + draw.randint(0, 90))) for seq in range(300)]
    log = spark.createDataFrame(rows, ZNODE_LOG_SCHEMA)
    assert not diff(feed_corrections(log).collect(), feed_corrections(log, 1).collect())
