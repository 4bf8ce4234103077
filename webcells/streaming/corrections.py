"""The change feed as a live subscriber gets it: what each arriving request adds and takes back.

When a request arrives, two events can change: its own, which follows from the
request before it, and that of the request after it, which now has another one
before. "Before" and "after" go by ``seq`` among the requests of the path that
have arrived by then. So each request needs its nearest neighbours in ``seq``
order with an earlier arrival.

Most paths have few requests, so many paths are looked through in one pass. A
path with very many requests is cut into ranges of ``seq``, and a pass over
each range finds most of its neighbours. The rest ask the nearest other range
of their path that has an early enough arrival, which a small table of each
range's first arrival tells.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webcells.functions.buckets import shuffle_partitions
from webcells.streaming.changes import own_event, parent_path, seq_buckets

# These functions ship with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP = ["path", "bucket"]
# Requests of one path that are looked through together, and of all paths in one pass.
REQUESTS_A_PATH = 100_000
REQUESTS_A_PASS = 50_000
SEEN = "path string, bucket int, seq long, op string, at long, before_op string, after_seq long, after_op string"
ANSWER = "path string, seq long, side string, found_seq long, found_op string"


def nearest_earlier(groups: list[int], times: list[int], same_moment: bool) -> list[int]:
    """For each place the nearest one to its left in its group with an earlier time (or the same, if that counts), or -1.

    The places of a group stand side by side.
    """
    waiting, found, group = [], [], None
    for place, time in enumerate(times):
        if groups[place] != group:
            waiting, group = [], groups[place]
        while waiting and (times[waiting[-1]] > time or not same_moment and times[waiting[-1]] == time):
            waiting.pop()
        found.append(waiting[-1] if waiting else -1)
        waiting.append(place)
    return found


def _neighbours(requests: pd.DataFrame) -> pd.DataFrame:
    """Requests of whole groups with the op before and the request after each, at its arrival."""
    requests = requests.drop(columns="pass").assign(group=requests.groupby(GROUP).ngroup())
    requests = requests.sort_values(["group", "seq"], ignore_index=True)
    groups, times, seqs, ops = (requests[c].tolist() for c in ("group", "at", "seq", "op"))
    # Requests of one moment arrive by seq: the smaller one is there already, the greater one isn't.
    before = nearest_earlier(groups, times, True)
    after = [len(times) - 1 - i if i >= 0 else -1 for i in reversed(nearest_earlier(groups[::-1], times[::-1], False))]
    known = lambda places, values: [values[i] if i >= 0 else None for i in places]
    return pd.DataFrame({name: requests[name].tolist() for name in requests if name != "group"} | {
        "before_op": known(before, ops), "after_seq": known(after, seqs), "after_op": known(after, ops)}, dtype=object)


def _answers(asked: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
    """The last request of a group that had arrived (side ``before``), or the first one (``after``)."""
    if not len(asked) or not len(requests):
        return pd.DataFrame({"path": [], "seq": [], "side": [], "found_seq": [], "found_op": []}, dtype=object)
    requests = requests.sort_values("seq", ignore_index=True)
    times, at = requests["at"].to_numpy(), asked["at"].to_numpy()
    from_here, up_to_here = np.minimum.accumulate(times[::-1])[::-1], np.minimum.accumulate(times)
    place = np.where(asked["side"] == "before", np.searchsorted(from_here, at, "right") - 1,
                     np.searchsorted(-up_to_here, -at, "right"))
    kept = {name: asked[name].tolist() for name in ("path", "seq", "side")}
    return pd.DataFrame(kept | {f"found_{name}": requests[name].iloc[place].tolist() for name in ("seq", "op")}, dtype=object)


def with_neighbours(log: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Each request once, with ``before_op``, ``after_seq`` and ``after_op`` at its arrival.

    With ``n_buckets`` every path is cut into that many ranges, else only those with very many requests.
    """
    large = log.groupBy("path").agg(F.count("*").alias("n")).where(F.col("n") > (0 if n_buckets else REQUESTS_A_PATH)).select("path", F.lit(True).alias("cut"))
    # A path that stays whole has bucket 0.
    bucket = F.when(F.col("cut"), seq_buckets(log, n_buckets) + 1).otherwise(0).cast("int")
    requests = (log.groupBy("path", "seq").agg(F.first("op").alias("op"), F.min(F.unix_micros("logged_at")).alias("at"))
                .join(F.broadcast(large), "path", "left").select("path", bucket.alias("bucket"), "seq", "op", "at").checkpoint())
    passes = max(shuffle_partitions(log), requests.count() // REQUESTS_A_PASS)
    near = (requests.withColumn("pass", F.pmod(F.xxhash64(*GROUP), F.lit(passes))).groupBy("pass")
            .applyInPandas(_neighbours, SEEN).checkpoint())
    cut = requests.where("bucket > 0")
    firsts = cut.groupBy(*GROUP).agg(F.min("at").alias("first"))
    others = Window.partitionBy("path").orderBy("bucket")
    bounds = (firsts.withColumn("earlier", F.min("first").over(others.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("later", F.min("first").over(others.rowsBetween(1, Window.unboundedFollowing))).drop("first"))
    groups = firsts.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("bucket", "first"))).alias("groups"))
    # In a log that arrives in order, only the first request of a group has to ask.
    side = F.explode(F.array_compact(F.array(
        F.when(F.col("before_op").isNull() & (F.col("earlier") <= F.col("at")), "before"),
        F.when(F.col("after_seq").isNull() & (F.col("later") < F.col("at")), "after"))))
    asking = near.join(bounds, GROUP).select("path", "bucket", "seq", "at", side.alias("side")).join(groups, "path")
    last_before = F.expr("element_at(filter(groups, g -> g.bucket < bucket AND g.first <= at), -1).bucket")
    first_after = F.expr("element_at(filter(groups, g -> g.bucket > bucket AND g.first < at), 1).bucket")
    asked = asking.select("path", F.when(F.col("side") == "before", last_before).otherwise(first_after).alias("bucket"), "seq", "at", "side")
    answers = asked.groupBy(*GROUP).cogroup(cut.groupBy(*GROUP)).applyInPandas(_answers, ANSWER)
    found = answers.groupBy("path", "seq").agg(
        F.max(F.when(F.col("side") == "before", F.col("found_op"))).alias("far_before"),
        F.max(F.when(F.col("side") == "after", F.struct("found_seq", "found_op"))).alias("far_after"))
    return near.join(found, ["path", "seq"], "left").select(
        "path", "seq", "op", F.coalesce("before_op", "far_before").alias("before_op"),
        F.coalesce("after_seq", F.col("far_after.found_seq")).alias("after_seq"),
        F.coalesce("after_op", F.col("far_after.found_op")).alias("after_op"))


def feed_corrections(log: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Events sent and retracted as requests arrive: ``cause, action, path, seq, event``.

    Requests arrive by ``logged_at``, then ``seq``; copies of a request count
    once, at the earliest arrival. ``cause`` is the arriving request. Events
    that stay are not sent again, so all that is sent, less what is retracted,
    is the change feed of the whole log.
    """
    change = lambda action, seq, event: F.struct(F.lit(action).alias("action"), seq.alias("seq"), event.alias("event"))
    op, before, after = F.col("op"), F.col("before_op"), F.col("after_op")
    was, now = own_event(after, before), own_event(after, op)
    differs = ~was.eqNullSafe(now)
    own = with_neighbours(log, n_buckets).select("path", F.col("seq").alias("cause"), F.explode(F.array(
        change("send", F.col("seq"), own_event(op, before)),
        change("retract", F.col("after_seq"), F.when(differs, was)),
        change("send", F.col("after_seq"), F.when(differs, now)))).alias("change"),
    ).select("cause", "change.action", "path", "change.seq", "change.event").where("event IS NOT NULL")
    # What creates or deletes a path changes its parent's children too.
    return own.unionByName(own.where(F.col("event").isin("created", "deleted"))
                           .withColumn("path", parent_path(F.col("path"))).withColumn("event", F.lit("children_changed")))
