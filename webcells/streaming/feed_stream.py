"""Continuous change feed over a request log read as a stream.

Requests arrive in ``logged_at`` order, and some arrive late relative to
``seq``. Each path keeps a small state: whether it is present, the last
``seq`` it emitted, and the requests still held back. A request is released
once the watermark on ``logged_at`` has passed a held request whose ``seq``
is at least as large: by then no request with a smaller ``seq`` can still
arrive within the allowed lateness. Released requests are classified in
``seq`` order, so the output equals the batch feed whenever no request is
later than the allowed lateness.

A request that arrives when a later one of its path has been released gives a
``late`` event instead. It may be a copy of a released request, or one whose
events are missing; :func:`corrected` tells them apart and repairs the feed.

However late a request is, it reaches the state function, since the state
times out by the clock: Spark drops late rows only for event-time timeouts. A
path without further requests releases its last ones when the clock has
covered the time that the watermark still needs to pass them.

The state is keyed by path: a hot path costs one group per micro-batch, and
its held requests are bounded by the lateness window, not by its history.

When the input is bounded, :func:`drain` classifies the requests still held
in the state store after the last micro-batch, so that a finished run covers
the whole log.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from webcells.streaming.changes import change_feed, classify

# The state function ships with the task, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATE = "late"
LEAST_WAIT_MS = 1_000

EVENT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("event", T.StringType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("present", T.BooleanType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("held_seq", T.ArrayType(T.LongType())),
    T.StructField("held_op", T.ArrayType(T.StringType())),
    T.StructField("held_at", T.ArrayType(T.LongType())),
])


def _parent(path: str) -> str:
    cut = path.rfind("/")
    parent = path[:cut] if cut >= 0 else ""
    return parent if parent else "/"


def _events(path: str, present: bool, requests: list[tuple[int, str]]) -> tuple[bool, list[tuple]]:
    out = []
    for seq, op in requests:
        if op == "put":
            out.append((path, seq, "changed" if present else "created"))
            if not present:
                out.append((_parent(path), seq, "children_changed"))
            present = True
        else:
            if present:
                out.append((path, seq, "deleted"))
                out.append((_parent(path), seq, "children_changed"))
            present = False
    return present, out


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    path = key[0]
    if state.exists:
        present, last_seq, held_seq, held_op, held_at = state.get
        held = {int(s): (o, int(a)) for s, o, a in zip(held_seq or [], held_op or [], held_at or [])}
    else:
        present, last_seq, held = False, None, {}
    events: list[tuple] = []
    for pdf in batches:
        for seq, op, at in zip(pdf["seq"], pdf["op"], pdf["logged_ms"]):
            seq = int(seq)
            if last_seq is not None and seq <= last_seq:
                events.append((path, seq, LATE))
                continue
            held.setdefault(seq, (op, int(at)))
    watermark = state.getCurrentWatermarkMs()
    released = [s for s, (_, at) in held.items() if at < watermark]
    if released:
        boundary = max(released)
        ready = sorted(s for s in held if s <= boundary)
        present, new_events = _events(path, present, [(s, held[s][0]) for s in ready])
        events += new_events
        last_seq = boundary
        for s in ready:
            del held[s]
    order = sorted(held)
    state.update((present, last_seq, order, [held[s][0] for s in order], [held[s][1] for s in order]))
    if held:
        # Before the first watermark there is no telling how long it will take.
        wait = min(at for _, at in held.values()) + 1 - watermark if watermark > 0 else 0
        state.setTimeoutDuration(max(wait, LEAST_WAIT_MS))
    if events:
        yield pd.DataFrame(events, columns=["path", "seq", "event"])


def change_feed_stream(requests: DataFrame, allowed_lateness: str = "1 day") -> DataFrame:
    """Streaming notifications ``path, seq, event`` from a streaming request log.

    Arrival times reach the state function as epoch milliseconds computed by
    Spark, so release decisions do not depend on the session time zone. A
    query that shall end by itself (``availableNow``) needs
    ``spark.sql.streaming.noDataMicroBatches.enabled`` set to false.
    """
    return (
        requests.select("path", "seq", "op", "logged_at", F.unix_millis("logged_at").alias("logged_ms"))
        .withWatermark("logged_at", allowed_lateness)
        .groupBy("path")
        .applyInPandasWithState(
            _advance, EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout
        )
    )


def drain(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Events of the requests still held in a stopped stream's state.

    Reads the state store of the checkpoint as a table and classifies every
    held request in ``seq`` order from its path's stored presence.
    """
    state = spark.read.format("statestore").load(checkpoint)
    value = F.col("value.groupState")
    held = state.select(
        F.col("key.path").alias("path"),
        value.getField("present").alias("present"),
        F.explode(F.arrays_zip(value.getField("held_seq").alias("seq"),
                               value.getField("held_op").alias("op"))).alias("h"),
    ).select("path", "present", F.col("h.seq").alias("seq"), F.col("h.op").alias("op"))
    w = Window.partitionBy("path").orderBy("seq")
    with_prev = held.withColumn(
        "prev_op",
        F.coalesce(F.lag("op").over(w), F.when(F.col("present"), F.lit("put")).otherwise(F.lit("delete"))),
    )
    return classify(with_prev)


def corrected(events: DataFrame, log: DataFrame) -> DataFrame:
    """The streamed ``events`` with those of paths that missed a request replaced by a replay of ``log``.

    Each copy of a request that comes too late has a ``late`` event. If all
    copies in the log are late, none was ever counted. Only the paths of such
    requests are replayed.
    """
    key = ["path", "seq"]
    late = events.where(F.col("event") == LATE).groupBy(*key).agg(F.count("*").alias("late"))
    copies = log.join(late, key, "left_semi").groupBy(*key).agg(F.count("*").alias("copies"))
    missed = late.join(copies, key).where("late >= copies").select("path").distinct()
    replayed = log.join(missed, "path", "left_semi")
    in_time = events.where(F.col("event") != LATE)
    if missed.isEmpty():
        return in_time
    # A request's own event and its parent's share its seq.
    kept = in_time.join(replayed.select("seq").distinct(), "seq", "left_anti").select(*EVENT_SCHEMA.names)
    return kept.unionByName(change_feed(replayed))
