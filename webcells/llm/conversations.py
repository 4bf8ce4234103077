"""Repair of conversations whose turns are lost, repeated, cut off or under the wrong role.

A sound conversation is empty, or an optional system turn followed by one or
more pairs of a user and an assistant turn. The cheapest edits that lead there
are found by dynamic programming over the turns: keep a turn, give it the
other role, delete it, or insert an empty one.

Each conversation is a stream. Rows are partitioned by conversation and sorted
by turn, and the state of the programme, four small numbers, is carried from
one Arrow batch to the next. What the way back needs is three bytes a turn;
these and the turns themselves move to temporary files when a conversation is
large, so memory stays bounded. A conversation is one stream by nature, as its
digest is: the largest one sets the time of the slowest task.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby, islice, repeat
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Letters stand for system, user and assistant turns; states for the last turn (or none) so far.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SPOKEN = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
# Insertions stand before the edit of a turn; one is the most that can help there.
SEGMENTS = ("K", "R", "D", "IK", "IR", "ID")
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
# From any state, all that follows from another one can be had for at most this much more.
SPREAD = 5
IN_MEMORY = 8 << 20
BLOCK = 1 << 14
LONG_MAX = (1 << 63) - 1

REPAIRED = ("place long, edit string, fault string, illegal boolean, gap long, cost long, "
            "turn string, role string, text string")
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


@cache
def advance(reached: tuple, initial: str, must_go: bool, cut_off: bool) -> tuple[tuple, bytes]:
    """One turn further: what each state costs now, and three bytes with the way back.

    ``reached`` has (cost above the cheapest, order of the edit string) for
    each state, or None. No edit string of equally many turns begins another
    one, so their order never changes by what is appended to both.
    """
    best: dict[int, tuple] = {}
    for state, known in enumerate(reached):
        if known is None:
            continue
        cost, order = known
        for segment, spoken in enumerate(SEGMENTS):
            at, price = (SPOKEN[state][1], cost + INSERT) if spoken[0] == "I" else (state, cost)
            edit = spoken[-1]
            if edit == "D":
                price += DELETE
            elif must_go or edit == "K" and (at, initial) not in FOLLOWS:
                continue
            else:
                at = FOLLOWS[at, initial] if edit == "K" else SPOKEN[at][1]
                price += (REROLE if edit == "R" else KEEP) + CUT_OFF * cut_off
            best[at] = min(best.get(at, (price + 1,)), (price, order, spoken, segment, state))
    least = min(b[0] for b in best.values())
    orders = sorted({b[1:3] for b in best.values()})
    now = tuple((best[s][0] - least, orders.index(best[s][1:3])) if s in best and best[s][0] <= least + SPREAD else None
                for s in range(4))
    back = sum((best[s][3] | best[s][4] << 3) << 5 * s for s in best)
    return now, back.to_bytes(3, "little")


class Shelf:
    """Rows in order; they move to a temporary file once they take much memory."""

    def __init__(self) -> None:
        self.rows, self.size, self.file = [], 0, None

    def add(self, row: tuple) -> None:
        self.rows.append(row)
        self.size += 200 + len(row[-1])
        if self.size > IN_MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            pickle.dump(self.rows, self.file)
            self.rows, self.size = [], 0

    def __iter__(self) -> Iterator[tuple]:
        if self.file:
            end = self.file.tell()
            self.file.seek(0)
            while self.file.tell() < end:
                yield from pickle.load(self.file)
            self.file.close()
        yield from self.rows


def _way_back(steps: tempfile.SpooledTemporaryFile, turns: int, state: int) -> Iterator[str]:
    """Edits of each turn, first to last; blocks of the way back are read from the end."""
    with tempfile.SpooledTemporaryFile(IN_MEMORY) as path:
        for low in range((turns - 1) // BLOCK * BLOCK, -1, -BLOCK):
            steps.seek(3 * low)
            block = steps.read(3 * min(BLOCK, turns - low))
            found = bytearray(len(block) // 3)
            for i in range(len(found) - 1, -1, -1):
                step = int.from_bytes(block[3 * i:3 * i + 3], "little") >> 5 * state
                found[i], state = step & 7, step >> 3 & 3
            path.seek(low)
            path.write(found)
        path.seek(0)
        while block := path.read(BLOCK):
            yield from (SEGMENTS[b] for b in block)


def repair(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Edited turns of one conversation from its sorted (key, fault, turn, role, text)."""
    shelf, reached, n = Shelf(), ((0, 0), None, None, None), 0
    with tempfile.SpooledTemporaryFile(IN_MEMORY) as steps:
        for row in turns:
            shelf.add(row)
            reached, back = advance(reached, row[3][:1], row[1] in ("blank", "duplicate"), row[1] == "truncated")
            steps.write(back)
            n += 1
        # Closing insertions complete the last pair.
        _, _, last = min((known[0] + INSERT * len(CLOSING[s]), known[1], s) for s, known in enumerate(reached) if known)
        place, state, before, earlier = 0, START, None, None
        for (key, fault, turn, role, text), segment in chain(
                zip(shelf, _way_back(steps, n, last)), zip(repeat((None,) * 5), CLOSING[last])):
            for edit in segment:
                if edit == "I":
                    letter, state = SPOKEN[state]
                    yield place, edit, None, False, 0, INSERT, None, ROLES[letter], ""
                else:
                    illegal = before is not None and before + role[:1] not in SOUND_PAIRS
                    gap = 0 if turn is None or earlier is None else max(0, int(turn) - int(earlier) - 1)
                    before, earlier = role[:1], turn if turn is not None else earlier
                    cost = DELETE if edit == "D" else CUT_OFF * (fault == "truncated")
                    if edit == "K":
                        state = FOLLOWS[state, role[:1]]
                    elif edit == "R":
                        letter, state = SPOKEN[state]
                        role, cost = ROLES[letter], cost + REROLE
                    yield place, edit, fault, illegal, min(gap, LONG_MAX), cost, turn, role, text
                place += 1


def _rows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*[frame[c].where(frame[c].notna(), None) if frame[c].dtype == object else frame[c]
                                     for c in frame.columns]) for frame in frames)


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows in frames of bounded size."""
    while some := list(islice(rows, 1)):
        size = len(some[0][-1])
        while size < IN_MEMORY and len(some) < BLOCK and (more := next(rows, None)) is not None:
            some.append(more)
            size += len(more[-1])
        yield pd.DataFrame(some, columns=columns, dtype=object)


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Edited turns of every conversation, in order: key, place, edit, fault, illegal, gap, cost, turn, role, text.

    ``edit`` is K (kept), R (other role), D (deleted) or I (inserted, without a
    text); the repaired conversation is what is not deleted. ``fault`` is
    ``blank``, ``duplicate`` of an earlier turn or ``truncated``, if any;
    ``illegal`` marks turns that can't follow the one before, and ``gap``
    counts missing turn numbers before a turn. Of equally cheap repairs the one
    whose edits come first in ASCII order is taken.

    Null keys are one conversation. Null roles and texts are empty, null turn
    numbers come first. Rows with equal turn numbers go by role and text.
    Other columns are left out.
    """
    said = r"[^\x20\x09-\x0D]"
    rows = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text")).repartition("key")
    # The rows of a conversation are together already, so finding repeats needs no further shuffle.
    copy = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(~F.col("text").rlike(said), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    in_order = (rows.withColumn("copy", copy)
                .sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text", "copy")
                .select(F.col("key").cast("string"), fault.alias("fault"), F.col("turn").cast("string"), "role", "text"))

    def edited(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repaired = ((name, *row) for name, turns in groupby(_rows(frames), itemgetter(0)) for row in repair(turns))
        return _frames(repaired, ["key", *_names(REPAIRED)])

    return in_order.mapInPandas(edited, f"key string, {REPAIRED}").select(
        F.col("key").cast(turns.schema[key].dataType).alias(key), "place", "edit", "fault", "illegal", "gap", "cost",
        F.col("turn").cast(turns.schema[turn].dataType), "role", "text")


def conversation_report(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`, which must come in its order.

    Sums of the faults and costs, the edits as one string, and the SHA-256
    digest of the repaired ``role:text`` lines, read as a stream.
    """
    def summed(turns: Iterable[tuple]) -> tuple:
        faults, sums, audit, digest, first = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [0, 0, 0], [], hashlib.sha256(), True
        for _, edit, fault, illegal, gap, cost, role, text in turns:
            if fault:
                faults[fault] += 1
            sums = [sums[0] + int(gap), sums[1] + bool(illegal), sums[2] + int(cost)]
            audit.append(edit)
            if edit != "D":
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        return min(sums[0], LONG_MAX), *faults.values(), *sums[1:], "".join(audit), digest.hexdigest()

    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(((name, *summed(turns)) for name, turns in groupby(_rows(frames), itemgetter(0))),
                       ["key", *_names(REPORT)])

    lines = repaired.select(F.col(key).cast("string").alias("key"), "edit", "fault", "illegal", "gap", "cost", "role", "text")
    return lines.mapInPandas(report, f"key string, {REPORT}").select(
        F.col("key").cast(repaired.schema[key].dataType).alias(key), *_names(REPORT))
