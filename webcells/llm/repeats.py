"""Removal of long byte strings that occur more than once in a corpus, by a distributed suffix sort.

Repeats are found as neighbours in a sorted order of suffixes. Range
partitioning with sampled splitters deals suffixes out by their leading
tokens, each task sorts its own by multikey quicksort and compares
neighbours, and the first and last suffix of every task are compared with
those of other tasks. Ties are split by position, so no token, however common,
fills a task.

Sorting the suffix of every byte would move each text hundreds of times, so it
goes by two levels. First, texts are cut into pieces of a few dozen
suffixes each, at places that depend only on the bytes of a window: the least
hash in it. Equal strings are cut alike. A piece has two tokens: the core that
all its windows of ``length`` bytes share, and everything they cover. If no
other piece has its core, none of its windows is repeated; if another one has
both tokens, all are. Pieces that differ from a neighbour with the same core,
mostly ends of repeats, go to the second level, where every byte has its own
suffix, with the halves of its window as tokens. Of many equal pieces only the
outer two have such a neighbour, and they stand for the rest there.

Tokens are hashes of 64 and 32 bits that are compared as a pair. Texts travel
compressed when they meet what was found about them.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webcells.llm.spans import free_name

LENGTH = 400
SUFFIXES_A_TASK = 1 << 20
SORTED_AT_ONCE = 1 << 12
BATCH_ROWS = 1 << 16
SUFFIX = "text_id long, first long, last long, lead long, rest long"
COLUMNS = ["text_id", "first", "last", "lead", "rest"]


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) ^ b * np.uint64(0xC2B2AE3D27D4EB4F) + (a >> np.uint64(29))
    return x ^ x >> np.uint64(32)


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the string of 8, 16, 32, ... bytes, a sixth of ``length`` or the least of these, at every byte."""
    hashes, size = data.astype(np.uint64), 8
    for shift in (1, 2, 4):
        hashes = hashes[:-shift] | hashes[shift:] << np.uint64(8 * shift)
    hashes = _mixed(hashes, hashes)
    while 2 * size <= length // 6:
        hashes, size = _mixed(hashes[:-size], hashes[size:]), 2 * size
    return hashes


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the least hash (the first of equals) in every window of ``width``."""
    blocks = -(-len(hashes) // width)
    marked = np.full(blocks * width, np.iinfo(np.uint64).max)
    marked[:len(hashes)] = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    marked = marked.reshape(blocks, width)
    # A window is the end of one block and the start of the next.
    starts = np.minimum.accumulate(marked, axis=1).ravel()
    ends = np.minimum.accumulate(marked[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(hashes) - width + 1
    return (np.minimum(ends[:windows], starts[width - 1:width - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def tokens(lead: bytes, rest: bytes) -> tuple[int, int]:
    return xxhash.xxh64_intdigest(lead), xxhash.xxh32_intdigest(rest)


def pieces(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """First and last window of every piece of a text, with its two tokens."""
    if len(text) < length:
        return
    block = length // 5
    hashes = gram_hashes(np.frombuffer(text, np.uint8), length)
    anchors = least_places(hashes, len(hashes) - (len(text) - length))
    before = (anchors - np.arange(len(anchors))) // block
    cuts = np.flatnonzero(np.diff(anchors, prepend=-1) | np.diff(before, prepend=-1))
    # The core starts at a fixed distance from the anchor, wherever the piece itself starts.
    cores = anchors[cuts] - before[cuts] * block
    for first, last, core in zip(cuts.tolist(), [*(cuts[1:] - 1).tolist(), len(anchors) - 1], cores.tolist()):
        yield first, last, *tokens(text[core:core + length - block + 1], text[first:last + length])


def windows(text: bytes, length: int, spans: list[tuple[int, int, bool]]) -> Iterator[tuple[int, int, int, int]]:
    """Every single window that starts in ``spans`` (first, last, known), with the hashes of its halves.

    Windows known to be repeated take part for the sake of others: their own range is empty.
    """
    half = length // 2
    for first, last, known in spans:
        for i in range(first, last + 1):
            yield i + known, i, *tokens(text[i:i + half], text[i + half:i + length])


def _without_echoes(suffixes: Iterator[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Neighbouring suffixes with equal tokens, as in a row of dashes, become two that cover them all."""
    run, times = None, 0
    for suffix in suffixes:
        if run and run[2:] == suffix[2:]:
            run, times = (run[0], *suffix[1:]), 2
        else:
            yield from [run] * times
            run, times = suffix, 1
    yield from [run] * times


def multikey_order(*tokens: np.ndarray) -> np.ndarray:
    """Sorted order by the first token, then the next ones: three-way quicksort that turns to the next token among equals."""
    order, todo = [np.arange(0)], [(np.arange(len(tokens[0])), tokens)]
    while todo:
        rows, left = todo.pop()
        if not left:
            order.append(rows)
        elif len(rows) <= SORTED_AT_ONCE:
            order.append(rows[np.lexsort([token[rows] for token in reversed(left)])])
        else:
            values = left[0][rows]
            pivot = np.sort(values[::len(values) // 64])[32]
            # The last one put down is taken up first.
            todo += [(rows[values > pivot], left), (rows[values == pivot], left[1:]), (rows[values < pivot], left)]
    return np.concatenate(order)


def _neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Suffixes of one task that share tokens with a neighbour, and the first and last one as edges.

    ``shared`` is the highest number of leading tokens in common with a
    neighbour, ``partly`` whether one has the first token only.
    """
    frames = [frame for frame in frames if len(frame)]
    if not frames:
        return
    suffixes = pd.concat(frames, ignore_index=True)
    suffixes = suffixes.iloc[multikey_order(suffixes["lead"].to_numpy(), suffixes["rest"].to_numpy())]
    same = np.diff(suffixes["lead"].to_numpy()) == 0
    common = same.astype(np.int32) + (same & (np.diff(suffixes["rest"].to_numpy()) == 0))
    shared = np.maximum(np.append(common, 0), np.append(0, common))
    partly = np.append(common == 1, False) | np.append(False, common == 1)
    edge = np.zeros(len(shared), bool)
    edge[[0, -1]] = True
    yield suffixes.assign(shared=shared, partly=partly, edge=edge)[(shared > 0) | edge]


def shared_tokens(suffixes: DataFrame, expected: int, rows_a_task: int = SUFFIXES_A_TASK) -> DataFrame:
    """Suffixes that share leading tokens with another one, and how many (``shared``, 1 or 2).

    ``partly`` marks those next to one that shares the first token only. The
    number of tasks follows from about how many suffixes are ``expected``.
    """
    least = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, -(-expected // rows_a_task))
    found = (suffixes.repartitionByRange(tasks, "lead", "rest", "text_id", "first")
             .mapInPandas(_neighbours, f"{SUFFIX}, shared int, partly boolean, edge boolean").checkpoint())
    # Two edges for each task: neighbours across a boundary are both among them.
    same = lambda *tokens: F.count("*").over(Window.partitionBy(*tokens))
    edges = found.where("edge").withColumn("alike", same("lead")).withColumn("equal", same("lead", "rest")).select(
        "text_id", "first", "last", F.greatest("shared", F.expr("int(alike > 1) + int(equal > 1)")).alias("shared"),
        (F.col("partly") | (F.col("alike") > F.col("equal"))).alias("partly"))
    return found.where("NOT edge").select(*edges.columns).unionByName(edges).where("shared > 0")


def _suffixes(texts: DataFrame, of: Callable[..., Iterator[tuple[int, int, int, int]]]) -> DataFrame:
    """Suffixes of ``texts``, which has ``text_id`` and what ``of`` takes."""
    def frame(rows: array) -> pd.DataFrame:
        return pd.DataFrame(np.frombuffer(rows, np.int64).reshape(-1, len(COLUMNS)), columns=COLUMNS)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = array("Q")
        for texts in frames:
            for text_id, *given in zip(*[texts[c] for c in texts.columns]):
                unsigned = int(text_id) & 0xFFFFFFFFFFFFFFFF
                for suffix in _without_echoes(of(*given)):
                    rows.extend((unsigned, *suffix))
                    if len(rows) >= BATCH_ROWS * len(COLUMNS):
                        yield frame(rows)
                        rows = array("Q")
        yield frame(rows)

    return texts.mapInPandas(cut, SUFFIX)


def packed(data: Column) -> Column:
    @F.pandas_udf("binary")
    def pack(found: pd.Series) -> pd.Series:
        return found.map(zstandard.ZstdCompressor(level=1).compress)

    return pack(data)


def unpacked(text: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(text)


def _covered(firsts: np.ndarray, lasts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that windows starting from ``firsts`` to ``lasts`` cover, end exclusive."""
    runs: list[tuple[int, int]] = []
    for first, last in sorted(zip(firsts.tolist(), lasts.tolist())):
        if runs and first <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], last + length)
        else:
            runs.append((first, last + length))
    return runs


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, into: str = "unrepeated") -> DataFrame:
    """Add struct ``into`` to every row: ``n_bytes, n_removed, n_spans`` and ``kept``, the bytes that are left.

    Texts count as UTF-8 bytes. A byte is removed if some string of ``length``
    bytes (24 at least) that covers it starts at another place too, in the same text or
    another one; strings are judged on the texts as given. So of two equal
    texts of that length nothing is left. ``kept`` can end or start within a
    character.

    Null texts are empty, and shorter texts stay whole. Equal rows are judged
    as texts of their own. All columns of ``docs`` stay.
    """
    if length < 24:
        raise ValueError("length must be 24 or more")
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    key, marks = free_name(docs.columns, "text_id"), free_name(docs.columns, "marks")
    # Equal texts have equal marks, so a text's hash names it.
    texts = docs.select(F.xxhash64(data).alias("text_id"), data.alias("data")).where(F.length("data") >= length)
    total = lambda rows, size: rows.agg(F.sum(size)).first()[0] or 0
    # Pieces are about an eighth of ``length`` apart.
    judged = shared_tokens(_suffixes(texts, lambda found: pieces(found, length)), 8 * total(texts, F.length("data")) // length)
    unsure = (judged.where("partly").groupBy("text_id")
              .agg(F.array_sort(F.collect_set(F.struct("first", "last", (F.col("shared") == 2).alias("known")))).alias("spans")))
    single = _suffixes(
        texts.withColumn("data", packed(F.col("data"))).join(unsure, "text_id").dropDuplicates(["text_id"]).select(
            "text_id", "data", *[F.col("spans")[name].alias(name) for name in ("first", "last", "known")]),
        lambda found, *spans: windows(unpacked(found), length, list(zip(*map(np.ndarray.tolist, spans)))))
    repeated = judged.unionByName(shared_tokens(single, total(judged.where("partly"), F.expr("last - first + 1")))).where("shared = 2 AND first <= last")
    spans = repeated.groupBy(F.col("text_id").alias(key)).agg(F.collect_set(F.struct(*[F.col(c).cast("int").alias(c) for c in ("first", "last")])).alias(marks))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def without(found: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, first, last in zip(map(unpacked, found), firsts, lasts):
            runs = [] if first is None else _covered(first, last, length)
            edges = [0, *(edge for run in runs for edge in run), len(whole)]
            kept = b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(whole), len(whole) - len(kept), len(runs), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    whole = free_name([*docs.columns, key], "whole")
    marked = docs.withColumn(key, F.xxhash64(data)).withColumn(whole, packed(data)).join(spans, key, "left")
    return marked.select(*docs.columns, without(F.col(whole), F.col(marks)["first"], F.col(marks)["last"]).alias(into))
