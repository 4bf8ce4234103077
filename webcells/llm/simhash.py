"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint bit is set where more than half of the hashes of a text's word
shingles have it. Documents with equal fingerprints are one node from the
start. To find fingerprints within the radius, the 64 bits are cut into more
bands than the radius, so two near fingerprints agree in all but ``radius``
bands; fingerprints that share such a set of bands are compared. With eight
bands and radius two the shared part has 48 bits, so a group to compare holds
at most 65,536 different fingerprints, whatever the data.

A group is compared bit-sliced: its fingerprints are stored as bit planes, 64
of them to a machine word. For each plane the differing bits enter vertical
carry-save counters that hold all distances at once, and a block is abandoned
as soon as every one of its distances exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webcells.llm.components import connected_components

SHINGLE = 3
RADIUS = 2
BANDS = 8
SEED = 42


def text_fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of one text; 0 without words."""
    # For bytes, lower() changes A-Z only and split() cuts at space and 0x09-0x0D.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(min(shingle, len(words)))])
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in map(b" ".join, runs)), np.uint64)
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Key and fingerprint (as a signed long) of every document's whole text."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle) for t in texts], dtype=np.uint64).astype(np.int64)

    return docs.select(key, of(text).alias("fingerprint"))


def near_pairs(values: np.ndarray, radius: int, block: int = 64 * 64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``values`` (uint64) of every pair within ``radius`` bits, by bit-sliced comparison."""
    n = len(values)
    differing = np.bitwise_or.reduce(values ^ values[0])
    planes_used = [b for b in range(64) if int(differing) >> b & 1]
    levels = (radius + 1).bit_length()
    for low in range(0, n, block):
        part = values[low:low + block]
        words = -(-len(part) // 64)
        padded = np.zeros(words * 64, np.uint64)
        padded[:len(part)] = part
        planes = {b: np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(np.uint8), bitorder="little").view(np.uint64)
                  for b in planes_used}
        # Queries stand in rows; each compares itself with all the block's columns.
        for top in range(0, min(low + len(part), n), 256):
            queries = values[top:top + 256]
            counters = np.zeros((levels, len(queries), words), np.uint64)
            far = np.zeros((len(queries), words), np.uint64)
            alive = True
            for step, b in enumerate(planes_used):
                carry = planes[b] ^ -(queries >> np.uint64(b) & np.uint64(1))[:, None]
                for level in range(levels):
                    counters[level], carry = counters[level] ^ carry, counters[level] & carry
                far |= carry
                if step % 8 == 7 and not (~(far | _beyond(counters, radius))).any():
                    alive = False
                    break
            if not alive:
                continue
            near = np.unpackbits((~(far | _beyond(counters, radius))).view(np.uint8), axis=1, bitorder="little")
            row, column = np.nonzero(near[:, :len(part)])
            row, column = row + top, column + low
            yield row[row < column], column[row < column]


def _beyond(counters: np.ndarray, radius: int) -> np.ndarray:
    """Mask of the distances whose vertical counters exceed ``radius``."""
    above, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for level in range(len(counters) - 1, -1, -1):
        if radius >> level & 1:
            equal = equal & counters[level]
        else:
            above |= equal & counters[level]
            equal = equal & ~counters[level]
    return above


def _spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect everything connected by pairs within ``radius``, fewer than ``values``."""
    root = list(range(len(values)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for rows, columns in near_pairs(values, radius):
        for a, b in zip(rows.tolist(), columns.tolist()):
            x, y = find(a), find(b)
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((int(values[a].astype(np.int64)), int(values[b].astype(np.int64))))
    return links


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, bands: int = BANDS) -> DataFrame:
    """Links (a, b) that connect all of ``distinct`` (column fingerprint) within ``radius`` bits."""
    width = 64 // bands
    masks = [sum((2 ** width - 1) << (width * band) for band in kept) for kept in combinations(range(bands), bands - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shared = F.explode(F.array(*[F.struct(F.lit(i).alias("set"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                                 for i, m in enumerate(signed)]))
    groups = (distinct.select("fingerprint", shared.alias("shared")).groupBy("shared")
              .agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(members: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _spanning_links(np.asarray(m, np.int64).view(np.uint64), radius)]
                          for m in members])

    return groups.select(F.explode(links("members")).alias("link")).select("link.*").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    radius: int = RADIUS) -> DataFrame:
    """Key, fingerprint and component of every document.

    The component is the smallest key reachable over links of at most
    ``radius`` differing bits. Texts without words (null and empty ones too)
    have fingerprint 0 and link like any other. Repeated rows fall into one
    component; a null key never names a component that has another key.
    """
    marked = fingerprints(docs, key, text, shingle).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), radius))
    rooted = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = rooted.join(least, "root").select("fingerprint", "component")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component")
