"""Byte-level byte-pair encoding with the ranks of a public vocabulary.

A text is cut into pieces by the vocabulary's split pattern, and each piece is
merged on its own: of all neighbouring pairs the one with the lowest rank, the
leftmost on a tie, becomes one token, until no pair has a rank. A segment tree
over the piece's byte positions keeps that minimum at its root, so a merge
costs three updates of logarithmic length however long the piece is.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern that the rank files are made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pattern for texts within Latin-1, where plain character classes do
# and the standard library is several times as fast. Four control characters
# are space to the standard library alone; texts with them take the general way.
LATIN_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zªµºÀ-ÖØ-öø-ÿ]+| ?[0-9²³¹¼-¾]+|"""
               r""" ?[^\sA-Za-zªµºÀ-ÖØ-öø-ÿ0-9²³¹¼-¾]+|\s+(?!\S)|\s+""")
NOT_LATIN = re.compile("[^\x00-\x1b\x20-\xff]")

# Distinct pieces whose tokens a Python worker remembers before it starts afresh.
REMEMBERED = 350_000
NO_PAIR = 1 << 62


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokens of one piece by lowest-rank merges over a segment tree."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n, rank_of = len(piece), ranks.get
    leaves = 1 << (n - 1).bit_length()
    # A leaf holds rank and position of the pair that starts there, as one number.
    tree = [NO_PAIR] * (2 * leaves)
    for i in range(n - 1):
        rank = rank_of(piece[i:i + 2])
        if rank is not None:
            tree[leaves + i] = rank << 32 | i
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after, before = list(range(1, n + 2)), list(range(-1, n + 1))
    while tree[1] != NO_PAIR:
        start = tree[1] & 0xFFFFFFFF
        gone = after[start]
        middle = after[start] = after[gone]
        before[middle] = start
        # The merged token forms new pairs with its live neighbours on both sides.
        rank = rank_of(piece[start:after[middle]]) if middle < n else None
        tree[leaves + start] = NO_PAIR if rank is None else rank << 32 | start
        tree[leaves + gone] = NO_PAIR
        other = start
        if start:
            other = before[start]
            rank = rank_of(piece[other:middle])
            tree[leaves + other] = NO_PAIR if rank is None else rank << 32 | other
        # The three paths to the root soon meet.
        x, y, z = (leaves + other) >> 1, (leaves + start) >> 1, (leaves + gone) >> 1
        while z:
            left, right = tree[2 * z], tree[2 * z + 1]
            tree[z] = left if left < right else right
            if y != z:
                left, right = tree[2 * y], tree[2 * y + 1]
                tree[y] = left if left < right else right
            if x != y:
                left, right = tree[2 * x], tree[2 * x + 1]
                tree[x] = left if left < right else right
            x, y, z = x >> 1, y >> 1, z >> 1
    tokens, start = [], 0
    while start < n:
        tokens.append(ranks[piece[start:after[start]]])
        start = after[start]
    return tokens


def load_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; tasks receive it with their code.

    The default is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()


class PieceTokens(dict):
    """Packed token ids of the pieces seen so far; a new piece is merged when first asked for."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.ranks = parse_ranks(rank_file)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        tokens = self[piece] = array("i", merge(piece.encode(), self.ranks)).tobytes()
        return tokens


@lru_cache(maxsize=2)
def _piece_tokens(rank_file: bytes) -> PieceTokens:
    """Kept by a worker from one task to the next."""
    return PieceTokens(rank_file)


def pieces(text: str) -> list[str]:
    """The parts of a text that are merged on their own."""
    return (_GENERAL if NOT_LATIN.search(text) else _LATIN).findall(text)


_GENERAL, _LATIN = regex.compile(SPLIT), re.compile(LATIN_SPLIT)


def encode(docs: DataFrame, rank_file: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in array column ``into``.

    Null and empty texts have no tokens. All other columns pass through;
    ``into`` replaces a column of that name.
    """
    def tokens_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _piece_tokens(rank_file).__getitem__
        for texts in batches:
            packed = [b"".join(map(tokens, pieces(value.as_py()))) for value in texts]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    column = F.arrow_udf(tokens_of, T.ArrayType(T.IntegerType()))
    return docs.select(*[c for c in docs.columns if c != into], column(F.coalesce(text, F.lit(""))).alias(into))


def decode(docs: DataFrame, rank_file: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the tokens in ``ids`` stand for in binary column ``into``.

    Null and empty lists decode to no bytes; an unknown id is an error.
    """
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_of = {rank: token for token, rank in parse_ranks(rank_file).items()}.__getitem__
        for lists in batches:
            yield pa.array([b"".join(map(token_of, ids.values.to_numpy().tolist())) for ids in lists], pa.binary())

    column = F.arrow_udf(bytes_of, T.BinaryType())
    whole = F.coalesce(F.col(ids), F.array().cast("array<int>"))
    return docs.select(*[c for c in docs.columns if c != into], column(whole).alias(into))
