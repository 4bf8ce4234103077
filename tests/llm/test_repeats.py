"""Repeated strings in small made-up texts against a count of every window."""

import random
from collections import Counter

import numpy as np
import pytest

from webcells.llm import repeats


def _by_counting(texts, length):
    """(bytes removed, runs, rest) of every text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, int)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = 1
        out.append((int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def _texts(draw, length):
    """Prose with shared passages a little shorter and longer than ``length``, rows of dashes, copies and odd texts."""
    letters = lambda n: "".join(draw.choice("abcdeé ") for _ in range(n))
    passages = [letters(length + extra) for extra in (-3, -1, 0, 1, 2, length // 2, 3 * length)]
    texts = [letters(draw.randrange(3 * length)) + draw.choice(passages) + letters(draw.randrange(length)) + draw.choice(passages)[draw.randrange(9):]
             for _ in range(60)]
    rows = ["-" * (length - 1), "-" * (3 * length), "ab " * length, letters(9) + "-" * (length + 7) + letters(40)]
    return texts + texts[:3] + rows + [None, "", "short"]


@pytest.mark.parametrize("length", [24, 60, 400])
def test_removal_equals_a_count_of_all_windows(spark, length):
    texts = _texts(random.Random(length), length)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, marks string")
    found = {r.doc_id: r.unrepeated for r in repeats.remove_repeats(docs, length=length).collect()}
    got = [(found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) for i in range(len(texts))]
    assert got == _by_counting(texts, length)
    assert [found[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]


def test_equal_suffixes_are_found_across_tasks(spark):
    tokens = [1] * 5 + [2, 3, 3, 4] + [5] * 40
    rows = [(i, i, i, lead, 7 if lead != 3 else i) for i, lead in enumerate(tokens)]
    table = spark.createDataFrame(rows, repeats.SUFFIX)
    # One suffix or two in each task.
    found = {r.text_id: r.shared for r in repeats.shared_tokens(table, len(rows), rows_a_task=1).collect()}
    assert found == {i: 1 if lead == 3 else 2 for i, lead in enumerate(tokens) if lead not in (2, 4)}


def test_quicksort_orders_by_all_tokens(monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_AT_ONCE", 70)
    rng = np.random.default_rng(2)
    lead, rest = rng.integers(0, 9, 5000), rng.integers(-50, 50, 5000)
    order = repeats.multikey_order(lead, rest)
    assert list(zip(lead[order], rest[order])) == sorted(zip(lead, rest)) and len(set(order)) == 5000


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(empty).count() == 0
    with pytest.raises(ValueError):
        repeats.remove_repeats(empty, length=10)
