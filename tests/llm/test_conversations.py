"""Conversation repair against exhaustive search. All turns are made up for these tests."""

import hashlib
import random
from functools import cache
from itertools import groupby

import pytest

from webcells.llm import conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, edits) by search from the last turn to the first, over whole edit strings."""
    @cache
    def rest(i, last, inserted):
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 3:
            options += [(2 + c, "I" + e) for x in NEXT[last] if x in "ua" for c, e in [rest(i, x, inserted + 1)]]
        if i < len(turns):
            fault, letter = turns[i]
            cost, edits = rest(i + 1, last, 0)
            options.append((cost + 3, "D" + edits))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                options += [(cut + c, "K" + e) for x in NEXT[last] if x == letter for c, e in [rest(i + 1, x, 0)]]
                options += [(2 + cut + c, "R" + e) for x in NEXT[last] if x in "ua" for c, e in [rest(i + 1, x, 0)]]
        return min(options, default=(10 ** 6, ""))

    return rest(0, "", 0)


def edited(turns):
    rows = [(7, fault, str(i), {"s": "system", "u": "user", "a": "assistant", "t": "tool"}[role], f"t{i}.") for i, (fault, role) in enumerate(turns)]
    return list(conversations.repair(rows))


@pytest.mark.parametrize("in_memory,block", [(conversations.IN_MEMORY, conversations.BLOCK), (500, 3)])
def test_repairs_equal_exhaustive_search(monkeypatch, in_memory, block):
    # Small limits make even short conversations use the temporary files.
    monkeypatch.setattr(conversations, "IN_MEMORY", in_memory)
    monkeypatch.setattr(conversations, "BLOCK", block)
    draw = random.Random(5)
    for _ in range(1500):
        turns = [(draw.choice([None] * 6 + ["blank", "duplicate", "truncated"]), draw.choice("uuuaaast")) for _ in range(draw.randint(1, 11))]
        got = edited(turns)
        assert (sum(r[5] for r in got), "".join(r[1] for r in got)) == cheapest(tuple(turns)), turns
        roles = "".join(r[7][0] for r in got if r[1] != "D")
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"


def test_a_giant_conversation_keeps_its_order():
    turns = [(None, "ua"[i % 2]) for i in range(100_000)]
    turns[50_000] = ("blank", "u")
    got = edited(turns)
    assert [r[8] for r in got if r[1] == "K"] == [f"t{i}." for i in range(100_000) if i != 50_000]
    assert sum(r[5] for r in got) == 5


def test_odd_rows(spark):
    rows = [(1, 2, "user", "Hi.", 0), (1, 3, "assistant", "Yes.", 0), (1, 3, "assistant", "Yes.", 0), (1, 9, "user", "and", 0),
            (None, None, None, None, 0), (None, 1, "user", "A.", 0), (2, None, "user", " \t\n", 0), (2, 5, "user", "x" * 300_000 + "!", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key int")
    repaired = conversations.repair_conversations(table)
    report = {r.conv_id: r for r in conversations.conversation_report(repaired).collect()}
    # Deleting the cut-off turn costs as much as answering it, and comes first in ASCII order.
    assert report[1][1:] == (5, 0, 1, 1, 1, 6, "KKDD", hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest())
    assert report[None].audit == "DKI" and report[None].blank == 1
    assert report[2].audit == "DKI" and report[2].gaps == 0
    texts = {k: [r.text for r in g if r.edit != "D"] for k, g in groupby(repaired.where("conv_id = 1").collect(), lambda r: r.conv_id)}
    assert texts == {1: ["Hi.", "Yes."]}
    empty = table.where("false")
    assert conversations.conversation_report(conversations.repair_conversations(empty)).count() == 0
