"""Conversation repair against a search of all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np
import pytest

from webdelta.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, digest string, first long"


def plain_repair(rows):
    """All edits in order of cost and letters; ``rows`` are (role, text, fault)."""
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, letters, at, initials, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, letters, "\n".join(lines)
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, letters + "I", at, initials + role[0], (*lines, role + ":")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 3, letters + "D", at + 1, initials, lines))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(queue, (cost + more, letters + "K", at + 1, initials + (role[:1] or "-"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + more, letters + "R", at + 1, initials + new[0], (*lines, f"{new}:{text}")))


def plain_summary(turns):
    rows, seen = [], set()
    turns = sorted(((t is not None, t or 0, r or " ", hashlib.md5((x or " ").encode()).hexdigest(), x or " ") for t, r, x in turns))
    for _, _, role, _, text in turns:
        kept = text.strip(" \t\n\x0b\f\r")
        fault = ("blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else "")
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t[1] for t in turns if t[0]]
    count = lambda name: sum(r[2] == name for r in rows)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, letters, lines = plain_repair(rows)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, letters,
            hashlib.sha256(lines.encode()).hexdigest())


def sample(n=70):
    rng = np.random.default_rng(4)
    roles, texts = ["user", "assistant", "system", None, "tool", "user", "assistant"], ["Yes.", "No", " \t", "é!\n", None, "a", "b?", "c.", "d.", "e."]
    found = {i: [(None if rng.random() < 0.1 else int(t), roles[rng.integers(7)], texts[rng.integers(10)])
                 for t in rng.integers(0, 9, rng.integers(1, 7))] for i in range(n)}
    found[2**60 + 1], found[None] = found[0], found[1]
    return found


@pytest.mark.parametrize("block_turns", [2000, 2])
def test_repair_equals_a_search_of_all_edits(spark, block_turns):
    conversations = sample()
    turns = spark.createDataFrame([(i, *row, "x", 1) for i, rows in conversations.items() for row in rows], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in [*conversations, -5, -5]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in cr.repair_conversations(turns.repartition(4), ids, block_turns).collect()}
    assert got.pop(-5) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {i: plain_summary(rows) for i, rows in conversations.items()}
    lines = {}
    for r in cr.repaired_turns(turns, block_turns).orderBy("conv_id", "turn").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for i in conversations:
        assert hashlib.sha256("\n".join(lines.get(i, [])).encode()).hexdigest() == got[i][-1]


def test_a_long_conversation_is_split_over_blocks(spark):
    n = 9000
    turns = spark.range(n).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "if(id % 3000 = 5, '', concat('made up ', id, '.')) text")
    row = cr.repair_conversations(turns).first()
    assert (row["gaps"], row["blank"], row["illegal"], row["cost"]) == (0, 3, 0, 15) and len(row["audit"]) == n + 3


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cr.repair_conversations(none).count() == cr.repair_conversations(none, none).count() == cr.repaired_turns(none).count() == 0
