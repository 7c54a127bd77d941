"""The tree of conversation beginnings against a brute-force version.

All conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

from clickpath.llm import prefix_tree as module
from clickpath.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, prefix long"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = {}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below)
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        found[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(ids),
            sum(len(n) == len(node) + 1 for n in below),
            leaves,
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return found


def tree(found) -> dict[tuple[int, int], tuple]:
    rows = [tuple(r) for r in found.collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2:] for r in rows}


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "CHUNK", 7)
    pick = random.Random(4)
    texts = ["", "a", "b c", "a b  c\nd", "é 日本"]
    conversations = {
        i: [(pick.choice(["user", "user", ""]), pick.choice(texts)) for _ in range(pick.randint(0, 6))]
        for i in pick.sample(range(1000), 120)
    }
    conversations[5] = [("user", "a")] * 60
    # Turn numbers start at null and have gaps; empty roles and texts are null now and then.
    rows = [
        (i, 3 * n if n else None, pick.choice([role, role or None]), pick.choice([text, text or None]), "x", 1)
        for i, turns in conversations.items()
        for n, (role, text) in enumerate(turns)
    ]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*conversations, None]], "conv_id long")
    assert tree(prefix_tree(turns, ids)) == brute_force(conversations)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, 0, "user", "a b", None, None)] * 2 + [(None, 0, "user", "a b", None, None)]
    assert tree(prefix_tree(spark.createDataFrame(rows, SCHEMA))) == brute_force({1: [("user", "a b")] * 2})


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
