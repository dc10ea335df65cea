"""The trie of conversation openings against one built turn by turn. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
from random import Random

import numpy as np
import pytest

from txnrisk.llm import prefix_trie

CONVERSATIONS = "conv_id long, turn long, role string, text string, depth string, a string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
                   len(leaves), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("nodes", [1 << 16, 5])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, nodes):
    monkeypatch.setattr(prefix_trie, "SHARD_NODES", nodes)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 7)
    monkeypatch.setattr(prefix_trie, "isqrt", lambda n: 1)
    pick = Random(nodes)
    rows, conversations = [], {}
    for conv in range(300):
        turns = [(pick.choice(["user", None]), pick.choice(["a", "bb", None, "ç\U0001f600é"])) for _ in range(pick.choice([0, 1, 2, 3, 3, 5]))]
        if conv % 3 == 0:  # a third of all conversations are alike
            turns = [("user", "bb"), ("user", "a")]
        conversations[conv] = [(r or "", t or "") for r, t in turns]
        rows += [(conv, None if i == 0 else i, r, t, "clash", "clash") for i, (r, t) in enumerate(turns)]
    long = [("user", f"turn {i}") for i in range(200)]
    for conv in (1000, 1001, 1002):
        conversations[conv] = long[: 200 - conv % 2]
        rows += [(conv, i, r, t, "clash", "clash") for i, (r, t) in enumerate(conversations[conv])]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, CONVERSATIONS), ids).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(conversations)


def test_tables_without_sharing(spark):
    one = spark.createDataFrame([(5, 1, "user", "x" * 1_000_000, "", ""), (5, 1, "user", "y", "", ""), (None, 1, "user", "z", "", "")], CONVERSATIONS)
    got = {tuple(r) for r in prefix_trie.prefix_trie(one).collect()}
    assert got == expected({5: [("user", "x" * 1_000_000), ("user", "y")]})
    assert prefix_trie.prefix_trie(one.limit(0)).count() == 0


def test_closes_of_random_parentheses():
    pick = np.random.default_rng(1)
    for size in (1, 70, 5000):
        steps, depth = [], 0
        while len(steps) < 2 * size:
            up = depth == 0 or (pick.random() < 0.55 and len(steps) + depth < 2 * size)
            steps.append(1 if up else -1)
            depth += steps[-1]
        steps += [-1] * depth
        stack, close = [], {}
        for i, s in enumerate(steps):
            if s > 0:
                stack.append(i)
            else:
                close[stack.pop()] = i
        opens = np.array(sorted(close))
        assert prefix_trie.find_closes(np.cumsum(steps), opens).tolist() == [close[o] for o in opens]
