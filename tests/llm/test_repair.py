"""Conversation repair against an exhaustive search over edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
from functools import cache
from random import Random

import pytest

from txnrisk.llm import repair

CONVERSATIONS = "conv_id long, turn long, role string, text string, place string, block string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def expected(turns: list[tuple]) -> dict:
    """The report of one conversation's turns, in order, from a search over all edits."""
    faults, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not bare else "d" if (role, text) in seen else "" if bare[-1] in ".!?" else "t")
        seen.add((role, text))

    @cache
    def best(i: int, before: str, inserts: int) -> tuple:
        """Cost, initials and repaired lines of the cheapest, then ASCII-least way on."""
        ways = [(0, "", ())] if i == len(turns) and before in ("", "a") else []
        new = [r for r in ("user", "assistant") if r[0] in FOLLOWS[before]]
        if inserts < 3:
            for role in new:
                cost, letters, lines = best(i, role[0], inserts + 1)
                ways.append((cost + 2, "I" + letters, (f"{role}:", *lines)))
        if i < len(turns):
            _, role, text = turns[i]
            cost, letters, lines = best(i + 1, before, 0)
            ways.append((cost + 3, "D" + letters, lines))
            if faults[i] not in ("b", "d"):
                broken = faults[i] == "t"
                if role[:1] and role[:1] in FOLLOWS[before]:
                    cost, letters, lines = best(i + 1, role[:1], 0)
                    ways.append((cost + broken, "K" + letters, (f"{role}:{text}", *lines)))
                for other in new:
                    cost, letters, lines = best(i + 1, other[0], 0)
                    ways.append((cost + broken + 2, "R" + letters, (f"{other}:{text}", *lines)))
        return min(ways, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    numbers = {t for t, _, _ in turns if t is not None}
    roles = [r[:1] for _, r, _ in turns]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": faults.count("b"), "duplicate": faults.count("d"),
            "truncated": faults.count("t"), "illegal": sum((a, b) not in {("s", "u"), ("u", "a"), ("a", "u")} for a, b in zip(roles, roles[1:], strict=False)),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def random_rows(seed: int, conversations: int, longest: int) -> list[tuple]:
    pick = Random(seed)
    rows = []
    for conv in range(conversations):
        for _ in range(pick.randint(1, longest)):
            rows.append((conv, pick.choice([None, *range(9)]), pick.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                         pick.choice(["Well.", "Yes!", "And then", " \t\n", "", None, "Why? \n", "ünd so", "One more."]), "clash", "clash"))
    return rows


@pytest.mark.parametrize(("smallest_block", "longest"), [(64, 7), (2, 12)])
def test_report_equals_an_exhaustive_search(spark, monkeypatch, smallest_block, longest):
    monkeypatch.setattr(repair, "MIN_BLOCK", smallest_block)
    monkeypatch.setattr(repair, "isqrt", lambda n: 1)
    rows = random_rows(smallest_block, 120, longest)
    got = {r["conv_id"]: r.asDict() for r in repair.repair_report(spark.createDataFrame(rows, CONVERSATIONS)).collect()}
    for conv in range(120):
        turns = sorted(((t, r or "", x or "") for c, t, r, x, *_ in rows if c == conv), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        assert got[conv] == {"conv_id": conv, **expected(turns)}, turns


def test_a_very_long_conversation_is_cut_into_blocks(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "", "") for i in range(9001)] + [(8, 0, "system", "x" * 2_000_000, "", "")]
    edits = repair.repair(spark.createDataFrame(rows, CONVERSATIONS)).collect()
    steps = "".join(e["edit"] for e in sorted(edits, key=lambda e: (e["place"], e["step"])))
    # A trailing user turn needs an answer; a system turn alone is deleted, its text being cut off.
    assert steps == "K" * 9000 + "K" + "I" + "D"


def test_lost_and_unnamed_conversations(spark):
    rows = spark.createDataFrame([(None, 1, "user", "Hi.", "", ""), (3, None, "user", "Hi.", "", "")], CONVERSATIONS)
    ids = spark.createDataFrame([(3,), (4,), (4,)], "conv_id long")
    got = {r["conv_id"]: r.asDict() for r in repair.repair_report(rows, ids).collect()}
    assert got.keys() == {3, 4} and got[3]["audit"] == "KI" and got[4] == {"conv_id": 4, **expected([])}
    assert repair.repair(rows.limit(0)).count() == repair.repair_report(rows.limit(0)).count() == 0
