"""Line dedup against a loop over all pairs of lines, on made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import line_dedup


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k + 1:] == b[k:] or a[k:] == b[k + 1:]


def slow(rows, min_chars):
    """Texts after the removal of each line that equals an earlier one or is one edit away from it."""
    seen, out = [], {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            blank = not line.strip(" ")
            if blank or not any(line == s or min(len(line), len(s)) >= min_chars and one_edit(line, s) for s in seen):
                kept.append(line)
            if not blank:
                seen.append(line)  # removed lines still count as earlier lines
        out[i] = None if text is None else "\n".join(kept)
    return out


def mutate(rng, line):
    k = rng.randrange(len(line))
    return rng.choice([line[:k] + line[k + 1:], line[:k] + "é" + line[k:], line[:k] + "#" + line[k + 1:]])


@pytest.mark.parametrize("min_chars", [1, 20])
def test_removes_what_the_slow_search_removes(make_docs, min_chars):
    rng = random.Random(4)
    pool = ["".join(rng.choices("ab c😀d", k=rng.randint(1, 45))) + "." for _ in range(60)] + ["aaaaaaaaaaaaaaaaaaaaaaaa", "", "  "]
    pool += ["".join(rng.choices("ab", k=k)) for k in range(1, 19)]
    pool += [mutate(rng, x) for x in pool[:60] for _ in range(2) if len(x) > 3]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 9)))) for i in range(70)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "end\n"), (104, "x" * 3000), (105, "x" * 1500 + "y" + "x" * 1499)]
    for k in range(0, 64, 9):
        line = "".join(rng.choices("abcdefgh", k=64))
        pair = [line, line[:k] + line[k + 1:]]
        rows += [(200 + 2 * k + i, x) for i, x in enumerate(pair if k % 2 else pair[::-1])]
    docs = make_docs(rows).withColumn("words", F.lit("clash")).withColumn("row", F.lit(1))
    got = line_dedup.dedup_lines(docs, near_min_chars=min_chars)
    assert got.columns == [*docs.columns, "removed_lines"]
    got = got.collect()
    assert {r["doc_id"]: r["text"] for r in got} == slow(rows, min_chars) and len(got) == len(rows)
    assert all(r["removed_lines"] == (r2 or "").count("\n") - (r["text"] or "").count("\n") or not r["text"]
               for r, r2 in ((r, dict(rows)[r["doc_id"]]) for r in got))


def test_repeated_rows_and_null_ids(make_docs):
    docs = make_docs([(1, "one\ntwo"), (1, "one\ntwo"), (1, "two\nthree"), (None, "one\nfour"), (2, "four\nfive")])
    got = sorted((str(r["doc_id"]), r["text"]) for r in line_dedup.dedup_lines(docs).collect())
    assert [t for i, t in got if i == "None"] == ["one\nfour"]
    assert [t for i, t in got if i == "2"] == ["five"]
    first, second, third = (t for i, t in got if i == "1")
    assert sorted((first, second, third)) in (["three", "two", "two"], ["", "", "two\nthree"])
    assert line_dedup.dedup_lines(make_docs([])).count() == 0


def test_main_path_has_no_python(make_docs):
    plan = line_dedup.dedup_lines(make_docs([(1, "a"), (2, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
