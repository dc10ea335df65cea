"""SimHash fingerprints and near-duplicate groups against plain loops over made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from txnrisk.llm import simhash
from txnrisk.llm.components import connected_components, spanning_links


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [words[i:i + 4] for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[a] > label[b] and linked(a, b):
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b  c\td", "É É é " * 200, "w x y z " * 3000])
def test_fingerprint_is_the_majority_of_each_bit(text):
    assert simhash.fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("max_bits", [2, 4, 5])
def test_grid_finds_every_pair_within_the_distance(max_bits):
    rng = random.Random(5)
    marks = [rng.getrandbits(64) for _ in range(40)]
    for m in list(marks):
        for bits in range(1, max_bits + 1):
            marks.append(m ^ sum(1 << b for b in rng.sample(range(64), bits)))
    marks = np.unique(np.array(marks, dtype=np.uint64))
    cells, owners = simhash.grid_cells(marks, max_bits)
    order = np.argsort(cells, kind="stable")
    found = set()
    for a, b in simhash.near_pairs(cells[order], marks[owners[order]], max_bits):
        found |= {frozenset(p) for p in zip(a.tolist(), b.tolist(), strict=True)}
    wanted = {frozenset((a, b)) for a in marks.tolist() for b in marks.tolist()
              if a < b and (a ^ b).bit_count() <= max_bits}
    assert found == wanted


def test_near_copies_share_a_group_and_others_do_not(spark, make_docs):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + i, t) for i, t in enumerate(texts[:4])] + [(200 + i, t + " end") for i, t in enumerate(texts[:6])]
    rows += [(300, None), (301, ""), (302, " \n "), (303, "One"), (303, "One"), (None, "one"), (304, texts[0] * 40)]
    got = simhash.near_duplicates(make_docs(rows).withColumn("bits", F.lit("clash")).withColumn("component", F.lit(1)))
    got = got.collect()
    assert len(got) == len(rows)
    marks = {i: slow_fingerprint(t) for i, t in rows if i is not None}
    groups = slow_components(sorted(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    assert {(r["id"], r["bits"] % 2**64, r["component"]) for r in got if r["id"] is not None} == {
        (i, marks[i], groups[i]) for i in marks}
    assert [r["component"] for r in got if r["id"] is None] == [303]


def test_no_rows_give_no_groups(make_docs):
    assert simhash.near_duplicates(make_docs([])).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(1001, 1200)]
    links = chain + star + [(5000, 5000)]
    names = list(range(61))
    rng.shuffle(names)
    links = [(names[a] if a < 61 else a, names[b] if b < 61 else b) for a, b in links]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 1000 for i in range(1000, 1200)}
    a, b = spanning_links(*np.array(links).T)
    assert dict(zip(a.tolist(), b.tolist(), strict=True)) == {k: v for k, v in got.items() if k != v}
