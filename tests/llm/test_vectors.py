"""Nearest neighbours and near-duplicate vectors against brute force, on random made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import neighbours, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    """Scattered vectors, tight groups around some of them, and exact copies."""
    rng = np.random.default_rng(0)
    scattered = rng.standard_normal((3000, 32))
    groups = np.concatenate([scattered[k] + 0.1 * rng.standard_normal((60, 32)) for k in range(5)])
    return np.concatenate([scattered, groups, scattered[:1].repeat(50, axis=0)]).astype(np.float32)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit("clash")).withColumn("leaf", F.lit(1))


def odd_rows(width):
    return [(90_001, None, 1), (90_002, [0.0] * width, 1), (90_003, [float("nan")] * width, 1), (90_004, [None] * width, 1),
            (90_005, [], 1), (90_006, [float("inf")] + [1.0] * (width - 1), None), (90_007, [1.0] * (width + 1), 1), (90_020, [1.0], 1)]


def test_nearest_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 1000)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 100)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd_rows(32) + [(None, vectors[0].tolist(), 0)]
    got = {}
    for r in neighbours.nearest(frame(spark, rows), "id % 20 = 0").collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    exact = vectors.astype(np.float64)
    hits = 0
    assert set(got) == set(range(0, len(vectors), 20))
    for q, found in got.items():
        scores = exact @ exact[q]
        scores[q] = -np.inf
        wanted = np.lexsort((np.arange(len(scores)), -scores.round(9)))[:20]
        assert sorted(found) == list(range(1, 21))
        assert all(score == pytest.approx(scores[i], abs=1e-9) for i, score in found.values())
        hits += len({i for i, _ in found.values()} & set(wanted.tolist()))
    assert hits / (20 * len(got)) > 0.99


def test_few_candidates_are_all_returned(spark):
    rows = [(0, [1.0, 0.0], 1), (20, [1.0, 0.0], 1), (3, [0.5, 1.0], 1), (3, [0.5, 1.0], 1)]
    got = sorted((r["query_id"], r["rank"], r["vec_id"]) for r in neighbours.nearest(frame(spark, rows), "id % 20 = 0").collect())
    assert got == [(0, 1, 20), (0, 2, 3), (0, 3, 3), (20, 1, 0), (20, 2, 3), (20, 3, 3)]
    assert neighbours.nearest(frame(spark, []), "id % 20 = 0").count() == 0
    assert neighbours.nearest(frame(spark, odd_rows(2)[:6]), "id % 20 = 0").count() == 0


@pytest.mark.parametrize("block", [2000, 40])
def test_links_and_groups_equal_brute_force(spark, vectors, block, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_dedup, "LEAF_ROWS", 300)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd_rows(32) + [(None, vectors[0].tolist(), 0)]
    got = vector_dedup.near_vectors(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    found = {r["id"]: (r["n_links"], r["component"]) for r in got}
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(unit))
    for _ in range(20):
        label = np.minimum(label, np.where(linked, label[None, :], len(unit)).min(axis=1))
    assert {i: found[i] for i in range(len(unit))} == {i: (int(linked[i].sum()), int(label[i])) for i in range(len(unit))}
    assert all(found[i] == (0, i) for i in (*range(90_001, 90_008), 90_020)) and found[None] == (0, None)


def test_no_vectors(spark):
    assert vector_dedup.near_vectors(frame(spark, [])).count() == 0
    assert [tuple(r) for r in vector_dedup.near_vectors(frame(spark, odd_rows(4)[:1])).collect()] == [(90_001, 0, 90_001)]
