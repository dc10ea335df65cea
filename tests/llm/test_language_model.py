"""Language-model scores: counts by a plain loop, gradients by differences, and likelihood on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import language_model as lm


def slow_base(texts, training):
    counts = Counter(w for t in training for w in [*(t or "").encode().lower().split(), b""])
    room = sum(counts.values()) + len(counts) + 1
    for text in texts:
        words = [*(text or "").encode().lower().split(), b""]
        yield len(words), sum(counts[w] > 0 for w in words), sum(math.log10((counts[w] + 1) / room) for w in words)


def test_base_scores_equal_a_plain_count(make_docs, monkeypatch):
    monkeypatch.setattr(lm, "KNOWN_WORDS", 30)
    monkeypatch.setattr(lm, "NETWORK_WORDS", 12)
    rng = random.Random(1)
    texts = [" ".join(rng.choices([f"W{k * k % 97}" for k in range(200)], k=rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", "only\x1cnew é words", "w1 " * 30_000]
    training = make_docs([(i, t) for i, t in enumerate(texts[:100])])
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, texts[9])]
    got = lm.score_texts(make_docs(rows).withColumn("score", F.lit("clash")).withColumn("mark", F.lit(1)), training).collect()
    assert len(got) == len(rows)
    wanted = sorted(slow_base([t for _, t in rows], texts[:100]))
    found = sorted((r["n_tokens"], r["n_known"], r["base_score"]) for r in got)
    assert [f[:2] for f in found] == [w[:2] for w in wanted]
    assert [f[2] for f in found] == pytest.approx([w[2] for w in wanted])
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in got)


def test_no_training_text(make_docs):
    got = lm.score_texts(make_docs([(1, "a b"), (2, None)]), make_docs([])).collect()
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"]) for r in got) == [(1, 0, 0), (3, 0, 0)]
    assert lm.score_texts(make_docs([]), make_docs([(1, "a")])).count() == 0


def network():
    net = lm.Network.untrained(np.array([50.0, 30, 20, 10, 9, 8, 7, 6, 5, 4, 30]), 1)
    rng = np.random.default_rng(0)
    for name in ("to_class", "to_word"):
        setattr(net, name, rng.normal(0, 0.5, getattr(net, name).shape).astype(np.float32))
    return net


def test_untrained_network_gives_the_words_shares():
    weights = np.array([50.0, 30, 20, 10, 9, 8, 7, 6, 5, 4, 30])
    found = lm.Network.untrained(weights, 1).losses(np.ones((11, lm.HIDDEN), np.float32), np.arange(11))[0]
    assert np.exp(found) == pytest.approx(weights / weights.sum(), rel=1e-5)


def test_scores_do_not_depend_on_lanes_and_windows(monkeypatch):
    net = network()
    rng = np.random.default_rng(1)
    texts = [np.append(rng.integers(0, 11, size), 1).astype(np.int32) for size in (0, 5, 200, 33, 64, 1)]
    alone = [net.score([t])[0] for t in texts]
    monkeypatch.setattr(lm, "LANES", 2)
    assert net.score(texts) == pytest.approx(alone, rel=1e-4)
    state, total, before = np.zeros((1, lm.HIDDEN), np.float32), 0.0, 1
    for word in texts[2]:
        state = net.step(state, np.array([before]))[0]
        total += net.losses(state, np.array([word]))[0][0]
        before = word
    assert alone[2] == pytest.approx(total, rel=1e-4)


def test_rows_add_up_by_word_whether_frequent_or_rare():
    rng = np.random.default_rng(3)
    words = np.concatenate([np.full(100, 7), rng.integers(0, 50, 80), [59]]).astype(np.int32)
    rows, sums = rng.normal(size=(len(words), 6)), np.ones((60, 6))
    lm.add_by_word(sums, words, rows)
    assert sums == pytest.approx(1 + np.array([rows[words == w].sum(axis=0) for w in range(60)]))


def test_gradients_equal_differences():
    net = network()
    net = replace(net, **{n: getattr(net, n).astype(np.float64) for n in lm.WEIGHTS})
    rng = np.random.default_rng(2)
    inputs, targets, count = rng.integers(0, 11, (5, 4)), rng.integers(0, 11, (5, 4)), 18
    start = rng.normal(0, 0.5, (4, lm.HIDDEN))

    def loss(net):
        states = [start]
        for row in inputs:
            states.append(net.step(states[-1], row)[0])
        return -net.losses(np.concatenate(states[1:])[:count], targets.ravel()[:count])[0].sum()

    gradients = net.slopes(start, inputs, targets, count)[1]
    for name in lm.WEIGHTS:
        way = rng.normal(0, 1e-4, getattr(net, name).shape)
        more, less = (loss(replace(net, **{name: getattr(net, name) + sign * way})) for sign in (1, -1))
        assert (more - less) / 2 == pytest.approx((gradients[name] * way).sum(), rel=1e-3, abs=1e-8)


def test_network_learns_from_texts_besides_a_very_long_one(spark, make_docs):
    first = spark.range(1000).orderBy(F.xxhash64("id")).first()["id"]
    text = "up down left right " * 250
    training = make_docs([(i, "pad " * 1_600_000 if i == first else text) for i in range(1000) if i == first or i % 3 == 0])
    got = lm.score_texts(make_docs([(1, text)]), training).first()
    assert got["score"] > 0.2 * got["base_score"]


def test_network_beats_the_shares_on_held_out_documents(spark, sf001):
    got = lm.document_scores(spark, sf001).filter("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert got[2] > 100 and got[0] > got[1]
