"""Source mixing: weights by their definition, and the dealt documents against the plan."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import mixing


def test_power_meets_the_limit_or_the_entropy():
    tokens = [1000, 100, 10, 0]
    power = mixing.find_power(tokens, None, 4.0, None)
    passes = mixing.passes_of(tokens, mixing.tempered(tokens, power), None)
    assert passes[0] == pytest.approx(1) and max(passes) == pytest.approx(4) and passes[3] == 1
    power = mixing.find_power(tokens, None, 4.0, 1.2)
    assert mixing.entropy(mixing.tempered(tokens, power)) == pytest.approx(1.2)
    assert mixing.find_power([5, 5], None, 4.0, None) == 0
    assert mixing.find_power(tokens, 2220, 1.0, None) == 1  # out of reach: the sources' own shares


def documents(make_docs, spark):
    rows = [(i, "w " * (i % 7 + 1), "en", "big") for i in range(3000)] + [(10_000 + i, "a b c", "en", "small") for i in range(300)]
    rows += [(20_000 + i, "a b", "en", None) for i in range(40)] + [(30_000, None, None, "empty"), (None, "", None, "empty")]
    return make_docs(rows).withColumn("pass", F.lit("clash")).withColumn("tokens", F.lit("clash"))


def test_every_document_is_used_and_small_sources_repeat(make_docs, spark):
    docs = documents(make_docs, spark)
    got = mixing.mix(docs).collect()
    copies = Counter(r["doc_id"] for r in got)
    assert len(copies) == 3342 and {copies[i] for i in range(3000)} == {1}
    assert {copies[20_000 + i] for i in range(40)} == {4} and copies[30_000] == copies[None] == 1
    small = sum(copies[10_000 + i] for i in range(300)) / 300
    tokens = [sum(i % 7 + 1 for i in range(3000)), 900, 80]
    power = mixing.find_power(tokens, None, 4.0, None)
    assert small == pytest.approx(mixing.passes_of(tokens, mixing.tempered(tokens, power), None)[1], abs=0.01)
    assert all(0 <= r["position"] <= 1 for r in got) and set(got[0].asDict()) == {*docs.columns, "position"}


def test_budget_is_met_within_a_document_per_source(make_docs, spark):
    got = mixing.mix(documents(make_docs, spark), budget=5000).collect()
    assert sum(len((r["text"] or "").split()) for r in got) == pytest.approx(5000, abs=14)
    assert mixing.mix(make_docs([])).count() == 0


def test_repeated_rows_are_dealt_alike(make_docs):
    got = mixing.mix(make_docs([(1, "a b", "en", "x")] * 3 + [(2, "a b c d", "en", "x")]), budget=5).collect()
    assert Counter(r["doc_id"] for r in got)[1] in (0, 3)


def test_mixture_equals_a_plain_search_for_the_flattest_weights(make_docs):
    budget, most = 2000, 4
    sizes = {"big": 1000, "middle": 100, "small": 10}
    docs = make_docs([(1000 * k + i, "a b c d e", "en", s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)])
    got = mixing.mix(docs, budget=budget, max_passes=most).orderBy("position").collect()

    def shares(power):
        raised = {s: n**power for s, n in sizes.items()}
        return {s: r / sum(raised.values()) for s, r in raised.items()}

    weights = next(w for w in (shares(k / 10_000) for k in range(10_001)) if all(budget * w[s] <= most * 5 * n for s, n in sizes.items()))
    for source, documents in sizes.items():
        copies = Counter(r["doc_id"] for r in got if r["source"] == source)
        assert sum(copies.values()) == pytest.approx(budget * weights[source] / 5, abs=1.1)
        # No document is used twice before all others have been used once.
        assert max(copies.values()) - (min(copies.values()) if len(copies) == documents else 0) <= 1
    # Each source reaches to the end of the order, also one that is used only in part; some eight of its blocks are.
    for source in sizes:
        places = [r["position"] for r in got if r["source"] == source]
        assert 0 <= min(places) < 0.5 and 0.85 < max(places) <= 1
