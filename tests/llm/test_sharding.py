"""Shards: every row once, sizes near equal, slots without gaps, whatever is frequent."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import sharding


def laws(rows, shards: int) -> None:
    sizes, slots = Counter({s: 0 for s in range(shards)}), defaultdict(list)
    for r in rows:
        assert r["size"] == len((r["record"]["text"] or "").encode()) + 1
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    fair, largest = sum(sizes.values()) / shards, max(r["size"] for r in rows)
    assert all(abs(s - fair) <= largest + 0.05 * fair for s in sizes.values()), sizes
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sizes_are_near_equal_with_a_hot_text_and_many_tiny_records(make_docs):
    rows = [(i, f"text number {i} " * (i % 40)) for i in range(4000)] + [(10_000 + i, "the same notice again") for i in range(3000)]
    rows += [(20_000 + i, None if i % 2 else "") for i in range(3000)] + [(None, "ü" * 3000)] * 2
    docs = make_docs(rows).withColumns({"shard": F.lit("clash"), "slot": F.lit("clash"), "key": F.lit("clash")})
    got = sharding.shard_records(docs).collect()
    laws(got, 16)
    key = lambda r: (r is None, r)
    assert sorted((tuple(r["record"]) for r in got), key=lambda r: [key(v) for v in r]) == sorted(
        (tuple(r) for r in docs.collect()), key=lambda r: [key(v) for v in r])


def test_equal_texts_share_a_shard_unless_they_fill_a_range(make_docs):
    rows = [(i, f"pair {i // 2} " * 20) for i in range(20_000)]
    homes = defaultdict(set)
    for r in sharding.shard_records(make_docs(rows), shards=4).collect():
        homes[r["record"]["text"]].add(r["shard"])
    assert sum(len(h) > 1 for h in homes.values()) == 0


@pytest.mark.parametrize("texts", [[], [None], ["a", "b" * 100_000, ""]])
def test_few_documents(make_docs, texts):
    got = sharding.shard_records(make_docs(list(enumerate(texts)))).collect()
    assert len(got) == len(texts) and all(0 <= r["shard"] < 16 for r in got)


def test_written_shards_hold_every_record(make_docs, spark, tmp_path):
    docs = make_docs([(i, "word " * (i % 9)) for i in range(500)])
    sharding.write_shards(docs, f"{tmp_path}/shards", shards=4)
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert stored.count() == 500 and stored.select("shard").distinct().count() == 4
