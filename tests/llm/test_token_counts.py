"""Token counts of whole texts and of all their prefixes, against the library that the vocabulary is made for."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnrisk.llm import token_counts

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = tokenizers.Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as file:
    OWN = token_counts.PrefixCounter(file.read())

PARTS = ["a", "the", "ing", "'s", "'re", "'", "!", "Σ", "É", "é", "1", "23", " ", "\n", "\x1c", "　", "中文",
         "<|endoftext|>", "<|end", "😀", "ß", "İ", "tion", "_", "²", "x" * 40, "aaaa"]


def library_count(text):
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.lists(st.sampled_from(PARTS), max_size=14).map("".join), st.text(max_size=20)), st.integers(0, 12))
def test_counts_of_texts_and_prefixes_equal_the_library(text, budget):
    text = text.encode("utf-8", "ignore").decode()
    assert OWN.count(text) == library_count(text)
    seen = "".join(OWN.normal(plain) + special for plain, special in OWN.segments(text))
    counts = [library_count(seen[:k]) for k in range(len(seen) + 1)]
    assert OWN.prefix_counts(text).tolist() == counts
    assert OWN.longest_within(text, budget) == max(k for k, n in enumerate(counts) if n <= budget)


def test_odd_rows(make_docs):
    long = "lorem ipsum " * 50_000
    rows = [(1, "the cat"), (1, "the cat"), (2, None), (3, ""), (None, "<|endoftext|>"), (4, long), (5, "z" * 50_000)]
    docs = make_docs(rows).withColumn("n_tokens", F.lit("clash"))
    got = sorted(((r["id"] or 0, r["n_tokens"], r["cut_chars"]) for r in token_counts.count_tokens(docs, PATH).collect()), key=str)
    assert [(i, n) for i, n, _ in got] == sorted(((i or 0, library_count(t or "")) for i, t in rows), key=str)
    cuts = {i: cut for i, _, cut in got}
    assert cuts[1] is None and library_count(long[:cuts[4]]) <= 2048 < library_count(long[:cuts[4] + 2])
    tables = {r["id"]: r["tokens"] for r in token_counts.prefix_counts(make_docs(rows[1:5]), PATH).collect()}
    assert tables == {1: OWN.prefix_counts("the cat").tolist(), 2: [0], 3: [0], None: OWN.prefix_counts("<|endoftext|>").tolist()}
    assert token_counts.count_tokens(make_docs([]), PATH).count() == 0


def test_every_document_has_the_library_count(spark, sf001):
    got = {r["doc_id"]: r for r in token_counts.document_token_counts(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        row, count = got[r["doc_id"]], library_count(r["text"] or "")
        assert (row["n_tokens"], row["over_limit"], row["n_bytes"]) == (count, count > 2048, len((r["text"] or "").encode()))
