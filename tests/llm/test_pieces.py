"""SentencePiece ids against the library, with chunks of all sizes, and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnrisk.llm import pieces

sentencepiece = pytest.importorskip("sentencepiece")
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=PATH)
with open(PATH, "rb") as file:
    OWN = pieces.PieceCoder(file.read())

PARTS = ["the", " ", "  ", "    ", "ing", "aaaa", "é", "中文", "\n", "\t", "😀", "1234", "<s>", "<0x41>", "tion", ".", "...", "xy", "▁", "ß"]
TEXTS = st.one_of(st.lists(st.sampled_from(PARTS), max_size=30).map("".join), st.text(max_size=30))


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_ids_equal_the_library_and_decode_to_the_text(text):
    text = text.encode("utf-8", "ignore").decode().replace("\0", "")
    assert OWN.encode(text).tolist() == LIBRARY.encode(text)
    assert OWN.decode(OWN.encode(text)) == text.replace("▁", " ")


def in_chunks(text, size):
    """Ids of a text by way of the chunks' matrices."""
    text = "▁" + text.replace(" ", "▁")
    starts = list(range(0, len(text), size))
    ends = [min(s + size, len(text)) for s in starts]
    matrices = [OWN.transfer(text, a, b, a == 0, b == len(text)) for a, b in zip(starts, ends, strict=True)]
    ahead = [OWN.states(text, b)[k][1] for b, k in zip(ends, pieces.settle(matrices), strict=False)]
    skip, more = [0, *ahead], [*ahead, 0]
    return b"".join(OWN.encode_escaped(text[a + s:b + m]) for a, b, s, m in zip(starts, ends, skip, more, strict=True))


@settings(max_examples=300, deadline=None)
@given(TEXTS.filter(bool), TEXTS, st.integers(17, 60))
def test_chunks_cut_anywhere_give_the_same_ids(text, rest, size):
    text = (text + rest * 3 + text).encode("utf-8", "ignore").decode().replace("\0", "")
    assert np.frombuffer(in_chunks(text, size), np.int32).tolist() == LIBRARY.encode(text)


def test_unbroken_text_in_chunks():
    rng = random.Random(2)
    for _ in range(20):
        text = "".join(rng.choices(["ab", "tion", "er", "in", "a", "Q", "="], k=200))
        assert np.frombuffer(in_chunks(text, 100), np.int32).tolist() == LIBRARY.encode(text)


def test_rows(make_docs):
    long = "One more unbrokenlineoftext " * 900
    texts = ["the cat", "the cat", None, "", long, long, "x" * 5000, "é😀" * 1500, "y " * 600]
    docs = make_docs([(i % 7 or None, t) for i, t in enumerate(texts)]).withColumn("pieces", F.lit("clash"))
    coded = pieces.encode(docs, PATH, chunk_chars=1000)
    got = sorted((str(r["id"]), r["pieces"]) for r in coded.collect())
    assert got == sorted((str(i % 7 or None), LIBRARY.encode(t or "")) for i, t in enumerate(texts))
    assert sorted(r["text"] for r in pieces.decode(coded, PATH).collect()) == sorted(t or "" for t in texts)
    assert pieces.encode(make_docs([]), PATH).count() == 0


def test_every_document_is_restored(spark, sf001):
    got = pieces.encoded_documents(spark, sf001)
    assert got.filter("not lossless").count() == 0
    ids = {r["doc_id"]: r["pieces"] for r in got.collect()}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").filter("doc_id % 5 = 0").collect():
        assert ids[r["doc_id"]] == LIBRARY.encode(r["text"] or "")
