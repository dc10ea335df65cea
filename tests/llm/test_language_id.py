"""Language identification: profiles by a plain loop, odd rows, and accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from txnrisk.llm import language_id as lid


def test_profile_is_the_sum_of_bound_letter_vectors():
    first, second, third = lid.letter_vectors()
    text = "Ab, éa!"
    symbols = [0, *(int(lid.symbol_table()[ord(c)]) for c in "ab"), 0, *(int(lid.symbol_table()[ord(c)]) for c in "éa"), 0]
    slow = sum(first[a].astype(int) * second[b] * third[c] for a, b, c in zip(symbols, symbols[1:], symbols[2:], strict=False))
    assert (lid.bundle(lid.grams(text)) == slow).all()
    assert not len(lid.grams("12 ?!")) and not len(lid.grams(None)) and not len(lid.grams(""))


def test_latin_letters_have_symbols_of_their_own():
    letters = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
    assert len({int(lid.symbol_table()[ord(c)]) for c in letters}) == len(letters)


def test_odd_rows_have_defined_results(make_docs):
    docs = make_docs([(1, "the cat and the dog", "en", "a"), (2, "der hund und die katze", "de", "a"), (3, None, "en", None),
                      (4, "", None, None), (5, "123 456", "en", "a"), (None, "the dog", None, None), (1, "the cat and the dog", "en", "a"),
                      (6, "the cat " * 100_000, None, None)]).withColumn("score", F.lit("clash"))
    known = lid.prototypes(docs)
    assert set(known) == {"en", "de"} and all(abs(np.linalg.norm(v) - 1) < 1e-9 for v in known.values())
    got = lid.identify(docs, known).collect()
    assert sorted((str(r["id"]), r["lang_pred"]) for r in got) == [
        ("1", "en"), ("1", "en"), ("2", "de"), ("3", "und"), ("4", "und"), ("5", "und"), ("6", "en"), ("None", "en")]
    assert all(0 <= r["score"] <= 1 for r in got)
    assert lid.prototypes(make_docs([])) == {}
    assert {r["lang_pred"] for r in lid.identify(docs, {}).collect()} == {"und"}


def test_held_out_documents_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    scored = lid.predicted_languages(spark, sf001).join(docs, "doc_id").filter("held_out")
    assert scored.selectExpr("avg(cast(lang = lang_pred as int))").first()[0] > 0.97
