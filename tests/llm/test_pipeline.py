"""The corpus pipeline on made-up documents and on the smallest table."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_once(spark, make_docs, tmp_path):
    clean = [(i, f"document {i} tells of {'abcdefghij'[i % 10] * 3} and {i * i} other things in its own words", "en", f"s{i % 2}") for i in range(40)]
    dirty = [(100, clean[0][1], "en", "s0"), (101, "12 34", None, None), (102, None, None, None), (103, clean[1][1] + "\nand a line of its own", None, "s1")]
    docs = make_docs(clean + dirty)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = docs
    assert {r["doc_id"] for r in seen["language_id"].collect()} == {*range(40), 100, 103}
    lines = {r["doc_id"]: r for r in seen["line_dedup"].collect()}
    assert set(lines) == {*range(40), 103} and lines[103]["text"] == "and a line of its own" and lines[103]["n_chars"] == 21
    assert {r["doc_id"] for r in seen["source_mixing"].collect()} == set(lines)
    assert seen["source_mixing"].columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert docs.filter("lossless").count() == docs.count() > 0


def test_run_covers_the_table_and_no_rows(spark, sf001, make_docs):
    assert corpus_pipeline.run(spark, sf001).filter("n_pieces > 0").count() > 500
    docs = make_docs([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_one_near_copy_stays_whatever_the_ids_and_columns_are(spark, make_docs):
    text = " ".join(f"word{i}" for i in range(400))
    other = " ".join(f"term{i * 7}" for i in range(300))
    docs = make_docs([(7, text), (7, text + " more"), (7, other), (None, text + " again"), (None, "a text without id " * 9), (None, "a text without id " * 9)])
    clash = dict.fromkeys(("text_hash", "pass", "position", "removed_lines", "row", "key", "id", "mark"), F.lit("mine"))
    docs = docs.withColumns({**clash, "lang": F.lit("en")})
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"].split()[0]) for r in kept.collect()) == [(0, "a"), (7, "term0"), (7, "word0")]
    for stage in (corpus_pipeline.known_language, corpus_pipeline.new_lines, corpus_pipeline.distinct_documents, corpus_pipeline.training_mixture):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns and {r[c] for r in out.collect() for c in clash} == {"mine"}


def test_mixture_is_in_training_order(spark, make_docs):
    docs = make_docs([(i, f"one of the long source {i}", "en", "long") for i in range(600)] + [(1000 + i, "short one", "en", "short") for i in range(60)])
    got = [r["doc_id"] for r in corpus_pipeline.training_mixture(spark, docs, "").collect()]
    places = [i for i, d in enumerate(got) if d >= 1000]
    # The short source is used twice: a whole pass comes before the next, and other documents stand between.
    assert len({got[i] for i in places[:60]}) == len({got[i] for i in places[60:]}) == 60
    assert sum(b - a > 1 for a, b in zip(places, places[1:], strict=False)) > 5
