"""From raw documents to encoded training text, in stages.

Each stage takes the documents that the one before has kept and returns those it keeps, with
the same columns; the last returns the encoded documents. Stages are written as Parquet and
read again, so a lost executor costs no earlier stage, and each can be looked at by itself.

In every stage a null text is an empty one, a null id an id like any other, and columns besides
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` pass through unchanged, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import language_id, line_dedup, mixing, pieces, simhash
from txnrisk.llm.common import read_documents
from txnrisk.session import new_run_folder

#: Shorter lines, such as numbered headings and list items, are cut from training texts only if they repeat exactly.
NEAR_LINE_CHARS = 20

#: Passes over small sources in the training mixture.
MAX_PASSES = 2.0

PIECE_MODEL = "piece_bpe_32k.model"


def packed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Each row as one column ``row``, and the columns an operator reads: none of its own can clash with the row's."""
    return docs.select(F.struct(*docs.columns).alias("row"), *columns)


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The rows that :func:`packed` has packed, with some columns ``changed``."""
    return rows.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language: those without a letter go. A missing language label is filled in."""
    found = language_id.identify(packed(docs, "text"), language_id.prototypes(docs), "row").filter(F.col("lang_pred") != language_id.UNDETERMINED)
    return unpacked(found.withColumnRenamed("id", "row"), docs, lang=F.coalesce("row.lang", "lang_pred"))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus; a document with no other line goes.

    Rows equal in id and text count as one document: what one keeps, the others keep.
    """
    left = line_dedup.dedup_lines(packed(docs, "doc_id", "text"), near_min_chars=NEAR_LINE_CHARS).filter("removed_lines = 0 or text rlike '\\\\S'")
    return unpacked(left, docs, text=F.col("text"), n_chars=F.char_length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the first by id, then by a hash of its text.

    A document without an id stays only if no other of its group has one.
    """
    identity = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("mark"))
    rows = packed(docs, identity.alias("key"), "text")
    groups = simhash.near_duplicates(rows, "key", "text", shingle_words=simhash.SHINGLE_WORDS, max_bits=simhash.MAX_BITS)
    first = groups.filter("id = component").select(F.col("id").alias("key")).distinct()
    return unpacked(rows.join(first, "key", "left_semi").dropDuplicates(["key"]), docs)


def training_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, and those of small sources again, by the sources' weights, in training order.

    Rows equal in id and text are repeated alike.
    """
    mixed = mixing.mix(packed(docs, "doc_id", "source", "text"), max_passes=MAX_PASSES)
    return unpacked(mixed.orderBy("position"), docs)


def encoded_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, repeated ones included; the environment variable ``TOKENIZER_DIR`` names the model's folder."""
    return pieces.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("language_id", known_language),
    ("line_dedup", new_lines),
    ("simhash_dedup", distinct_documents),
    ("source_mixing", training_mixture),
    ("piece_encoding", encoded_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; results lie below the session's shared folder."""
    docs, folder = read_documents(spark, sf_dir), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
