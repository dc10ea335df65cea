"""Language identification with hyperdimensional letter profiles.

Each letter has a fixed random vector of +1 and -1. An n-gram's vector is the product
of its letters' vectors, each rotated by its place; a text's profile is the sum of its
n-gram vectors, and a language's prototype is the sum over its training texts. A text
gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.common import fold_of, read_documents, text_rows

UNDETERMINED = "und"
DIMENSIONS = 1024
SEED = 20

#: Letters are folded to this many symbols by code point; the Latin letters of
#: European languages stay apart. Symbol 0 stands for anything between words.
SYMBOLS = 81

#: Test documents of the job: those in fold 2 of 4.
FOLDS, HELD_OUT_FOLD = 4, 2

#: N-grams that a task gathers for a language before it adds them to the prototype.
GRAM_BUFFER = 2_000_000


@functools.cache
def symbol_table() -> np.ndarray:
    """Symbol of each Unicode code point: 0 for all but letters."""
    table = np.zeros(0x110000, dtype=np.uint8)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    table[letters] = 1 + letters % (SYMBOLS - 1)
    return table


@functools.cache
def letter_vectors(dimensions: int = DIMENSIONS) -> tuple[np.ndarray, ...]:
    """The symbols' random vectors, rotated for the first, second and third place of an n-gram."""
    base = np.random.default_rng(SEED).choice(np.array([-1, 1], dtype=np.int8), (SYMBOLS, dimensions))
    return tuple(np.roll(base, turn, axis=1) for turn in (2, 1, 0))


def grams(text: str | None) -> np.ndarray:
    """Codes of the three-letter n-grams of a text, word edges included; none if it has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    symbols = np.concatenate([[0], symbol_table()[points], [0]]).astype(np.int32)
    symbols = symbols[np.concatenate([[True], (symbols[1:] != 0) | (symbols[:-1] != 0)])]
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def bundle(codes: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Sum of the n-grams' vectors: each distinct n-gram is bound once and weighted by its count."""
    kinds, counts = np.unique(codes, return_counts=True)
    first, second, third = letter_vectors(dimensions)
    total = np.zeros(dimensions)
    for start in range(0, len(kinds), 4096):
        k = kinds[start:start + 4096]
        bound = first[k // SYMBOLS**2] * second[k // SYMBOLS % SYMBOLS] * third[k % SYMBOLS]
        total += counts[start:start + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit prototype of each language in the labelled texts; texts without a label or a letter teach nothing.

    A task sends one vector per language it met, and Spark adds them up, so the driver
    receives one vector per language.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        held: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}

        def add(lang: str) -> None:
            sums[lang] = sums.get(lang, 0) + bundle(np.concatenate(held.pop(lang)))
            sizes[lang] = 0

        for batch in text_rows(batches):
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = grams(text)
                if len(found):
                    held.setdefault(lang, []).append(found)
                    sizes[lang] = sizes.get(lang, 0) + len(found)
                    if sizes[lang] > GRAM_BUFFER:
                        add(lang)
        for lang in list(held):
            add(lang)
        if sums:
            vectors = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), vectors], names=["lang", "vector"])

    parts = (docs.select(F.col(text_col), F.col(lang_col).cast("string")).filter(F.col(lang_col).isNotNull())
             .mapInArrow(gather, "lang string, vector array<double>"))
    summed = (parts.select("lang", F.posexplode("vector").alias("place", "value"))
              .groupBy("lang", "place").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector")))
    found = {r["lang"]: np.array([x["value"] for x in r["vector"]]) for r in summed.collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if v.any()}


def identify(docs: DataFrame, languages: dict[str, np.ndarray], id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """The columns of ``docs``' id plus ``lang_pred`` and ``score`` (cosine, 0 to 1) for each row.

    A null text, or one without a letter, gets ``und`` with score 0, and so does every text
    when there are no prototypes. Between equal languages the first by name wins.
    """
    names = sorted(languages)
    table = np.array([languages[n] for n in names] or [np.zeros(DIMENSIONS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches):
            found, scores = [], []
            for text in batch.column(1).to_pylist():
                codes = grams(text)
                profile = bundle(codes, table.shape[1]) if len(codes) and names else np.zeros(1)
                if profile.any():
                    near = table @ profile / np.linalg.norm(profile)
                    found.append(names[int(near.argmax())])
                    scores.append(min(1.0, max(0.0, float(near.max()))))
                else:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=["id", "lang_pred", "score"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs = read_documents(spark, data_dir)
    held_out = fold_of("doc_id", FOLDS) == HELD_OUT_FOLD
    known = prototypes(docs.filter(~held_out))
    return identify(docs, known).select(
        F.col("id").alias("doc_id"), (fold_of("id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score")
