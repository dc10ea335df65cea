"""Exact token counts of every prefix of a text, for a word-based byte-pair vocabulary.

The vocabulary file is one of the ``tokenizers`` library: texts are normalised and split
into words, and each word's bytes merge to tokens of which the last carries a word-end
mark. A word's last token is known for each of its prefixes, and so is the number of tokens.
The count of a whole text, of any cut of it, and the longest cut within a budget are sums of
these, without encoding the cuts.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.bpe import GENERATION, PrefixEncoder
from txnrisk.llm.common import read_documents, text_rows

MAX_TOKENS = 2048
WORD_END = "</w>"

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

#: Last symbols of words move to code points of their own: a symbol and its word-end mark are one symbol.
FINAL = 0x1000


def byte_symbols() -> dict[int, str]:
    """Character that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + k) for k, b in enumerate(other)}


class PrefixCounter:
    """Token counts of a vocabulary, given as the text of its file."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError("the vocabulary is no byte-pair vocabulary with word-end marks")
        ranks = {(self.symbols(a), self.symbols(b)): k for k, (a, b) in enumerate(model["merges"])}
        self.encoder = PrefixEncoder({self.symbols(t) for t in model["vocab"]}, lambda a, b: ranks.get((a, b)))
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.marks = {s[:1] for s in special}
        self.bytes = byte_symbols()
        self.words: dict[str, int] = {}
        self.older: dict[str, int] = {}

    @staticmethod
    def symbols(token: str) -> str:
        if token.endswith(WORD_END) and token != WORD_END:
            token = token.removesuffix(WORD_END)
            return token[:-1] + chr(ord(token[-1]) + FINAL)
        return token

    def bytes_of(self, word: str) -> str:
        """The word's UTF-8 bytes as one symbol each."""
        if word.isascii() and word.isprintable():
            return word
        return "".join(map(self.bytes.__getitem__, word.encode("utf-8", "replace")))

    def count_word(self, word: str) -> int:
        """Tokens of a word, kept for the next time."""
        if len(self.words) >= GENERATION:
            self.older, self.words = self.words, {}
        if word in self.older:
            count = self.words[word] = self.older[word]
            return count
        text = self.bytes_of(word)
        text = text[:-1] + chr(ord(text[-1]) + FINAL)
        last = self.encoder.prefix_tokens(text)
        count, end = 0, len(text)
        while end:
            end -= len(last[end])
            count += 1
        self.words[word] = count
        return count

    def table(self, word: str) -> list[int]:
        """Tokens of ``word[:k]`` as a text of its own, for k from 1 to the word's length."""
        if word[0] == "'" and len(word) > 1 and word[1].isalpha():  # a shorter cut of 're is two words
            return [1, *(1 + self.count_word(word[1:k]) for k in range(2, len(word))), self.count_word(word)]
        text, sizes = self.bytes_of(word), np.cumsum([len(c.encode("utf-8", "replace")) for c in word]).tolist()
        last: list[str | None] = [None]
        open_counts, counts = [0], []
        for size in sizes:  # only whole characters can end a text
            closed = text[:size - 1] + chr(ord(text[size - 1]) + FINAL)
            for end in range(len(last), size):
                self.encoder.extend(text, last, end)
                open_counts.append(open_counts[end - len(last[end])] + 1)
            self.encoder.extend(closed, last, size)
            counts.append(open_counts[size - len(last.pop())] + 1)
        return counts

    @staticmethod
    def normal(text: str) -> str:
        """The text as the vocabulary sees it: composed, and each character in lower case."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def segments(self, text: str) -> Iterator[tuple[str, str]]:
        """Plain stretches of a text, each with the special token's string that follows it, if any."""
        at = 0
        if any(m in text for m in self.marks):
            for m in self.special.finditer(text):
                yield text[at:m.start()], m[0]
                at = m.end()
        yield text[at:], ""

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; special tokens' strings in it count as these tokens."""
        known, count_word, total = self.words.get, self.count_word, 0
        for plain, special in self.segments(text or ""):
            for word in WORD.findall(self.normal(plain)):
                total += known(word) or count_word(word)
            total += bool(special)
        return total

    def prefix_counts(self, text: str | None) -> np.ndarray:
        """Tokens of the first k characters of the normalised text, for k from 0 to its length.

        A special token's string counts once it is whole; a cut inside it holds what the cut would have.
        """
        counts = [np.zeros(1, dtype=np.int64)]
        total = 0
        for plain, special in self.segments(text or ""):
            plain = self.normal(plain)
            own = np.zeros(len(plain), dtype=np.int64)
            before, at = total, 0
            for m in WORD.finditer(plain):
                own[at:m.start()] = total
                own[m.start():m.end()] = np.array(self.table(m[0])) + total
                at, total = m.end(), int(own[m.end() - 1])
            own[at:] = total
            counts.append(own)
            if special:
                counts.append(np.array([before + self.count(plain + special[:k]) for k in range(1, len(special))] + [total + 1]))
                total += 1
        return np.concatenate(counts)

    def longest_within(self, text: str | None, budget: int) -> int:
        """Length of the longest prefix of the normalised text with at most ``budget`` tokens."""
        if self.special.search(text or ""):
            return int(np.flatnonzero(self.prefix_counts(text) <= budget)[-1])
        text, total = self.normal(text or ""), 0
        for m in WORD.finditer(text):
            count = self.words.get(m[0]) or self.count_word(m[0])
            if total + count > budget:  # so has every longer prefix; a cut of this word may still fit
                return m.start() + max([0, *(k for k, n in enumerate(self.table(m[0]), 1) if total + n <= budget)])
            total += count
        return len(text)


_counters: dict[str, PrefixCounter] = {}


def counter(name: str) -> PrefixCounter:
    """The counter of a vocabulary file sent with the job; its word tables serve all tasks of a worker."""
    if name not in _counters:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            _counters[name] = PrefixCounter(file.read())
    return _counters[name]


def count_tokens(docs: DataFrame, vocabulary_path: str, budget: int = MAX_TOKENS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, cut_chars)`` per row.

    ``cut_chars`` is the length of the longest prefix of the normalised text within the
    budget; null for texts within it, which need no cut. Null texts count as empty.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary_path)
    name = os.path.basename(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(name)
        for batch in text_rows(batches):
            texts = batch.column(1).to_pylist()
            counts = [own.count(t) for t in texts]
            cuts = [own.longest_within(t, budget) if n > budget else None for t, n in zip(texts, counts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(cuts, pa.int64())],
                                             names=["id", "n_tokens", "cut_chars"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType()),
                           T.StructField("cut_chars", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def prefix_counts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, tokens)`` per row: the stored table of token counts of all prefixes of the normalised text."""
    docs.sparkSession.sparkContext.addFile(vocabulary_path)
    name = os.path.basename(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(name)
        for batch in text_rows(batches, 200):
            tables = [own.prefix_counts(t) for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, tables)])
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tables)))
            yield pa.RecordBatch.from_arrays([batch.column(0), listed], names=["id", "tokens"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           T.StructField("tokens", T.ArrayType(T.LongType()))])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str = "word_bpe_49k.json",
                          limit: int = MAX_TOKENS) -> DataFrame:
    """Size in bytes and tokens of every document; the vocabulary file lies in the folder ``TOKENIZER_DIR`` names."""
    docs = read_documents(spark, data_dir).select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")).alias("doc"), "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], vocabulary), limit, "doc")
    return counted.select("id.doc_id", F.col("id.bytes").cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"), "cut_chars")
