"""SentencePiece encoding and decoding, with very long documents encoded in parallel.

A long document is cut into chunks at fixed lengths, wherever that is in a word. The piece
that lies across a cut is its state. For each chunk a matrix gives the weight of the best
path from each state at its start to each state at its end; for a byte-pair vocabulary a
path weighs 0 if all neighbouring pieces may stand side by side, and minus infinity
otherwise. Max-plus products of the matrices, which can be grouped at will, settle the
state at every cut, and then each chunk is encoded without looking at the others.
"""

from __future__ import annotations

import itertools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as sentencepiece_model

from txnrisk.llm.bpe import GENERATION, PrefixEncoder
from txnrisk.llm.common import read_documents, text_rows

SPACE = "▁"
#: Units of a text, which are encoded apart: a word with the spaces before it. No piece may reach over their borders.
UNIT = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")

#: Characters of a chunk; longer documents are encoded by several tasks.
CHUNK_CHARS = 65_536

NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
BPE_MODEL = 2

#: A piece across a cut: how far it reaches back, and how far ahead.
State = tuple[int, int]


class PieceCoder:
    """Encoder and decoder of a byte-pair model with byte fallback, given as the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        spec = sentencepiece_model.ModelProto()
        spec.ParseFromString(model)
        types = [p.type for p in spec.pieces]
        rules = spec.normalizer_spec
        if (spec.trainer_spec.model_type != BPE_MODEL or types.count(BYTE) != 256 or USER_DEFINED in types
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.escape_whitespaces or not rules.add_dummy_prefix):
            raise ValueError("only byte-pair models with byte fallback and unchanged text are supported")
        self.index = {p.piece: k for k, p in enumerate(spec.pieces) if p.type == NORMAL}
        if not all(map(UNIT.fullmatch, self.index)):
            raise ValueError("pieces that reach over a space are not supported")
        scores = {p.piece: -p.score for p in spec.pieces if p.type == NORMAL}
        self.encoder = PrefixEncoder(set(self.index), lambda a, b: scores.get(a + b))
        self.reach = max(map(len, self.index))
        self.byte_ids = {int(p.piece[1:-1], 16): k for k, p in enumerate(spec.pieces) if p.type == BYTE}
        texts = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in spec.pieces]
        for byte, k in self.byte_ids.items():
            texts[k] = bytes([byte])
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.units: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def unit(self, text: str) -> bytes:
        """Ids of a unit as 32-bit numbers, kept for the next time."""
        if len(self.units) >= GENERATION:
            self.older, self.units = self.units, {}
        if text in self.older:
            packed = self.units[text] = self.older[text]
            return packed
        ids: list[int] = []
        for token in self.encoder.encode(text):
            found = self.index.get(token)
            ids += [found] if found is not None else [self.byte_ids[b] for b in token.encode("utf-8", "replace")]
        packed = self.units[text] = array("i", ids).tobytes()
        return packed

    def encode_escaped(self, text: str) -> bytes:
        """Ids of a text with escaped spaces that starts and ends between pieces."""
        known, unit = self.units.get, self.unit
        if SPACE + SPACE in text:
            return b"".join([known(u) or unit(u) for u in UNIT.findall(text)])
        first, *words = text.split(SPACE)
        return unit(first) + b"".join([known(u) or unit(u) for u in map(SPACE.__add__, words)])

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.encode_escaped(SPACE + text.replace(" ", SPACE)) if text else b"", dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; bytes that form no character become U+FFFD."""
        text = self.spell(ids)
        return text[1:] if text[:1] == " " else text

    def spell(self, ids: np.ndarray) -> str:
        """Text of ids from the middle of a document: a space in front stays."""
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.letters[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes().decode("utf-8", "replace")

    def states(self, text: str, cut: int) -> list[State]:
        """All pieces of the vocabulary that lie across ``text[cut]``'s left edge, or end there."""
        return [(back, ahead) for back in range(1, min(self.reach, cut) + 1) for ahead in range(min(self.reach - back, len(text) - cut) + 1)
                if back + ahead == 1 or text[cut - back:cut + ahead] in self.encoder.tokens]

    def through(self, text: str, first: int) -> tuple[list[str | None], list[bool]]:
        """Last piece of each prefix, and whether the prefix's encoding has a border after ``first`` characters."""
        last = self.encoder.prefix_tokens(text)
        passes = [k == first and (first == 0 or len(last[k]) == first) for k in range(first + 1)]
        for end in range(first + 1, len(text) + 1):
            passes.append(end - len(last[end]) >= first and passes[end - len(last[end])])
        return last, passes

    def transfer(self, text: str, start: int, end: int, is_first: bool, is_last: bool) -> np.ndarray:
        """Max-plus matrix of the chunk ``text[start:end]``, which has ``reach`` characters of context on both sides.

        Rows are the states at its start, or one row for the document's start; columns are those at its end.
        """
        entries = [(0, 0)] if is_first else self.states(text, start)
        exits = [(0, 0)] if is_last else self.states(text, end)

        def leave(origin: int, first: int, stop: int) -> np.ndarray:
            """Weights of the exits for a path that starts with the piece ``text[origin:origin + first]``."""
            last, passes = self.through(text[origin:stop], first)
            weights = []
            for back, ahead in exits:
                at = end - back - origin  # where the piece across the cut begins
                fits = at >= first and passes[at]
                if fits and back:
                    fits = last[at] is None or self.encoder.compatible(last[at], text[end - back:end + ahead])
                elif not back and at < first:
                    fits = False
                weights.append(0.0 if fits else -np.inf)
            return np.array(weights)

        def units_from(low: int, high: int) -> list[int]:
            return [m.start() for m in re.finditer(f"(?<!{SPACE}){SPACE}", text[low:high])]

        # Where a unit begins every path has a border: the matrix is then a sum of what leads there and what leads on.
        low, high = min(start + self.reach, end), max(start, end - self.reach)
        borders = [low + k for k in units_from(low, high) if k or text[low - 1] != SPACE]
        if not borders:
            rows = []
            for back, ahead in entries:
                same = [k for k, (b, a) in enumerate(exits) if (start - back, start + ahead) == (end - b, end + a)]
                row = leave(start - back, back + ahead, end)
                row[same] = 0.0  # a piece that spans the whole chunk
                rows.append(row)
            return np.array(rows)
        into = [0.0 if self.through(text[start - back:borders[0]], back + ahead)[1][-1] else -np.inf for back, ahead in entries]
        return np.add.outer(np.array(into), leave(borders[-1], 0, end))


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Product of two matrices with maximum for sum and sum for product."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def settle(matrices: list[np.ndarray]) -> list[int]:
    """State at each inner cut on the best path through all matrices, as its position in the list of states."""
    before = list(itertools.accumulate(matrices, max_plus))
    after = list(itertools.accumulate(reversed(matrices), lambda done, new: max_plus(new, done)))[::-1]
    return [int((before[k][0] + after[k + 1][:, 0]).argmax()) for k in range(len(matrices) - 1)]


_coders: dict[str, PieceCoder] = {}


def coder(name: str) -> PieceCoder:
    """The coder of a model file sent with the job, kept by the Python worker."""
    if name not in _coders:
        with open(SparkFiles.get(name), "rb") as file:
            _coders[name] = PieceCoder(file.read())
    return _coders[name]


def id_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))


def encode_long(texts: DataFrame, name: str, chunk_chars: int) -> DataFrame:
    """``(mark, pieces)`` for distinct long texts ``(mark, text)``, each encoded by as many tasks as it has chunks."""
    with_context = 64  # more than any piece reaches

    escaped = texts.select("mark", F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)).alias("text"))
    cut = escaped.select("mark", "text", F.char_length("text").alias("size")).select(
        "mark", "size", "text", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / chunk_chars).cast("int"))).alias("number"))
    start = F.col("number") * chunk_chars
    low = F.greatest(start - with_context, F.lit(0))
    chunks = cut.select("mark", "number", (start - low).alias("start"), (F.least(start + chunk_chars, "size") - low).alias("end"),
                        (start + chunk_chars >= F.col("size")).alias("is_last"),
                        F.substring("text", low + 1, F.lit(chunk_chars + 2 * with_context)).alias("text"))
    chunks = chunks.repartition("mark", "number")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(name)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                first, last = row["number"] == 0, row["is_last"]
                matrix = own.transfer(row["text"], row["start"], row["end"], first, last)
                ahead = [0] if last else [a for _, a in own.states(row["text"], row["end"])]
                rows.append({"mark": row["mark"], "number": row["number"], "ahead": ahead, "weights": matrix.ravel().tolist()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("mark", batch.schema.field("mark").type), ("number", pa.int32()), ("ahead", pa.list_(pa.int32())),
                ("weights", pa.list_(pa.float64()))]))

    def agree(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("number")
        matrices = [np.array(w).reshape(-1, len(a)) for w, a in zip(group["weights"], group["ahead"], strict=True)]
        ends = [int(a[k]) for a, k in zip(group["ahead"], [*settle(matrices), 0], strict=True)]
        return pd.DataFrame({"mark": group["mark"], "number": group["number"], "skip": [0, *ends[:-1]], "more": ends})

    mark = chunks.schema["mark"].dataType.simpleString()
    weighed = chunks.mapInArrow(weigh, f"mark {mark}, number int, ahead array<int>, weights array<double>")
    cuts = weighed.groupBy("mark").applyInPandas(agree, f"mark {mark}, number int, skip int, more int")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(name)
        for batch in batches:
            rows = batch.to_pylist()
            texts = [r["text"][r["start"] + r["skip"]:r["end"] + r["more"]] for r in rows]
            found = [np.frombuffer(own.encode_escaped(t), np.int32) for t in texts]
            same = [own.spell(ids) == t.replace(SPACE, " ") for ids, t in zip(found, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), id_lists(found), pa.array(same, pa.bool_())],
                                             names=["mark", "number", "pieces", "lossless"])

    parts = chunks.join(cuts, ["mark", "number"]).mapInArrow(encode, f"mark {mark}, number int, pieces array<int>, lossless boolean")
    return parts.groupBy("mark").agg(F.array_sort(F.collect_list(F.struct("number", "pieces"))).alias("parts"),
                                      F.bool_and("lossless").alias("lossless")).select(
        "mark", F.flatten(F.col("parts.pieces")).alias("pieces"), "lossless")


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``(id, pieces, lossless)`` per row: the piece ids of the whole text, without begin or end pieces, and
    whether they decode to the text again.

    Null and empty texts have no pieces. Repeated rows stay repeated; long texts that repeat are encoded once.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(name)
        for batch in text_rows(batches):
            texts = batch.column(1).to_pylist()
            found = [own.encode(t) for t in texts]
            same = [own.decode(ids) == (t or "") for ids, t in zip(found, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), id_lists(found), pa.array(same, pa.bool_())], names=["id", "pieces", "lossless"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("pieces", T.ArrayType(T.IntegerType())),
                           T.StructField("lossless", T.BooleanType())])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.char_length("text") >= chunk_chars, F.lit(False))
    short = rows.filter(~is_long).mapInArrow(run, schema)
    long = rows.filter(is_long).select("id", "text", F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit("long"), "text").alias("b")).alias("mark"))
    coded = encode_long(long.groupBy("mark").agg(F.first("text").alias("text")), name, chunk_chars)
    # Escaping turns a space mark of the text itself into a space.
    return short.union(long.select("id", "mark", F.contains("text", F.lit(SPACE)).alias("marked")).join(coded, "mark").select(
        "id", "pieces", F.col("lossless") & ~F.col("marked")))


def decode(coded: DataFrame, model_path: str, id_col: str = "id", pieces_col: str = "pieces") -> DataFrame:
    """``(id, text)`` per row: the text that the piece ids stand for; null ids give an empty text."""
    coded.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(name)
        for batch in text_rows(batches):
            lists = batch.column(1)
            ends = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))])
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            texts = [own.decode(ids[a:b]) for a, b in itertools.pairwise(ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    schema = T.StructType([T.StructField("id", coded.schema[id_col].dataType), T.StructField("text", T.StringType())])
    return coded.select(id_col, pieces_col).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Piece ids of every document, and whether they decode to the text; ``TOKENIZER_DIR`` names the model's folder."""
    return encoded(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], model))


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, n_pieces, lossless, pieces)`` for each of the documents."""
    return encode(docs, model_path).select(F.col("id").alias("doc_id"), F.size("pieces").alias("n_pieces"), "lossless", "pieces")
