"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds the majority of each bit over the hashes of a text's word
shingles. Fingerprints within a few bits of each other are found by an embedding
into small grids: a half of the fingerprint is cut into segments and mapped to the
number of ones in each. Two fingerprints cannot have a smaller bit distance than
the Manhattan distance of their counts, so near fingerprints are near in the grid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.common import cut_lineage, read_documents, text_rows
from txnrisk.llm.components import connected_components, spanning_links

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4

#: Bits in a segment of the embedding, and the links a task gathers before it reduces them.
SEGMENT_BITS = 2
LINK_BUFFER = 2_000_000

LANES = np.uint64(0x0101010101010101)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first.

    Eight counters share a machine word; 255 hashes fit before a counter may overflow.
    """
    padded = np.zeros(-(-len(hashes) // 255) * 255, dtype=np.uint64)
    padded[: len(hashes)] = hashes
    blocks = padded.reshape(-1, 255)
    counts = np.zeros((8, 8), dtype=np.int64)  # [byte, bit in the byte]
    for bit in range(8):
        sums = ((blocks >> np.uint64(bit)) & LANES).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text; zero when it has no word. Words are split at ASCII white space, A-Z in lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    if len(words) <= shingle_words:
        hashes = [digest(join(words), HASH_SEED)]
    else:
        hashes = [digest(join(s), HASH_SEED) for s in zip(*(words[k:] for k in range(shingle_words)), strict=False)]
    ones = 2 * bit_counts(np.array(hashes, dtype=np.uint64)) > len(hashes)
    return int.from_bytes(np.packbits(ones, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, bits)`` for each row: the fingerprint of the whole text as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches):
            marks = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=["id", "bits"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("bits", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def grid_cells(marks: np.ndarray, max_bits: int = MAX_BITS, segment_bits: int = SEGMENT_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Grid cells of fingerprints: ``(cells, positions)``; any two within ``max_bits`` share a cell.

    Of two fingerprints within ``max_bits``, one half differs in at most half as many
    bits, and so do its segment counts in Manhattan distance. Two points at distance d
    of a grid have a point within d/2 (rounded up) of both. Each half is thus filed under
    its own counts and all counts within that radius.
    """
    radius = -(-(max_bits // 2) // 2)
    segments = 32 // segment_bits
    cells, owners = [], []
    for half in (0, 1):
        word = (marks >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        shifts = np.arange(segments, dtype=np.uint64) * np.uint64(segment_bits)
        counts = np.bitwise_count((word[:, None] >> shifts) & np.uint64(2**segment_bits - 1)).astype(np.int64)
        own = np.arange(len(marks))
        found = [(counts, own)]
        edge = found
        for _ in range(radius):
            reached = []
            for points, who in edge:
                for s in range(segments):
                    for step in (-1, 1):
                        inside = (points[:, s] + step >= 0) & (points[:, s] + step <= segment_bits)
                        moved = points[inside].copy()
                        moved[:, s] += step
                        reached.append((moved, who[inside]))
            found, edge = found + reached, reached
        weights = np.array([(segment_bits + 1) ** s for s in range(segments)], dtype=np.int64)
        for points, who in found:
            cells.append((points @ weights) * 2 + half)
            owners.append(who)
    return np.concatenate(cells), np.concatenate(owners)


def near_pairs(cells: np.ndarray, marks: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verified pairs among neighbours in runs of equal, sorted cells: each row with its k-th successor."""
    at, step = np.arange(len(cells)), 1
    while len(at):
        at = at[at + step < len(cells)]
        at = at[cells[at] == cells[at + step]]
        close = np.bitwise_count(marks[at] ^ marks[at + step]) <= max_bits
        if close.any():
            yield marks[at[close]], marks[at[close] + step]
        step += 1


def fingerprint_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints ``bits`` within ``max_bits`` of each other, directly or by others.

    ``marks`` holds distinct fingerprints. A cell's rows are compared where the shuffle
    has brought them; what leaves a task is a forest, not all pairs.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_rows(batches, 20_000):
            own = batch.column(0).to_numpy().view(np.uint64)
            cells, owners = grid_cells(own, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(own[owners].view(np.int64))], names=["cell", "bits"])

    def forest(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        return spanning_links(*(np.concatenate(side) for side in zip(*pairs, strict=True)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_cells, rest_marks = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        pairs: list[tuple[np.ndarray, np.ndarray]] = []
        held = 0

        def take(cells: np.ndarray, marks: np.ndarray) -> None:
            nonlocal pairs, held
            for a, b in near_pairs(cells, marks, max_bits):
                pairs.append((a, b))
                held += len(a)
                if held > LINK_BUFFER:
                    pairs = [forest(pairs)]
                    held = len(pairs[0][0])

        for batch in batches:
            cells = np.concatenate([rest_cells, batch.column(0).to_numpy()])
            marks = np.concatenate([rest_marks, batch.column(1).to_numpy().view(np.uint64)])
            if not len(cells):
                continue
            last = np.searchsorted(cells, cells[-1])  # its run may go on in the next batch
            take(cells[:last], marks[:last])
            rest_cells, rest_marks = cells[last:], marks[last:]
        take(rest_cells, rest_marks)
        if pairs:
            a, b = forest(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    filed = marks.select("bits").mapInArrow(file, "cell long, bits long")
    return filed.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, bits, component)`` per row: component is the smallest id reachable over near fingerprints.

    Null and blank texts have fingerprint zero and link like any other. Rows with equal
    fingerprints are one node of the search, so copies cost one row each. Repeated rows stay
    repeated; a null id takes part, but never names a component that has another id. Other
    columns are ignored.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = cut_lineage(marked.groupBy("bits").agg(F.min("id").alias("first")))
    groups = connected_components(fingerprint_links(nodes, max_bits))
    grouped = nodes.join(groups, nodes["bits"] == groups["node"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("family"))
    heads = grouped.groupBy(F.col("family").alias("head")).agg(F.min("first").alias("component"))
    named = cut_lineage(grouped.join(heads, grouped["family"] == heads["head"]).select(F.col("bits").alias("mark"), "component"))
    return marked.join(named, marked["bits"] == named["mark"]).select("id", "bits", "component")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
