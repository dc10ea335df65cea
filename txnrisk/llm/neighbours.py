"""Nearest neighbours by inner product, with one-bit codes and error bounds.

A vector's direction is turned at random in a wider space and kept as one sign per axis,
with its length and a correction for what the signs lose. From these codes the inner
product with a query is estimated; a bound on the error tells which vectors may belong to
the nearest, and only those are compared with full precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnrisk.llm.common import read_embeddings, usual_length, vectors_of

NEIGHBOURS = 20
QUERY_STEP = 20
SEED = 7

#: Signs kept per dimension; more give closer estimates.
SIGNS_PER_DIMENSION = 4

#: Standard deviations of the estimate's error that the bound allows for.
BOUND = 2.5

#: Queries and vectors that meet in one task.
QUERY_BLOCK, VECTOR_BLOCK = 4096, 8192


def rotation(width: int) -> np.ndarray:
    """Random turn from ``width`` dimensions into the code's space: lengths and angles stay."""
    bits = -(-width * SIGNS_PER_DIMENSION // 8) * 8
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((bits, width)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths and corrections of vectors.

    The correction is the cosine between a turned vector and the corner of the cube that its signs name.
    """
    turned = vectors @ rotation(vectors.shape[1]).T
    lengths = np.linalg.norm(vectors, axis=1)
    corrections = np.abs(turned).sum(axis=1) / (np.sqrt(turned.shape[1]) * lengths)
    return np.packbits(turned > 0, axis=1), lengths, corrections


def estimates(codes: np.ndarray, lengths: np.ndarray, corrections: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products ``[query, vector]`` from the codes, and the bound on each one's error."""
    turned = (queries @ rotation(queries.shape[1]).T).astype(np.float32)
    bits = turned.shape[1]
    signs = np.unpackbits(codes, axis=1)[:, :bits].astype(np.float32) * 2 - 1
    scale = (lengths / corrections / np.sqrt(bits)).astype(np.float32)
    spread = lengths * np.sqrt(np.maximum(0, 1 - corrections**2)) / corrections * BOUND / np.sqrt(bits - 1)
    return turned @ signs.T * scale, np.outer(np.linalg.norm(queries, axis=1), spread)


def search_block(ids: np.ndarray, vectors: np.ndarray, code: tuple[np.ndarray, np.ndarray, np.ndarray], query_ids: np.ndarray,
                 queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and exact products of the nearest in a block; between equals the smaller id comes first."""
    found = []
    for start in range(0, len(queries), 256):
        asked, asked_ids = queries[start:start + 256], query_ids[start:start + 256]
        guess, error = estimates(*code, asked)
        guess[asked_ids[:, None] == ids[None, :]] = -np.inf
        if len(ids) > count:
            # The exact products of the best guesses set the mark that others may still reach.
            best = np.argpartition(-guess, count, axis=1)[:, :count]
            exact = np.einsum("qkd,qd->qk", vectors[best], asked)
            exact[np.take_along_axis(guess, best, axis=1) == -np.inf] = -np.inf
            mark = exact.min(axis=1) - 1e-9 * np.abs(exact.min(axis=1))
        else:
            mark = np.full(len(asked), -np.inf)
        rows, columns = np.nonzero((guess + error >= mark[:, None]) & (guess > -np.inf))
        scores = np.concatenate([(asked[rows[k:k + 100_000]] * vectors[columns[k:k + 100_000]]).sum(axis=1)
                                 for k in range(0, max(1, len(rows)), 100_000)])
        order = np.lexsort((ids[columns], -scores, rows))
        rows, columns, scores = rows[order], columns[order], scores[order]
        first = np.searchsorted(rows, rows)
        near = np.arange(len(rows)) - first < count
        found.append((asked_ids[rows[near]], ids[columns[near]], scores[near]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def index_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector, code, length, correction)`` for each usable vector with an id; vectors as doubles in bytes."""
    width = usual_length(table, vector_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, rows = vectors_of(batch.column(1), width)
            if len(vectors):
                codes, lengths, corrections = encode(vectors)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([v.tobytes() for v in vectors], pa.binary()),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(lengths), pa.array(corrections)],
                    names=["id", "vector", "code", "length", "correction"])

    rows = table.select(F.col(id_col).cast("long").alias("id"), vector_col).filter("id is not null")
    return rows.mapInArrow(run, "id long, vector binary, code binary, length double, correction double")


def matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), dtype=kind).reshape(len(rows), -1)


def nearest(table: DataFrame, is_query: str, count: int = NEIGHBOURS, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` rows with the largest inner product for each query.

    ``is_query`` is a condition on ``id``. Queries and vectors are dealt into blocks, and each task compares one
    block of queries with one of vectors, so no task or broadcast grows with the table. Null ids and vectors that are
    null, zero or not finite take no part, nor do those of another than the usual length; a row is no neighbour of rows
    with its own id.
    """
    index = index_vectors(table, id_col, vector_col)
    sizes = table.select(F.col(id_col).alias("id")).agg(F.count("id").alias("all"), F.count_if(F.expr(is_query)).alias("asked")).first()
    query_blocks, vector_blocks = -(-sizes["asked"] // QUERY_BLOCK) or 1, -(-sizes["all"] // VECTOR_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int, asks: bool) -> DataFrame:
        code = ["code", "length", "correction"] if not asks else [F.lit(None).cast(t).alias(c) for c, t in (
            ("code", "binary"), ("length", "double"), ("correction", "double"))]
        return rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
                           F.lit(asks).alias("asks"), "id", "vector", *code)

    def compare(rows: pa.Table) -> pa.Table:
        asks = rows["asks"]
        asked, given = rows.filter(asks), rows.filter(pa.compute.invert(asks))
        if not len(asked) or not len(given):
            parts = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        else:
            code = (matrix(given["code"], np.uint8), given["length"].to_numpy(), given["correction"].to_numpy())
            parts = search_block(given["id"].to_numpy(), matrix(given["vector"], np.float64), code,
                                 asked["id"].to_numpy(), matrix(asked["vector"], np.float64), count)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, parts), strict=True)))

    pairs = dealt(index, "vectors", vector_blocks, "queries", query_blocks, False).unionByName(
        dealt(index.filter(is_query), "queries", query_blocks, "vectors", vector_blocks, True))
    found = pairs.groupBy("queries", "vectors").applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours, among all embeddings, of those whose id is divisible by 20."""
    return nearest(read_embeddings(spark, data_dir), f"id % {QUERY_STEP} = 0")
