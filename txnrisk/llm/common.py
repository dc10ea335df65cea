"""Small helpers shared by the text and vector operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import checkpoint_root


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def fold_of(id_col: str, folds: int) -> Column:
    """Fold of a row: crc32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows read back from the session's reliable checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def text_rows(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``rows`` rows, to bound what Python holds as objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def usual_length(vectors: DataFrame, vector_col: str) -> int:
    """The most frequent length of the vectors that are not empty, the smaller of two equally frequent ones; 0 without any."""
    lengths = vectors.groupBy(F.size(vector_col).alias("length")).count().filter("length > 0")
    found = lengths.agg(F.max(F.struct("count", -F.col("length"))).alias("best")).first()["best"]
    return -found[1] if found else 0


def vectors_of(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors of a list column, in double precision, and their row numbers.

    A vector is usable if it has ``width`` components, all of them finite, and is not zero.
    """
    lengths = np.asarray(column.value_lengths().fill_null(0))
    fits = (lengths == width) & (lengths > 0)
    rows = np.flatnonzero(fits)
    if not len(rows):
        return np.zeros((0, 0)), rows
    values = column.filter(pa.array(fits)).flatten().cast(pa.float64()).fill_null(np.nan)
    matrix = values.to_numpy(zero_copy_only=False).reshape(-1, width)
    good = np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1)
    return matrix[good], rows[good]
