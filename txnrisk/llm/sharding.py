"""Shards of nearly equal size, by splitters drawn from a size-weighted sample.

Records are ordered by a hash of their text, so equal texts are neighbours and mostly share a
shard. Splitters from a sample cut this order into many narrow ranges; the sample prefers large
records, so the ranges hold about equally many bytes. All ranges are then measured. One that is
overfull, because a text is very frequent or many records are tiny, is subdivided by a hash of the
record id. Shards are runs of neighbouring ranges, filled up to their share of all bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import read_documents

SHARDS = 16

#: Ranges for each shard. A shard's size can miss its share by one range or by the largest record.
RANGES = 128

#: Expected sample rows for each range; the sample's size depends on nothing else.
SAMPLES = 8

#: A range is overfull from this many times the bytes or records that ranges hold on average.
OVERFULL = 2.0


def splitters(records: DataFrame, total: int, ranges: int) -> np.ndarray:
    """At most ``ranges - 1`` keys that cut ``records(key, size)`` into ranges of about equal size.

    A record is drawn with a chance in proportion to its size; those too large for that are drawn
    surely and weigh more.
    """
    share = F.col("size") * (SAMPLES * ranges / max(total, 1))
    drawn = F.xxhash64(F.lit("draw"), "key", "id") / 2.0**64 + 0.5 < share
    weight = F.sum(F.greatest(share, F.lit(1.0))).alias("weight")
    sample = records.filter(drawn).groupBy("key").agg(weight).toPandas().sort_values("key")
    if sample.empty:
        return np.zeros(0, np.int64)
    reached = sample["weight"].cumsum().to_numpy()
    wanted = np.arange(1, ranges) * (reached[-1] / ranges)
    return np.unique(sample["key"].to_numpy(np.int64)[np.searchsorted(reached, wanted)])


def shard_records(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(record, size, shard, slot)`` for each row; ``record`` holds the row's own columns, whatever their names.

    ``size`` is the text's length in UTF-8 bytes plus one, for nulls too. ``slot`` numbers a shard's
    records from 0 without gaps. A null id is an id like any other. Rows equal in text and id stay
    next to each other. The sample (:data:`SAMPLES`) and the table of ranges are all that reaches the
    driver; both have the same size for every input.
    """
    text = F.coalesce(F.col(f"record.{text_col}"), F.lit(""))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("record")).select(
        "record", (F.octet_length(text) + 1).cast("long").alias("size"), F.xxhash64(text).alias("key"),
        F.xxhash64(F.lit("id"), f"record.{id_col}").alias("id"))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = shards * RANGES
    cuts = splitters(rows, total, ranges)

    def ranged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            yield pa.array(np.searchsorted(cuts, keys.to_numpy(), side="left").astype(np.int32))

    placed = rows.withColumn("range", F.arrow_udf(ranged, "int")("key"))
    # An overfull range gets as many parts as it holds average ranges; parts are measured like ranges.
    held = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("records")).collect()
    fullness = {r["range"]: max(r["bytes"] * ranges / total, r["records"] * ranges / count) for r in held}
    parts = [int(fullness.get(i, 0)) if fullness.get(i, 0) > OVERFULL else 1 for i in range(len(cuts) + 1)]
    starts = np.concatenate([[0], np.cumsum(parts)]).tolist()
    part = F.floor((F.col("id") / 2.0**64 + 0.5) * F.element_at(F.lit(parts), F.col("range") + 1))
    placed = placed.withColumn("bin", (F.element_at(F.lit(starts), F.col("range") + 1) + part).cast("int"))
    bins = placed.groupBy("bin").agg(F.sum("size").alias("bytes"), F.count("*").alias("records")).orderBy("bin").collect()

    table, before, filled = [], 0, [0] * shards
    for r in bins:
        shard = min(shards - 1, int((before + r["bytes"] / 2) * shards / total))
        table.append((r["bin"], shard, filled[shard]))
        before += r["bytes"]
        filled[shard] += r["records"]
    lookup = docs.sparkSession.createDataFrame(table, "bin int, shard int, filled long")
    in_bin = Window.partitionBy("bin").orderBy("key", "id")
    numbered = placed.withColumn("place", F.row_number().over(in_bin) - 1)
    return numbered.join(F.broadcast(lookup), "bin").select("record", "size", "shard", (F.col("filled") + F.col("place")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write :func:`shard_records` to a new folder with one subfolder for each shard."""
    shard_records(docs, shards, id_col, text_col).write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return shard_records(docs).select("record.doc_id", "size", "record.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
