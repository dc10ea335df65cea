"""Helpers for conversation tables ``(conv_id, turn, role, text)``: the order of turns, and digests of ordered texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.joins import join_lookup
from txnrisk.operators.quantiles import global_ranks

#: What counts as white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\x0c\r"


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def placed_turns(conversations: DataFrame, carry: list[Column | str] = ("role", "text")) -> DataFrame:
    """``(conv_id, turn, *carry, place)``: places number all turns from 0, each conversation's in one run.

    Turns stand in order of ``turn``, null first; then by role and text. A null role or text is
    empty. Rows without ``conv_id`` belong to no conversation and are left out. ``carry`` may be
    made of role and text. All tasks share the sort, so a very long conversation lies in many of them.
    """
    turns = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ties = F.struct("role", F.substring("text", 1, 64), F.xxhash64("text")).alias("ties")
    ranked = global_ranks(turns.select("conv_id", "turn", *carry, ties), [F.col("conv_id"), F.col("turn"), F.col("ties")])
    return ranked.drop("ties").withColumnRenamed("_rank", "place")


def numbered_turns(conversations: DataFrame, carry: list[Column | str] = ("role", "text")) -> DataFrame:
    """:func:`placed_turns` with ``number``, counted from 1 in each conversation, and ``turns``, how many it has."""
    placed = placed_turns(conversations, carry)
    runs = placed.groupBy("conv_id").agg(F.min("place").alias("start"), F.count("*").alias("turns"))
    return join_lookup(placed, runs, ["conv_id"], "inner").withColumn("number", F.col("place") - F.col("start") + 1).drop("start")


def joined_digests(rows: DataFrame, group: list[str], order: list[str], separator: str) -> DataFrame:
    """``(*group, sha256)``: the digest of each group's ``text`` values in ``order``, joined by ``separator``.

    A digest has to be fed in order, so a group passes through one task, but row by row: no
    task holds a group's text.
    """
    kept = rows.select(*group, *order, "text")
    schema = ", ".join(f"`{c}` {kept.schema[c].dataType.simpleString()}" for c in group)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *found, text in zip(*(batch.column(c).to_pylist() for c in [*group, "text"]), strict=True):
                if found != key:
                    if key is not None:
                        done.append((*key, state.hexdigest()))
                    key, state = found, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update(text.encode())
            yield batch_of(done, batch)
        if key is not None:
            yield batch_of([(*key, state.hexdigest())], batch)

    def batch_of(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [()] * (len(group) + 1)
        kinds = [*(like.schema.field(c).type for c in group), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[*group, "sha256"])

    return kept.repartition(*group).sortWithinPartitions(*group, *order).mapInArrow(digest, f"{schema}, sha256 string")
