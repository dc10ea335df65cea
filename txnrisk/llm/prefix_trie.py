"""The trie of all conversation openings: who shares the first turns, and what storing them once saves.

Each distinct sequence of first turns is a node, below the root without turns. A node's key is
the combined hash of its turns, so equal openings meet without comparing texts.

What is summed over subtrees comes from shards of the trie. A shard is a run of conversations in
order of their openings, written as balanced parentheses: a node opens, its subtree follows, it
closes. The parentheses' excess, with minima over blocks of it, leads from an opening to its close;
counts of leaves and sums of savings up to either end then give the subtree's. Nodes that lie in
several shards, such as the root, get the sum of their parts. Turns that no other conversation
shares need no shard: below them is one path.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import cut_lineage
from txnrisk.llm.conversations import joined_digests, numbered_turns
from txnrisk.operators.joins import join_lookup

#: A shard is encoded when it has so many nodes.
SHARD_NODES = 1 << 16

#: Positions of the parentheses that share a minimum.
EXCESS_BLOCK = 64

#: So many neighbouring conversation ids are joined to one text before they are hashed in order.
ID_RANGE = 4096

# How a conversation's path ends in a shard: at a node that goes on elsewhere, at a leaf, or with turns of its own.
GOES_ON, LEAF, OWN_TURNS = range(3)


def find_closes(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Position where each opening parenthesis is closed: the next one with a lower excess than its own."""
    size = 1 << max(0, -(-len(excess) // EXCESS_BLOCK) - 1).bit_length()
    padded = np.full(size * EXCESS_BLOCK, -1, np.int64)  # lower than all: the search always ends
    padded[: len(excess)] = excess
    blocks = padded.reshape(size, EXCESS_BLOCK)
    minima = [blocks.min(axis=1)]
    while len(minima[-1]) > 1:
        minima.append(minima[-1].reshape(-1, 2).min(axis=1))
    below, at = excess[opens] - 1, opens // EXCESS_BLOCK

    def first(block: np.ndarray, behind: np.ndarray, most: np.ndarray) -> np.ndarray:
        fits = (blocks[block] <= most[:, None]) & (np.arange(EXCESS_BLOCK) > behind[:, None])
        return np.where(fits.any(axis=1), block * EXCESS_BLOCK + fits.argmax(axis=1), -1)

    found = first(at, opens % EXCESS_BLOCK, below)
    far = np.flatnonzero(found < 0)
    node, most, level = at[far], below[far], np.zeros(len(far), np.int64)
    climbing = np.ones(len(far), bool)
    for depth, low in enumerate(minima[:-1]):  # up, until a later neighbour reaches low enough
        turn = climbing & (node % 2 == 0) & (low[np.minimum(node + 1, len(low) - 1)] <= most)
        node, level = np.where(turn, node + 1, node), np.where(turn, depth, level)
        climbing &= ~turn
        node = np.where(climbing, node // 2, node)
    for depth in range(len(minima) - 2, -1, -1):  # and down to the first block that does
        down = level == depth + 1
        left = np.where(down, node * 2, 0)
        node = np.where(down, left + (minima[depth][left] > most), node)
        level = np.where(down, depth, level)
    found[far] = first(node, np.full(len(far), -1), most)
    return found


class Shard:
    """Paths in order of their nodes' keys, as balanced parentheses with what each node adds to its subtree's sums."""

    def __init__(self) -> None:
        self.steps: list[int] = []
        self.path: list[tuple[int, int]] = []
        self.open: list[int] = []
        self.keys: dict[int, tuple[int, int]] = {}
        self.saved: dict[int, int] = {}
        self.leaves: list[int] = []

    def add(self, path: list[tuple[int, int]], saved: list[int], end: int) -> None:
        same = next((i for i, (a, b) in enumerate(zip(self.path, path, strict=False)) if a != b), min(len(path), len(self.path)))
        self.steps += [-1] * (len(self.path) - same)
        del self.open[same:]
        for key in path[same:]:
            self.open.append(len(self.steps))
            self.keys[len(self.steps)] = key
            self.steps.append(1)
        for at, value in zip(self.open, saved, strict=True):
            if value:
                self.saved[at] = self.saved.get(at, 0) + value
        if end == LEAF:
            self.leaves.append(self.open[-1])
        elif end == OWN_TURNS:
            self.leaves.append(len(self.steps))
            self.steps += [1, -1]
        self.path = path

    def sums(self) -> pa.RecordBatch:
        """``(a, b, n_leaves, saved_tokens)`` of each node, over the part of its subtree in this shard."""
        excess = np.cumsum([*self.steps, *[-1] * len(self.path)])
        opens = np.fromiter(self.keys, np.int64, len(self.keys))
        closes = find_closes(excess, opens)
        leaves, saved = np.zeros(len(excess) + 1, np.int64), np.zeros(len(excess) + 1, np.int64)
        leaves[np.array(self.leaves, np.int64) + 1] = 1
        saved[np.fromiter(self.saved, np.int64, len(self.saved)) + 1] = list(self.saved.values())
        keys = np.array(list(self.keys.values()), np.int64).reshape(-1, 2)
        columns = [keys[:, 0], keys[:, 1], *(total[closes] - total[opens] for total in (leaves.cumsum(), saved.cumsum()))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "n_leaves", "saved_tokens"])


def shard_sums(batches: Iterator[pa.RecordBatch], shard_nodes: int) -> Iterator[pa.RecordBatch]:
    """Subtree sums of all shards of a task's sorted paths ``(a, b, saved, end)``."""
    shard = Shard()
    for batch in batches:
        for a, b, saved, end in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "saved", "end")), strict=True):
            shard.add(list(zip(a, b, strict=True)), saved, end)
            if len(shard.keys) >= shard_nodes:
                yield shard.sums()
                shard = Shard()
    if shard.keys:
        yield shard.sums()


def openings(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """A row for each conversation and each number of its first turns, none included.

    ``(conv_id, depth, a, b, parent_a, parent_b, chars, ends)``: the opening's key, the key of the
    one without its last turn, that turn's code points, and whether the conversation ends there.
    """
    facts = [F.xxhash64(F.lit(1), "role", "text").alias("x"), F.xxhash64(F.lit(2), "role", "text").alias("y"), F.char_length("text").alias("chars")]
    turns = numbered_turns(conversations, facts)
    length = max(EXCESS_BLOCK, isqrt(turns.count()))
    marked = cut_lineage(turns.select("conv_id", "turns", "chars", F.col("number").alias("depth"), F.floor(F.col("number") / length).alias("block"),
                                      F.xxhash64("x", "number").alias("x"), F.xxhash64("y", "number").alias("y")))
    # A key combines the hashes of all turns so far: those of earlier blocks, then those within the block.
    blocks = marked.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "xy"))
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = marked.join(before, ["conv_id", "block"]).withColumns(
        {"a": F.col("x_before").bitwiseXOR(F.bit_xor("x").over(within)), "b": F.col("y_before").bitwiseXOR(F.bit_xor("y").over(within))})
    found = keyed.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"),
                         F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"), "chars", (F.col("depth") == F.col("turns")).alias("ends"))
    spoken = blocks.select("conv_id", F.lit(False).alias("silent")).distinct()
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    roots = ids.join(spoken, "conv_id", "left").select(
        "conv_id", zero, zero, zero, none, none, F.lit(0), F.coalesce("silent", F.lit(True)))
    return found.union(roots)


def subtree_sums(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(a, b, n_leaves, saved_tokens)`` in parts, for the nodes that conversations share."""
    shared = nodes.filter("n_convs > 1").select("a", "b", "n_convs", "conv_id", "n_ends", "first_end")
    lookup = shared.withColumnsRenamed({"conv_id": "first"})
    # A node's saving is counted on the path of its first conversation only.
    saved = F.when(F.col("conv_id") == F.col("first"), (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)
    end = F.when(F.col("ends"), F.when(F.col("n_ends") == F.col("n_convs"), LEAF).otherwise(GOES_ON))
    paths = (join_lookup(rows, lookup, ["a", "b"], "inner").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("depth", "a", "b", saved.alias("saved")))).alias("path"),
                  F.coalesce(F.max(end), F.lit(OWN_TURNS)).alias("end"),
                  F.coalesce(F.bool_and(F.when(F.col("ends"), F.col("conv_id") == F.col("first_end"))), F.lit(True)).alias("counts"))
             .filter("counts")  # of equal conversations one path is enough
             .select("conv_id", *(F.col(f"path.{c}").alias(c) for c in ("a", "b", "saved")), "end"))
    # Any split into tasks gives right sums; this one keeps neighbours together, and splits very common openings.
    dealt = paths.repartitionByRange(F.slice("a", 1, 8), F.xxhash64("conv_id"))
    size = SHARD_NODES
    return dealt.sortWithinPartitions("a", "b").mapInArrow(lambda batches: shard_sums(batches, size), "a long, b long, n_leaves long, saved_tokens long")


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """A row for each distinct opening of the conversations ``(conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number of turns,
    ``parent_conv_id`` the smallest one of the opening without the last turn. ``n_convs`` counts the
    conversations, ``n_children`` the openings with one more turn, ``n_leaves`` the longest ones below
    this. ``saved_tokens`` is how many code points are spared below and at this node if each opening
    is stored once. ``ends_sha256`` is the digest of the ids of conversations that end here.

    ``ids`` may list conversations (``conv_id``) without turns; they belong to the root. Nulls and
    equal turn numbers are as in :func:`~txnrisk.llm.conversations.placed_turns`; other columns
    are ignored. A table without conversations has no trie.
    """
    all_ids = (conversations if ids is None else ids).select("conv_id").filter("conv_id is not null").distinct()
    rows = cut_lineage(openings(conversations, all_ids))
    ended = F.when(F.col("ends"), F.col("conv_id"))
    nodes = cut_lineage(rows.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count(ended).alias("n_ends"), F.min(ended).alias("first_end"),
        *(F.min(c).alias(c) for c in ("depth", "parent_a", "parent_b"))))

    many = join_lookup(rows.filter("ends").select("a", "b", "conv_id"), nodes.filter("n_ends > 1").select("a", "b"), ["a", "b"], "inner")
    spans = many.groupBy("a", "b", F.floor(F.col("conv_id") / ID_RANGE).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text"))
    digests = joined_digests(spans, ["a", "b"], ["span"], ",")

    children = nodes.filter("depth > 0").select(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), F.lit(1).alias("n_children"))
    parts = (subtree_sums(rows, nodes).unionByName(children, allowMissingColumns=True).unionByName(digests, allowMissingColumns=True)
             .groupBy("a", "b").agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")), F.max("sha256").alias("sha256")))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    full = join_lookup(join_lookup(nodes, parts, ["a", "b"], "left"), parents, ["parent_a", "parent_b"], "left")
    few = F.sha2(F.coalesce(F.col("first_end").cast("string"), F.lit("")), 256)
    return full.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                       F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                       F.coalesce("sha256", few).alias("ends_sha256"))
