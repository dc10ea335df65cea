"""Near-duplicate vectors, found with a forest of random-projection trees.

Each tree splits the vectors again and again at a place on a random direction. Vectors close
to a split go to both sides, so near pairs rarely part, and pairs that part in one tree
meet in another. Vectors are compared within leaves, and what is similar is linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import cut_lineage, read_embeddings, usual_length, vectors_of
from txnrisk.llm.components import connected_components, spanning_links

MIN_COSINE = 0.95
TREES = 6
SEED = 11

#: Half the width of the zone around a split that goes to both sides, for vectors of length one.
SPILL = 0.02

#: Vectors from which the splits are learned, give or take a few, chosen by a hash of their ids; all vectors are searched.
SAMPLE_ROWS = 30_000

#: Vectors aimed at per leaf, and the most that one task compares with as many others.
LEAF_ROWS, BLOCK_ROWS = 1000, 2000

#: Levels of a tree at most: a leaf of the sample then still holds some ten vectors.
MAX_LEVELS = 11


@dataclass(frozen=True)
class Forest:
    """Directions ``[tree, level, dimension]`` and places ``[tree, node]`` of the splits; nodes count from 1 as in a heap."""

    directions: np.ndarray
    places: np.ndarray

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All memberships of the vectors: their rows and the numbers of their leaves, which grow with the tree."""
        found = []
        for tree, directions in enumerate(self.directions):
            rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), dtype=np.int64)
            for on in (vectors @ directions.T).T:
                offset = on[rows] - self.places[tree, nodes]
                left, right = offset < SPILL, offset >= -SPILL
                rows = np.concatenate([rows[left], rows[right]])
                nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
            found.append((rows, nodes + tree * self.places.shape[1] * 2))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def grow(sample: np.ndarray, rows: int) -> Forest:
    """Forest for a table of ``rows`` vectors of length one, learned from a sample of them.

    A split stands where few vectors lie near it, between the 30th and the 70th percentile of its node. A node in
    which every such place has half of the vectors near it holds one dense group and is not split.
    """
    width = sample.shape[1]
    levels = int(np.clip(np.ceil(1.2 * np.log2(max(1, rows / LEAF_ROWS))), 0, MAX_LEVELS))
    random = np.random.default_rng(SEED)
    directions = random.standard_normal((TREES, levels, width))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    places = np.full((TREES, 2**levels), np.inf)
    for tree in range(TREES):
        nodes = np.ones(len(sample), dtype=np.int64)
        for level in range(levels):
            on = sample @ directions[tree, level]
            for node in np.unique(nodes):
                own = np.sort(on[nodes == node])
                if len(own) < 8:
                    continue
                options = np.quantile(own, np.linspace(0.3, 0.7, 21))
                near = np.searchsorted(own, options + SPILL) - np.searchsorted(own, options - SPILL)
                best = near.argmin()
                if near[best] < len(own) / 2:
                    places[tree, node] = options[best]
            nodes = 2 * nodes + (on >= places[tree, nodes])
    return Forest(directions, places)


def unit_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)``: usable vectors with an id, scaled to length one, as doubles in bytes."""
    width = usual_length(table, vector_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, rows = vectors_of(batch.column(1), width)
            if len(vectors):
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array([v.tobytes() for v in vectors], pa.binary())],
                                                 names=["id", "vector"])

    return table.select(F.col(id_col).cast("long").alias("id"), vector_col).filter("id is not null").mapInArrow(run, "id long, vector binary")


def compare_leaf(leaf: int, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, sides: np.ndarray,
                 leaves: list[np.ndarray], min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with links in a leaf, the links that no earlier leaf has counted, and the smallest id each is joined to.

    ``sides`` tells the two blocks of a large leaf apart: pairs within one side belong to another task.
    """
    linked = (vectors @ vectors.T >= min_cosine) & (ids[:, None] != ids[None, :])
    if sides.any():
        linked &= sides[:, None] != sides[None, :]
    a, b = np.nonzero(linked)
    if not len(a):
        return ids[:0], copies[:0], ids[:0]
    # Pairs that also share a leaf with a smaller number have been counted there.
    rows = np.repeat(np.arange(len(ids)), [len(x) for x in leaves])
    other = np.concatenate(leaves)
    earlier = (other < leaf) & linked.any(axis=1)[rows]
    order = np.argsort(other[earlier], kind="stable")
    rows, other = rows[earlier][order], other[earlier][order]
    for group in np.split(rows, np.flatnonzero(np.diff(other)) + 1):
        linked[np.ix_(group, group)] = False
    low, root = spanning_links(ids[a], ids[b])
    has = np.unique(a)
    joined = dict(zip(low.tolist(), root.tolist(), strict=True))
    return ids[has], (linked[has] @ copies), np.array([joined.get(i, i) for i in ids[has].tolist()], dtype=np.int64)


def near_vectors(table: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, n_links, component)`` for each row: other vectors found with at least ``min_cosine``, and the smallest
    id reachable over such links.

    Equal vectors are searched once and count as that many links. A leaf too large for one task is compared block
    by block. Rows equal in id and vector count as one vector; rows that share only the id act as one, whose links add
    up. Vectors that are null, zero, not finite or of another than the usual length have no links and are their own component, and so have rows without id.
    """
    units = unit_vectors(table, id_col, vector_col)
    marked = cut_lineage(units.select("id", F.xxhash64("vector").alias("a"), F.xxhash64(F.lit("vector"), "vector").alias("b")).distinct())
    kinds = cut_lineage(marked.groupBy("a", "b").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    # One row of each kind of vector, with the number of its copies.
    nodes = cut_lineage(units.select("id", "vector", F.xxhash64("vector").alias("a"), F.xxhash64(F.lit("vector"), "vector").alias("b"))
                        .join(kinds, ["a", "b"]).filter("id = node").select("id", "copies", "vector").dropDuplicates(["id", "vector"]))
    total = nodes.count()
    chosen = F.xxhash64("id") / 2.0**64 + 0.5 <= SAMPLE_ROWS / max(1, total)
    sample = [r["vector"] for r in sorted(nodes.filter(chosen).select("id", "vector").collect())]
    forest = grow(np.frombuffer(b"".join(sample), dtype=np.float64).reshape(len(sample), -1), total) if total else None

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(2).to_pylist()
            if raw:
                rows, leaves = forest.leaves(np.frombuffer(b"".join(raw), dtype=np.float64).reshape(len(raw), -1))
                order = np.argsort(rows, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(raw)))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaves[order]))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["id", "copies", "vector", "leaves"])

    routed = nodes.mapInArrow(route, "id long, copies long, vector binary, leaves array<long>")
    # One row per leaf, of which the forest has a fixed number at most.
    sizes = routed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().filter("count > 1").withColumn(
        "blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")).select("leaf", "blocks")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (routed.withColumn("leaf", F.explode("leaves")).join(F.broadcast(sizes), "leaf")
              .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("leaf", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      (F.col("own") > F.col("other")).alias("side"), "id", "copies", "vector", "leaves"))

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        raw = rows["vector"].to_pylist()
        lists = rows["leaves"].combine_chunks()
        found = compare_leaf(key[0].as_py(), rows["id"].to_numpy(), rows["copies"].to_numpy(),
                             np.frombuffer(b"".join(raw), dtype=np.float64).reshape(len(raw), -1),
                             rows["side"].to_numpy(), [x.values.to_numpy() for x in lists], min_cosine)
        return pa.table(dict(zip(("node", "links", "root"), map(pa.array, found), strict=True)))

    found = cut_lineage(placed.groupBy("leaf", "low", "high").applyInArrow(compare, "node long, links long, root long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).select(
        F.col("node").alias("member"), "component")
    results = cut_lineage(kinds.join(links, "node", "left").join(groups, F.col("node") == F.col("member"), "left").select(
        "a", "b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")))
    per_id = marked.join(results, ["a", "b"]).groupBy(F.col("id").alias("known")).agg(
        F.sum("n_links").alias("n_links"), F.min("component").alias("component"))
    rows = table.select(F.col(id_col).alias("id"))
    return rows.join(per_id, F.col("id") == F.col("known"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the first of each group is kept."""
    return near_vectors(read_embeddings(spark, data_dir)).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
