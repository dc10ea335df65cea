"""Connected components of a link table, and the reduction of links inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import cut_lineage


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A forest with the components of the given links: each node with the smallest node of its component.

    Groups of many mutual links shrink to one row per node before they leave the task.
    """
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``; component is the smallest node reachable.

    Each round hooks every node's label onto the smallest label next to it and
    then follows labels of labels, so long chains shrink by more than half a round.
    Each round is written to the checkpoint folder: a lost executor costs no
    earlier round, and joins read plain rows, which lets Spark split a node with
    very many links.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(both.filter("a <> b").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")))
    while True:
        seen = (both.join(labels, both["b"] == labels["node"])
                .groupBy(F.col("a").alias("seen_by")).agg(F.min("component").alias("seen")))
        hooked = (labels.join(seen, labels["node"] == seen["seen_by"])
                  .select("node", F.col("component").alias("old"), F.least("component", "seen").alias("new")))
        # A node's former label also learns the smaller one, which joins whole trees at once.
        taught = (hooked.filter("new < old").groupBy(F.col("old").alias("taught")).agg(F.min("new").alias("lesson")))
        hooked = cut_lineage(hooked.join(taught, F.col("node") == F.col("taught"), "left")
                             .select("node", "old", F.least("new", "lesson").alias("new")))
        if hooked.filter("new < old").isEmpty():
            return labels
        roots = hooked.select(F.col("node").alias("root"), F.col("new").alias("above"))
        labels = cut_lineage(hooked.join(roots, hooked["new"] == roots["root"], "left")
                             .select("node", F.least("new", "above").alias("component")))
