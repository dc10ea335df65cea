"""Joins of many rows to a table with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], how: str) -> DataFrame:
    """``rows`` joined to ``lookup`` on ``keys``; a key that many rows share is split over tasks. Null keys match nothing.

    A lookup mostly comes out of an aggregate by the same keys. Joined on these, Spark keeps the aggregate's
    partitions and then can't split a busy one. The keys are therefore joined as one struct: the lookup is
    dealt out anew, which is cheap next to the rows, and adaptive execution may split any partition.
    """
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    key = F.when(known, F.struct(*keys)).alias("_lookup_key")
    found = lookup.select(key, *(c for c in lookup.columns if c not in keys))
    return rows.select("*", key).join(found, on="_lookup_key", how=how).drop("_lookup_key")
