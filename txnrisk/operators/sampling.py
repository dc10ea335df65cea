"""Repeatable samples without replacement."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.quantiles import global_ranks


def sample_rows(df: DataFrame, n: int = 20000, seed: int = 42, id_col: str = "row_index") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, the same ones for the same seed and input.

    Rows are ordered by a seeded 64-bit hash of their unique id (the id breaks
    hash ties) and the first ``n`` are kept. A bound on the hash, set a little
    above the share wanted, leaves out nearly all other rows where they are
    read; only the rest is sorted, by as many tasks as it needs.
    """
    rows = df.count()
    if n >= rows:
        return df
    place = F.xxhash64(F.lit(seed), F.col(id_col))
    wanted = n + 10 * sqrt(n) + 10
    near = df
    while wanted < rows:
        near = df.filter(place < int(wanted / rows * 2**64) - 2**63)
        if near.count() >= n:
            break
        near, wanted = df, wanted * 2
    return global_ranks(near, [place, F.col(id_col)]).filter(F.col("_rank") < n).drop("_rank")
