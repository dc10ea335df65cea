"""Exact order statistics by distributed rank selection.

Exact percentiles are usually computed by buffering every distinct value of a
group in one aggregation buffer, which does not scale for near-unique columns
such as ids or epoch times. Here a wanted rank is found in three steps:

1. one pass builds mergeable quantile sketches (``percentile_approx``) whose
   rank error is bounded, giving for each wanted rank a narrow value bracket
   that must contain it;
2. one pass counts, per bracket, the rows below it and keeps only the rows
   inside it (a band of a few ten-thousandths of the data);
3. the band alone is globally sorted (a range-partitioned shuffle), numbered
   and checkpointed, and the rows at the wanted ranks are fetched back with a
   broadcast join.

A bracket whose ends are equal holds one value, which is the answer: values that
repeat often are never sorted. Should a bracket miss its rank, that key falls back
to sorting all of its values the same way, so the result is always exact. Nothing
larger than the number of keys and partitions reaches the driver.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from txnrisk.session import checkpoint_root


def _ranks(p: float, n: int) -> tuple[int, int, float]:
    pos = Fraction(p) * (n - 1)
    lo, hi = floor(pos), ceil(pos)
    return lo, hi, float(pos - lo)


def quantile_points(
    df: DataFrame, keys: list[str], value: str, probs: list[float], accuracy: int = 10000
) -> DataFrame:
    """Neighbouring order statistics for each requested probability, per key.

    Returns ``keys..., q, lo, hi, frac``: for probability ``probs[q]`` over the
    ``n`` non-null, non-NaN values of a key, ``lo`` and ``hi`` are the values at
    0-based ranks ``floor(p*(n-1))`` and ``ceil(p*(n-1))`` and ``frac`` is the
    fractional part of ``p*(n-1)``. Keys with no values produce no rows.
    ``accuracy`` sets the sketch size and so the width of the sorted band.
    """
    spark = df.sparkSession
    vals = df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan(F.col("_v"))
    )
    eps = 1.0 / accuracy
    probes = sorted({min(1.0, max(0.0, p + d * eps)) for p in probs for d in (-3, 3)})
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", probes, accuracy).alias("_probe")
    ).collect()
    brackets = []
    for r in sketch:
        if not r["_n"]:
            continue
        at = dict(zip(probes, r["_probe"]))
        for q, p in enumerate(probs):
            lo, hi, frac = _ranks(p, r["_n"])
            low_v = at[min(1.0, max(0.0, p - 3 * eps))]
            high_v = at[min(1.0, max(0.0, p + 3 * eps))]
            brackets.append((*[r[k] for k in keys], q, float(low_v), float(high_v), lo, hi, frac))
    key_fields = [StructField(f.name, f.dataType, True) for f in (df.schema[k] for k in keys)]
    schema = StructType(
        key_fields
        + [
            StructField("q", IntegerType()),
            StructField("_a", DoubleType()),
            StructField("_b", DoubleType()),
            StructField("_lo", LongType()),
            StructField("_hi", LongType()),
            StructField("frac", DoubleType()),
        ]
    )
    wanted = F.broadcast(spark.createDataFrame(brackets, schema))
    on = [vals[k].eqNullSafe(wanted[k]) for k in keys]
    paired = vals.join(wanted, on, "inner").select(
        *[wanted[k] for k in keys], "q", "_v", "_a", "_b", "_lo", "_hi", "frac"
    )
    below = paired.groupBy(*keys, "q").agg(
        F.count_if(F.col("_v") < F.col("_a")).alias("_below"),
        F.count_if((F.col("_v") >= F.col("_a")) & (F.col("_v") <= F.col("_b"))).alias("_inside"),
    )
    band = paired.filter((F.col("_a") < F.col("_b")) & (F.col("_v") >= F.col("_a")) & (F.col("_v") <= F.col("_b")))
    counts = {tuple(r[k] for k in keys) + (r["q"],): (r["_below"], r["_inside"]) for r in below.collect()}
    hits, single, missed = [], [], set()
    for *key, q, low_v, high_v, lo, hi, frac in brackets:
        key = tuple(key)
        under, inside = counts.get(key + (q,), (0, 0))
        if not under <= lo <= hi < under + inside:
            missed.add(key)
        elif low_v == high_v:
            single.append((key, (*key, q, low_v, low_v, frac)))
        else:
            hits.append((key, q, lo - under, hi - under, frac))
    hits = [h for h in hits if h[0] not in missed]
    single = [row for key, row in single if key not in missed]
    points = StructType(key_fields + [StructField("q", IntegerType()), StructField("lo", DoubleType()),
                                      StructField("hi", DoubleType()), StructField("frac", DoubleType())])
    parts = [spark.createDataFrame(single, points)]
    if hits:
        parts.append(_points_in_band(band, keys, hits, schema))
    if missed:
        cond = None
        for key in missed:
            match = None
            for k, v in zip(keys, key):
                c = F.col(k).eqNullSafe(F.lit(v))
                match = c if match is None else match & c
            cond = match if cond is None else cond | match
        parts.append(_quantile_points_by_sort(vals.filter(cond), keys, "_v", probs))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def _points_in_band(band: DataFrame, keys: list[str], hits: list, schema: StructType) -> DataFrame:
    """Values at band-relative ranks: the band of each (key, q) is sorted and numbered globally."""
    spark = band.sparkSession
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("q"), F.col("_v"), F.rand(17)]
    ranked = global_ranks(band.select(*keys, "q", "_v"), order)
    starts = ranked.groupBy(*keys, "q").agg(F.min("_rank").alias("_start"))
    targets = []
    for key, q, lo, hi, frac in hits:
        targets.append((*key, q, "lo", lo, frac))
        targets.append((*key, q, "hi", hi, frac))
    key_fields = schema.fields[: len(keys)]
    tschema = StructType(
        list(key_fields)
        + [StructField("q", IntegerType()), StructField("_role", StringType()),
           StructField("_offset", LongType()), StructField("frac", DoubleType())]
    )
    wanted = spark.createDataFrame(targets, tschema)
    on = [starts[k].eqNullSafe(wanted[k]) for k in keys] + [starts["q"] == wanted["q"]]
    located = starts.join(F.broadcast(wanted), on, "inner").select(
        *[wanted[k] for k in keys], wanted["q"], "_role", "frac", (F.col("_start") + F.col("_offset")).alias("_rank")
    )
    fetched = ranked.select("_rank", "_v").join(F.broadcast(located), "_rank", "inner")
    return fetched.groupBy(*keys, "q").agg(
        F.max(F.when(F.col("_role") == "lo", F.col("_v"))).alias("lo"),
        F.max(F.when(F.col("_role") == "hi", F.col("_v"))).alias("hi"),
        F.max("frac").alias("frac"),
    )


def _quantile_points_by_sort(vals: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """Neighbouring order statistics from a sort of every value (the exact fallback)."""
    spark = vals.sparkSession
    checkpoint_root(spark)
    vals = vals.select(*keys, F.col(value).alias("_v"))
    # A seeded random tiebreak lets range partitioning split a long run of one
    # repeated value over several tasks; equal values are interchangeable for ranks.
    ordered = vals.orderBy(*[F.col(k).asc_nulls_first() for k in keys], F.col("_v").asc(), F.rand(17))
    ranked = (
        ordered.withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stats = (
        ranked.groupBy("_pid", *keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
        .collect()
    )
    parts_by_key: dict[tuple, list[tuple[int, int, int]]] = defaultdict(list)
    for r in stats:
        parts_by_key[tuple(r[k] for k in keys)].append((r["_pid"], r["_n"], r["_first"]))

    targets = []
    for key, parts in parts_by_key.items():
        parts.sort()
        total = sum(n for _, n, _ in parts)

        def row_at(rank: int, parts=parts) -> int:
            seen = 0
            for _, n, first in parts:
                if rank < seen + n:
                    return first + (rank - seen)
                seen += n
            raise ValueError("rank out of range")

        for q, p in enumerate(probs):
            lo, hi, frac = _ranks(p, total)
            targets.append((*key, q, "lo", row_at(lo), frac))
            targets.append((*key, q, "hi", row_at(hi), frac))

    key_fields = [vals.schema[k] for k in keys]
    schema = StructType(
        [StructField(f.name, f.dataType, True) for f in key_fields]
        + [
            StructField("q", IntegerType()),
            StructField("_role", StringType()),
            StructField("_row", LongType()),
            StructField("frac", DoubleType()),
        ]
    )
    wanted = spark.createDataFrame(targets, schema)
    fetched = ranked.select("_row", "_v").join(F.broadcast(wanted), on="_row", how="inner")
    return fetched.groupBy(*keys, "q").agg(
        F.max(F.when(F.col("_role") == "lo", F.col("_v"))).alias("lo"),
        F.max(F.when(F.col("_role") == "hi", F.col("_v"))).alias("hi"),
        F.max("frac").alias("frac"),
    )


def global_ranks(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` with ``_rank``: each row's 0-based position in the total order ``order``.

    The frame is range-partitioned and sorted by Spark, numbered inside each
    partition and checkpointed; one small row per partition gives the offsets,
    which are broadcast back. No task holds more than its own partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    numbered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    parts = sorted(
        (r["_pid"], r["_n"], r["_first"])
        for r in numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")).collect()
    )
    offsets, seen = [], 0
    for pid, n, first in parts:
        offsets.append((pid, seen - first))
        seen += n
    shift = spark.createDataFrame(offsets, "_pid int, _shift bigint")
    ranked = numbered.join(F.broadcast(shift), on="_pid", how="inner")
    return ranked.withColumn("_rank", F.col("_row") + F.col("_shift")).drop("_pid", "_row", "_shift")


def linear_interpolation(lo: Column, hi: Column, frac: Column) -> Column:
    """Linear interpolation between neighbouring ranks, evaluated as numpy does it."""
    diff = hi - lo
    return F.when(frac >= 0.5, hi - diff * (F.lit(1.0) - frac)).otherwise(lo + diff * frac)


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str]) -> DataFrame:
    """Exact, linearly interpolated percentiles per key, one column per name in ``names``."""
    points = quantile_points(df, keys, value, probs).withColumn(
        "_pv", linear_interpolation(F.col("lo"), F.col("hi"), F.col("frac"))
    )
    aggs = [F.max(F.when(F.col("q") == i, F.col("_pv"))).alias(name) for i, name in enumerate(names)]
    return points.groupBy(*keys).agg(*aggs)
