"""Mixing of sources to target weights.

Each source's share of the tokens is raised to a power between 0 and 1, which favours small
sources. The power is found by bisection, so that the mixture has a wanted entropy or no
source repeats more often than allowed. A source's part is then dealt out as passes over its
documents, each in a random order of blocks; the last pass ends where the budget does.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnrisk.llm.common import read_documents

#: Passes over the most repeated source.
MAX_PASSES = 4.0

BISECTIONS = 60


@dataclass(frozen=True)
class SourcePlan:
    """Weight of a source in the mixture, and passes over its documents."""

    source: str | None
    tokens: int
    documents: int
    weight: float
    passes: float


def tempered(tokens: list[int], power: float) -> list[float]:
    """Normalised weights of the sources; sources without tokens weigh nothing."""
    most = max(tokens, default=0)
    raised = [(t / most) ** power if t else 0.0 for t in tokens]
    return [r / (sum(raised) or 1) for r in raised]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log2(w) for w in weights if w)


def passes_of(tokens: list[int], weights: list[float], budget: float | None) -> list[float]:
    """Passes over each source; without a budget, as many as use the least repeated source once."""
    if budget is None:
        budget = max((t / w for t, w in zip(tokens, weights, strict=True) if w), default=0)
    return [budget * w / t if t else 1.0 for t, w in zip(tokens, weights, strict=True)]


def find_power(tokens: list[int], budget: float | None, max_passes: float, target_entropy: float | None) -> float:
    """Smallest power (flattest mixture) within the limit on passes, or the one with the target entropy, by bisection.

    Passes and entropy both fall as the power grows. If not even the sources' own shares (power 1) reach the target,
    1 is returned.
    """

    def too_flat(power: float) -> bool:
        weights = tempered(tokens, power)
        if target_entropy is not None:
            return entropy(weights) > target_entropy
        return max(passes_of(tokens, weights, budget), default=0) > max_passes

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def plan_sources(sized: DataFrame, budget: float | None, max_passes: float, target_entropy: float | None) -> list[SourcePlan]:
    """Plans from ``(source, tokens)`` rows; one small row per source reaches the driver."""
    totals = sized.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")).collect()
    totals.sort(key=lambda r: (r["source"] is not None, r["source"]))
    tokens = [r["tokens"] for r in totals]
    weights = tempered(tokens, find_power(tokens, budget, max_passes, target_entropy))
    return [SourcePlan(r["source"], r["tokens"], r["documents"], w, p)
            for r, w, p in zip(totals, weights, passes_of(tokens, weights, budget), strict=True)]


def unit_hash(*columns: Column) -> Column:
    """Number from 0 to below 1, fixed by the columns' values."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**52)) / F.lit(float(2**52))


def mix(docs: DataFrame, budget: float | None = None, max_passes: float = MAX_PASSES, target_entropy: float | None = None,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as its source's passes ask for, with ``pass`` and ``position``.

    Tokens are words between white space. ``budget`` is the size of the mixture in tokens; without one, every document
    is used at least once. Sorting by ``position`` (0 to 1) interleaves the sources by weight. A null source is a
    source of its own; null and empty texts cost nothing. Rows that are equal in id and text are dealt alike.
    Columns named ``pass`` or ``position`` are replaced.

    A source of n documents has about the square root of n blocks, so neither the order of blocks nor the order within
    the block where the budget ends gathers more than a small part of a large source. Each document then decides alone.
    """
    kept = [c for c in docs.columns if c not in ("pass", "position")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(source_col).alias("source"), F.xxhash64(id_col, text_col).alias("mark"),
                       F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"))
    plans = plan_sources(rows.select("source", "tokens"), budget, max_passes, target_entropy)
    if not plans:
        return docs.select(*kept, F.lit(1).alias("pass"), F.lit(0.0).alias("position"))
    spark = docs.sparkSession
    # What a source still gets after its whole passes.
    wanted = spark.createDataFrame(
        [(p.source, max(1, round(math.sqrt(p.documents))), float(p.passes), math.floor(p.passes + 1e-9),
          max(0.0, p.passes - math.floor(p.passes + 1e-9)) * p.tokens) for p in plans],
        "planned string, blocks int, passes double, whole int, rest double")
    rows = rows.join(F.broadcast(wanted), F.col("source").eqNullSafe(F.col("planned"))).withColumn(
        "block", F.pmod("mark", F.col("blocks").cast("long")))

    def place(number: Column) -> tuple[Column, Column]:
        """Place of the document's block in a pass, and of the document in the block."""
        return unit_hash(F.col("source"), F.col("block"), number), unit_hash(F.col("mark"), number)

    block_at, row_at = place(F.col("whole") + 1)
    last = rows.filter("rest > 0").select("source", "tokens", "rest", block_at.alias("block_at"), row_at.alias("row_at"))
    so_far = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = last.groupBy("source", "rest", "block_at").agg(F.sum("tokens").alias("tokens"))
    edges = (blocks.withColumn("done", F.sum("tokens").over(so_far.orderBy("block_at"))).filter("done >= rest")
             .groupBy("source").agg(F.min(F.struct("block_at", (F.col("done") - F.col("tokens")).cast("double").alias("before"))).alias("edge"))
             .select(F.col("source").alias("cut"), "edge.*").collect())
    edge = spark.createDataFrame([tuple(e) for e in edges], "cut string, end_block double, before double")
    ends = (last.join(F.broadcast(edge), F.col("source").eqNullSafe(F.col("cut")) & (F.col("block_at") == F.col("end_block")))
            .withColumn("done", F.col("before") + F.sum("tokens").over(so_far.orderBy("row_at"))).filter("done >= rest")
            .groupBy("source", "end_block").agg(F.min("row_at").alias("end_row")).collect())
    end = spark.createDataFrame([tuple(e) for e in ends], "cut string, end_block double, end_row double")

    rows = rows.join(F.broadcast(end), F.col("source").eqNullSafe(F.col("cut")), "left")
    in_last = (block_at < F.col("end_block")) | (block_at == F.col("end_block")) & (row_at <= F.col("end_row"))
    copies = F.col("whole") + F.coalesce(in_last, F.lit(False)).cast("int")
    dealt = rows.filter(copies > 0).withColumn("pass", F.explode(F.sequence(F.lit(1), copies)))
    block_at, row_at = place(F.col("pass"))
    at = block_at + row_at / 2**20
    # The last pass ends early; what it uses is spread over the part of the order that it has.
    used = at / (F.col("end_block") + F.col("end_row") / 2**20) * (F.col("passes") - F.col("whole"))
    position = (F.col("pass") - 1 + F.when(F.col("pass") > F.col("whole"), used).otherwise(at)) / F.col("passes")
    return dealt.select(*(F.col("row").getField(c).alias(c) for c in kept), "pass", F.least(position, F.lit(1.0)).alias("position"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mixture uses, in which pass over their source, and where in the training order."""
    return mix(read_documents(spark, data_dir)).select("doc_id", "source", "pass", "position")
