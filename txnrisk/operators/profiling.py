"""Data profiling and data-quality measures of the transaction tables.

Per-column measures are computed in long form (one row per column and value,
built with ``inline`` over an array of structs), so one scan and one shuffle
serve every column instead of one job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from txnrisk.functions.numeric import money, ratio_half_up, round_money_half_up
from txnrisk.functions.privacy import has_clear_line
from txnrisk.operators.quantiles import exact_percentiles, quantile_points
from txnrisk.schemas import MASKED_COLUMNS

QUARTILES = [0.25, 0.5, 0.75]
QUARTILE_NAMES = ["p25", "p50", "p75"]


def _present(col: Column, is_floating: bool) -> Column:
    """True when the value is neither null nor NaN."""
    return col.isNotNull() & ~F.isnan(col) if is_floating else col.isNotNull()


def _floating(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("double", "float")


def _unpivot(df: DataFrame, columns: list[str], value: Column | None = None, carry: list[str] | None = None) -> DataFrame:
    """Long form ``carry..., column_name, value``; ``value`` maps a column name to its expression."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), (value(c) if value else F.col(c)).alias("value"))
            for c in columns
        ]
    )
    return df.select(*(carry or []), F.inline(pairs))


def dataset_overview(raw: DataFrame) -> DataFrame:
    """One row per stored column: position, name, Spark SQL type, non-null (and non-NaN) count, row count."""
    fields = raw.schema.fields
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            F.count_if(_present(F.col(f"`{f.name}`"), _floating(raw, f.name))).alias(f"_nn{i}")
            for i, f in enumerate(fields)
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows), F.col("_rows").alias("row_count"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the table, for a look at its values."""
    return df.limit(n)


def keep_frequent(df: DataFrame, key: str, min_rows: int = 100) -> DataFrame:
    """Rows whose ``key`` occurs on at least ``min_rows`` rows (null keys never qualify).

    The key counts are aggregated map-side and the rows are kept with a
    left-semi join, so no row is duplicated and no group is gathered whole.
    """
    frequent = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= min_rows)
        .select(key)
    )
    return df.join(frequent, on=key, how="left_semi")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in stored order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _describe(long: DataFrame, keys: list[str]) -> DataFrame:
    stats = long.groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    pct = exact_percentiles(long, keys, "value", QUARTILES, QUARTILE_NAMES)
    cond = [stats[k].eqNullSafe(pct[k]) for k in keys]
    joined = stats.join(pct, on=cond, how="left")
    return joined.select(
        *[stats[k] for k in keys], "count", "mean", "std", "min", *QUARTILE_NAMES, "max"
    )


def describe_numeric(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of numeric columns (NaN as null)."""
    columns = columns or numeric_columns(raw)

    def as_double(c: str) -> Column:
        col = F.col(f"`{c}`").cast("double")
        return F.when(~F.isnan(col), col)

    long = _unpivot(raw, columns, as_double)
    names = raw.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    described = names.join(_describe(long, ["column_name"]), "column_name", "left")  # a column without values has a row, too
    out = described.withColumn("count", F.coalesce("count", F.lit(0)))
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return out.orderBy(order)


def describe_by(df: DataFrame, key: str = "is_fraud", column: str = "amt") -> DataFrame:
    """:func:`describe_numeric` of one column per non-null key value."""
    long = df.filter(F.col(key).isNotNull()).select(F.col(key), F.col(column).cast("double").alias("value"))
    long = long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    return _describe(long, [key]).orderBy(key)


def amount_by_label(txns: DataFrame) -> DataFrame:
    """Per label (null a group): row count, and exact mean, median and maximum amount rounded half-up to cents."""
    stats = txns.groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(money(F.col("amt"))).alias("_sum"),
        F.count(money(F.col("amt"))).alias("_n"),
        F.max("amt").alias("_max"),
    )
    mid = quantile_points(txns, ["is_fraud"], "amt", [0.5])
    median = mid.select(
        F.col("is_fraud").alias("_label"),
        round_money_half_up((money(F.col("lo")) + money(F.col("hi"))) * F.lit(0.5)).alias("median_amount"),
    )
    joined = stats.join(median, stats["is_fraud"].eqNullSafe(median["_label"]), "left")
    return joined.select(
        "is_fraud",
        "txn_count",
        ratio_half_up(F.col("_sum"), F.col("_n")).alias("avg_amount"),
        "median_amount",
        round_money_half_up(F.col("_max")).alias("max_amount"),
    ).orderBy(F.col("is_fraud").asc_nulls_last())


def approx_amount_quantiles(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate amount quartiles per non-null label with an exact count; rank error about ``1/accuracy``."""
    labelled = txns.filter(F.col("is_fraud").isNotNull() & F.col("amt").isNotNull())
    q = F.percentile_approx("amt", QUARTILES, accuracy)
    agg = labelled.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "is_fraud", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    ).orderBy("is_fraud")


def duplicate_row_count(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows that repeat an earlier identical row (nulls equal): row count minus distinct rows."""
    cols = columns or df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count per column; empty text is not null."""
    cols = columns or df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
    return agg.select(F.inline(rows))


def _as_text(df: DataFrame, c: str) -> Column:
    """A value as comparable text: floating values by value (-0.0 equals 0.0), others as they are."""
    col = F.col(f"`{c}`")
    if _floating(df, c):
        col = col + F.lit(0.0)
    return col.cast("string")


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column (text compared exactly, doubles by value)."""
    cols = columns or df.columns
    # A small column index rather than the column name travels through the shuffle.
    pairs = F.array(*[F.struct(F.lit(i).alias("_c"), _as_text(df, c).alias("value")) for i, c in enumerate(cols)])
    long = df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
    per_value = long.distinct()
    counts = per_value.groupBy("_c").agg(F.count(F.lit(1)).alias("distinct_count"))
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "_c int, column_name string")
    return names.join(F.broadcast(counts), "_c", "left").select(
        "column_name", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count")
    ).orderBy("_c")


def approx_distinct_counts(
    df: DataFrame, columns: list[str] | None = None, lg_k: int = 14, exact_below: int = 150
) -> DataFrame:
    """Estimated distinct non-null values per column from HyperLogLog sketches (about 1% error at ``lg_k`` 14).

    One scan builds a bounded-size sketch per column. Columns whose estimate is
    under ``exact_below`` are recounted exactly on a second pass over just those
    columns (their distinct sets are tiny), so small cardinalities are exact.
    """
    cols = columns or df.columns
    sketch = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(_as_text(df, c), lg_k)).alias(c) for c in cols]
    )
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_est")) for c in cols])
    estimates = sketch.select(F.inline(rows))
    small = [r["column_name"] for r in estimates.filter(F.col("_est") < exact_below).collect()]
    if small:
        exact = distinct_counts(df, small).withColumnRenamed("distinct_count", "_exact")
        estimates = estimates.join(F.broadcast(exact), "column_name", "left")
    else:
        estimates = estimates.withColumn("_exact", F.lit(None).cast("bigint"))
    return estimates.select(
        "column_name", F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("approx_distinct")
    )


def class_balance(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Share of each non-null label value among labelled rows, unrounded."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy(F.lit(1)))
    return counts.select(label, (F.col("_n") / total).alias("share")).orderBy(label)


def duplicate_keys(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Key values (null included) on more than one row, most repeated first."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
        .orderBy(F.col("duplicate_count").desc(), F.col(key).asc_nulls_last())
    )


def _top_per_column(long: DataFrame, measure: str, k: int | dict[str, int]) -> DataFrame:
    """Keep the top rows per ``column_name`` by ``measure`` (null lowest), ties to the smaller value."""
    w = Window.partitionBy("column_name").orderBy(F.col(measure).desc_nulls_last(), F.col("value").asc())
    if isinstance(k, dict):
        limit = F.element_at(F.create_map(*[F.lit(x) for kv in k.items() for x in kv]), F.col("column_name"))
        largest = max(k.values())
    else:
        limit = F.lit(k)
        largest = k
    # The constant bound lets Spark keep only the top rows per column before the window shuffle.
    ranked = long.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= largest)
    return ranked.filter(F.col("_rank") <= limit).drop("_rank")


DESCRIPTIVE_COLUMNS = ["category", "state", "job", "gender"]
GROUP_COLUMNS = ["category", "merchant", "state", "job", "gender"]
TOP_K = {"category": 10, "merchant": 10, "state": 10, "job": 10, "gender": 2}


def top_values(df: DataFrame, columns: list[str] | None = None, k: dict[str, int] | int = TOP_K) -> DataFrame:
    """Most frequent non-null values per column; gender keeps 2, others 10 by default."""
    cols = columns or DESCRIPTIVE_COLUMNS
    long = _unpivot(df, cols).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    return _top_per_column(counts, "row_count", k).orderBy("column_name", F.col("row_count").desc(), "value")


def _group_measure(
    df: DataFrame, measure: Column, name: str, columns: list[str], k, min_rows: dict[str, int]
) -> DataFrame:
    long = _unpivot(df, columns, carry=["amt", "is_fraud"]).filter(F.col("value").isNotNull())
    agg = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_rows"), measure.alias(name))
    floor_rows = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in min_rows.items() for x in kv]), F.col("column_name")),
        F.lit(0),
    ) if min_rows else F.lit(0)
    kept = agg.filter(F.col("_rows") >= floor_rows).drop("_rows")
    return _top_per_column(kept, name, k).orderBy("column_name", F.col(name).desc_nulls_last(), "value")


def top_groups_by_fraud_share(
    df: DataFrame, columns: list[str] | None = None, k=TOP_K, min_rows: dict[str, int] | None = None
) -> DataFrame:
    """Values with the highest mean label per column (unrounded); merchants need 100 rows by default."""
    share = (F.sum("is_fraud") / F.count("is_fraud")).cast("double")
    return _group_measure(df, share, "fraud_share", columns or GROUP_COLUMNS, k, min_rows or {"merchant": 100})


def top_groups_by_avg_amount(
    df: DataFrame, columns: list[str] | None = None, k=TOP_K, min_rows: dict[str, int] | None = None
) -> DataFrame:
    """Values with the highest mean amount per column (unrounded); merchants need 100 rows by default."""
    mean = F.sum(money(F.col("amt"))).cast("double") / F.count(money(F.col("amt")))
    return _group_measure(df, mean, "avg_amount", columns or GROUP_COLUMNS, k, min_rows or {"merchant": 100})


def silver_pii_audit(silver: DataFrame, source_card: str = "_source_cc_num") -> DataFrame:
    """Rows checked, rows with a clear personal line, and rows leaking their own card number.

    ``silver`` carries the clear card number of each row's source in
    ``source_card`` (it is never stored); every text column is searched for it.
    """
    text_cols = [f.name for f in silver.schema.fields if f.dataType.typeName() == "string" and f.name != source_card]
    unmasked = None
    for c in MASKED_COLUMNS:
        cond = has_clear_line(F.col(c))
        unmasked = cond if unmasked is None else unmasked | cond
    card = F.col(source_card)
    leak = None
    for c in text_cols:
        cond = F.coalesce(F.col(c).contains(card), F.lit(False))
        leak = cond if leak is None else leak | cond
    return silver.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(unmasked).alias("unmasked_rows"),
        F.count_if(card.isNotNull() & leak).alias("card_number_leaks"),
    )
