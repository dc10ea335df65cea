"""Detection quality: confusion counts, precision and recall, cutoffs and signal lift.

All metrics are computed in one aggregation pass over Silver; score cutoffs
work on the tiny per-score distribution, never on the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_RULES, RuleConfig
from txnrisk.functions.numeric import pct_half_up
from txnrisk.functions.timefmt import parse_event_time
from txnrisk.operators.reports import rate_table
from txnrisk.operators.scoring import possible_scores
from txnrisk.schemas import SIGNAL_COLUMNS

_TRADEOFF_COLUMNS = ["cutoff", "true_positives", "false_positives", "false_negatives", "precision_pct", "recall_pct"]


def _confusion_aggs(flag: Column) -> list[Column]:
    label = F.col("is_fraud")
    return [
        F.count_if(flag & (label == 1)).alias("true_positives"),
        F.count_if(flag & (label == 0)).alias("false_positives"),
        F.count_if(~flag & (label == 1)).alias("false_negatives"),
        F.count_if(~flag & (label == 0)).alias("true_negatives"),
    ]


def confusion_matrix(silver: DataFrame) -> DataFrame:
    """Fraud flag against label in one row; rows with another label fall in no cell."""
    return silver.agg(*_confusion_aggs(F.col("fraud_flag")))


def with_precision_recall(confusion: DataFrame) -> DataFrame:
    """Add precision and recall percentages (half-up, 2 places; null on a zero denominator)."""
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return confusion.withColumns(
        {"precision_pct": pct_half_up(tp, tp + fp), "recall_pct": pct_half_up(tp, tp + fn)}
    )


def precision_recall(silver: DataFrame) -> DataFrame:
    """Confusion counts with precision and recall."""
    return with_precision_recall(confusion_matrix(silver))


def flag_rate(silver: DataFrame) -> DataFrame:
    """Percent of rows flagged (half-up, 2 places); null when there are no rows."""
    return silver.agg(
        pct_half_up(F.count_if(F.col("fraud_flag")), F.count(F.lit(1))).alias("my_detection_flag_rate_pct")
    )


def cutoff_tradeoff(silver: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Confusion counts, precision and recall at every score the rules can produce, used as a cutoff.

    One pass counts, for every possible cutoff at once, the labelled rows at or
    above it and the positives below it; the single result row is then unpivoted
    into one row per cutoff.
    """
    score, label = F.col("risk_score_computed"), F.col("is_fraud")
    cells = []
    for c in possible_scores(rules):
        cells.append(
            F.struct(
                F.lit(c).alias("cutoff"),
                F.count_if((score >= c) & (label == 1)).alias("true_positives"),
                F.count_if((score >= c) & (label == 0)).alias("false_positives"),
                F.count_if(~(score >= c) & (label == 1)).alias("false_negatives"),
            )
        )
    table = silver.agg(F.array(*cells).alias("_cells")).select(F.inline("_cells"))
    return with_precision_recall(table).select(*_TRADEOFF_COLUMNS)


def fit_rule_cutoff(
    train_silver: DataFrame,
    holdout_silver: DataFrame,
    min_recall: float = 60.0,
    rules: RuleConfig = DEFAULT_RULES,
) -> DataFrame:
    """Choose the cutoff with the best training precision among those with recall >= ``min_recall``.

    Ties go to the higher cutoff and a null precision ranks below any value; when
    no cutoff qualifies, 0 is chosen. The chosen cutoff is then measured on the
    held-out Silver.
    """
    train = cutoff_tradeoff(train_silver, rules)
    qualifies = F.coalesce(F.col("recall_pct") >= F.lit(float(min_recall)), F.lit(False))
    ranked = train.withColumn("_q", qualifies).filter(F.col("_q") | (F.col("cutoff") == 0))
    chosen = ranked.orderBy(
        F.col("_q").desc(), F.col("precision_pct").desc_nulls_last(), F.col("cutoff").desc()
    ).limit(1)
    chosen = chosen.select(
        "cutoff",
        F.col("precision_pct").alias("train_precision_pct"),
        F.col("recall_pct").alias("train_recall_pct"),
    )
    holdout = cutoff_tradeoff(holdout_silver, rules).select(
        "cutoff",
        F.col("precision_pct").alias("holdout_precision_pct"),
        F.col("recall_pct").alias("holdout_recall_pct"),
    )
    return chosen.join(holdout, on="cutoff", how="left")


def signal_lift(silver: DataFrame) -> DataFrame:
    """Fraud rate with and without each single signal.

    One pass computes, for each signal and value, the row count and the label
    sum; the single result row is unpivoted and values that never occur dropped.
    """
    cells = []
    for signal in SIGNAL_COLUMNS:
        for value in (0, 1):
            hit = F.col(signal) == value
            cells.append(
                F.struct(
                    F.lit(signal).alias("signal"),
                    F.lit(value).alias("flag_value"),
                    F.count_if(hit).alias("txn_count"),
                    F.sum(F.when(hit, F.col("is_fraud"))).cast("bigint").alias("fraud_count"),
                )
            )
    table = silver.agg(F.array(*cells).alias("_cells")).select(F.inline("_cells"))
    present = table.filter(F.col("txn_count") > 0)
    rated = present.withColumn("fraud_rate_pct", pct_half_up(F.col("fraud_count"), F.col("txn_count")))
    return rated.orderBy("signal", "flag_value")


def daily_detection_quality(silver: DataFrame) -> DataFrame:
    """Detection quality per event date: volume, flags, labels, confusion cells, precision and recall.

    Rows with an unreadable event time form one null-date group. Used to watch
    whether the rules drift from day to day.
    """
    day = F.to_date(parse_event_time(F.col("event_timestamp"))).alias("event_date")
    daily = silver.groupBy(day).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("fraud_flag")).alias("flagged_count"),
        F.count_if(F.col("is_fraud") == 1).alias("labelled_fraud_count"),
        *_confusion_aggs(F.col("fraud_flag"))[:3],
    )
    return with_precision_recall(daily).orderBy(F.col("event_date").asc_nulls_last())


def velocity_distribution(silver: DataFrame) -> DataFrame:
    """Rows and fraud rate per card-velocity value."""
    return rate_table(silver, ["txn_count_in_batch"], count_name="txn_count").orderBy("txn_count_in_batch")
