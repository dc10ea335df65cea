"""Fraud exposure metrics and the alert decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.numeric import money

#: The alerts table: who raised an alert, after which micro-batch (null for batch runs), and at what totals.
ALERTS_DDL = "alerted_at timestamp, source string, batch_id bigint, high_risk_count bigint, total_exposure_amount double, written_by string"


def labelled_fraud() -> Column:
    """Default alert predicate: the row is labelled fraud (a null label does not match)."""
    return F.col("is_fraud") == 1


def fraud_exposure(fact: DataFrame, predicate: Column | None = None, above: int = 0) -> DataFrame:
    """Count and total amount of matching rows over all time, and whether to alert.

    The amount is summed exactly as decimals; with no match it is 0. ``send_alert``
    is true when the count is above ``above``.
    """
    match = F.coalesce(predicate if predicate is not None else labelled_fraud(), F.lit(False))
    metrics = fact.filter(match).agg(
        F.count(F.lit(1)).alias("high_risk_count"),
        F.coalesce(F.sum(money(F.col("amt"))), F.lit(0)).cast("double").alias("total_exposure_amount"),
    )
    return metrics.withColumn("send_alert", F.col("high_risk_count") > F.lit(above))


def alert_records(metrics: DataFrame, source: str = "batch") -> DataFrame:
    """Alert rows: the metrics of each decision that says to alert, stamped with the time.

    ``metrics`` may name the micro-batch after which they were taken (``batch_id``).
    """
    batch_id = F.col("batch_id") if "batch_id" in metrics.columns else F.lit(None)
    return metrics.filter(F.col("high_risk_count") > 0).select(
        F.current_timestamp().alias("alerted_at"),
        F.lit(source).alias("source"),
        batch_id.cast("bigint").alias("batch_id"),
        "high_risk_count",
        "total_exposure_amount",
    )


def write_alerts(metrics: DataFrame, path: str, source: str, written_by: str) -> None:
    """Add the alert records of one run or micro-batch, named ``written_by``, to the alerts table; earlier ones stay.

    The same run or micro-batch, repeated after a failure, replaces its own records only.
    """
    (alert_records(metrics, source).withColumn("written_by", F.lit(written_by)).coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("written_by").parquet(path))


def alert_history(alerts: DataFrame) -> DataFrame:
    """How exposure grew: ``(source, batch_id, high_risk_count, total_exposure_amount)`` per alert record.

    A slot whose records came in several micro-batches has left a record after each; the last one counts.
    """
    record = F.struct("written_by", "high_risk_count", "total_exposure_amount")
    stream = alerts.filter("source = 'stream'").groupBy("source", "batch_id").agg(F.max(record).alias("r")).select("source", "batch_id", "r.*")
    return alerts.filter("source <> 'stream'").select(*stream.columns).unionByName(stream).drop("written_by")
