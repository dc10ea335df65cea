"""Gold star schema built from the Silver staging view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.timefmt import day_of_week0, is_day_hour, is_weekend_day, parse_event_time
from txnrisk.schemas import SIGNAL_COLUMNS, STAGING_COLUMNS

GOLD_TABLES = ["dim_customers", "dim_merchants", "dim_time", "fact_transactions"]


def stg_transactions(silver: DataFrame) -> DataFrame:
    """The 24 Silver columns the Gold models use; no filter, no deduplication."""
    return silver.select(*STAGING_COLUMNS)


def dim_customers(stg: DataFrame) -> DataFrame:
    """Distinct customer attribute combinations keyed by the card hash.

    A card whose holder moved, or whose text differs in case or spaces, yields
    several rows with the same ``customer_id``; the uniqueness check reports it.
    """
    return (
        stg.filter(F.col("cc_num_hash").isNotNull())
        .select(
            F.col("cc_num_hash").alias("customer_id"),
            "customer_first_name", "customer_last_name", "gender", "state", "city", "zip", "job", "age_group",
        )
        .distinct()
    )


def dim_merchants(stg: DataFrame) -> DataFrame:
    """Category and risk attributes from each merchant's most recent staged transaction.

    Most recent is the greatest event-time text, then the greatest transaction
    id (nulls lowest). A struct ``max`` keeps it a combining aggregate, so the
    busiest merchant is reduced map-side instead of sorted in one task.
    """
    latest = F.max(
        F.struct(
            "event_timestamp", "transaction_id", "category", "risk_score", "is_blacklisted", "compliance_status"
        )
    ).alias("_last")
    return (
        stg.filter(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(latest)
        .select(
            F.col("merchant").alias("merchant_id"),
            F.col("_last.category").alias("merchant_category"),
            F.col("_last.risk_score").alias("risk_score"),
            F.col("_last.is_blacklisted").alias("is_blacklisted"),
            F.col("_last.compliance_status").alias("compliance_status"),
        )
    )


def dim_time(stg: DataFrame) -> DataFrame:
    """Calendar attributes for each distinct non-null event-time text.

    Unreadable text keeps its row with null date, hour and weekday, is not a
    weekend and counts as night.
    """
    times = stg.select("event_timestamp").filter(F.col("event_timestamp").isNotNull()).distinct()
    ts = parse_event_time(F.col("event_timestamp"))
    hour = F.hour(ts)
    return times.select(
        "event_timestamp",
        F.to_date(ts).alias("date"),
        hour.cast("int").alias("hour_of_day"),
        day_of_week0(ts).cast("int").alias("day_of_week"),
        is_weekend_day(ts).alias("is_weekend"),
        F.when(is_day_hour(hour), F.lit("Day")).otherwise(F.lit("Night")).alias("time_period"),
    )


def fact_transactions(stg: DataFrame) -> DataFrame:
    """One row per staged transaction with an id; repeated transactions stay."""
    return stg.filter(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        "event_timestamp",
        F.col("cc_num_hash").alias("customer_id"),
        F.col("merchant").alias("merchant_id"),
        "amt",
        "is_fraud",
        "fraud_flag",
        "risk_score_computed",
        *SIGNAL_COLUMNS,
    )


def gold_tables(stg: DataFrame) -> dict[str, DataFrame]:
    """The four Gold tables from one staging frame."""
    return {
        "dim_customers": dim_customers(stg),
        "dim_merchants": dim_merchants(stg),
        "dim_time": dim_time(stg),
        "fact_transactions": fact_transactions(stg),
    }


def customer_profile_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids that appear on more than one dimension row, with how many."""
    return (
        customers.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("profile_count"))
        .filter(F.col("profile_count") > 1)
    )
