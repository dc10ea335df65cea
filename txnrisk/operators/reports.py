"""Fraud-rate reports and top-k listings.

Every rate report has one shape: group, count all rows, sum the non-null
labels, and express the sum as a percentage of the count, rounded half-up to
two places from the exact quotient. Null keys form their own group and rows
with a null label still count in the denominator.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import RISK_BUCKET_TOP, RISK_BUCKETS
from txnrisk.functions.age import age_band
from txnrisk.functions.numeric import money, pct_half_up
from txnrisk.functions.timefmt import is_day_hour, is_weekend_day, parse_event_time
from txnrisk.schemas import SIGNAL_COLUMNS

DAY_LABEL = "Day (6am-10pm)"
NIGHT_LABEL = "Night (10pm-6am)"


def rate_table(df: DataFrame, keys: list[Column | str], count_name: str = "total_transactions") -> DataFrame:
    """``keys``, row count, fraud count (sum of non-null labels, null if none) and rate percent."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum("is_fraud").cast("bigint").alias("fraud_count"),
    )
    return agg.withColumn("fraud_rate_pct", pct_half_up(F.col("fraud_count"), F.col(count_name)))


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; null measures rank lowest, ties go to the smaller key (null last)."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def _by_rate(df: DataFrame, key: str | None = None) -> DataFrame:
    order = [F.col("fraud_rate_pct").desc_nulls_last()]
    if key:
        order.append(F.col(key).asc_nulls_last())
    return df.orderBy(*order)


def fraud_rate_by_category(txns: DataFrame) -> DataFrame:
    """Fraud rate per merchant category (exact text), highest first."""
    return _by_rate(rate_table(txns, ["category"]), "category")


def fraud_rate_by_state(txns: DataFrame, min_rows: int = 100, k: int = 10) -> DataFrame:
    """Top ``k`` states by fraud rate among states with at least ``min_rows`` transactions."""
    rated = rate_table(txns, ["state"]).filter(F.col("total_transactions") >= min_rows)
    return top_k(rated, "fraud_rate_pct", "state", k)


def fraud_rate_by_merchant(txns: DataFrame, min_rows: int = 30, k: int = 10) -> DataFrame:
    """Top ``k`` merchants by fraud rate among merchants with at least ``min_rows`` transactions."""
    rated = rate_table(txns, ["merchant"]).filter(F.col("total_transactions") >= min_rows)
    return top_k(rated, "fraud_rate_pct", "merchant", k)


def fraud_rate_by_day_night(txns: DataFrame) -> DataFrame:
    """Fraud rate for day hours (6 to 21) against all other rows, unreadable times included."""
    hour = F.hour(parse_event_time(F.col("event_timestamp")))
    period = F.when(is_day_hour(hour), F.lit(DAY_LABEL)).otherwise(F.lit(NIGHT_LABEL)).alias("time_period")
    return _by_rate(rate_table(txns, [period]), "time_period")


def fraud_rate_by_weekend(txns: DataFrame) -> DataFrame:
    """Fraud rate on Saturdays and Sundays against every other row."""
    ts = parse_event_time(F.col("event_timestamp"))
    day_type = F.when(is_weekend_day(ts), F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type")
    return rate_table(txns, [day_type]).orderBy("day_type")


def fraud_rate_by_hour(txns: DataFrame) -> DataFrame:
    """Fraud rate per hour of day; unreadable times form one null-hour group."""
    hour = F.hour(parse_event_time(F.col("event_timestamp"))).cast("int").alias("hour_of_day")
    return rate_table(txns, [hour]).orderBy(F.col("hour_of_day").asc_nulls_last())


def fraud_rate_by_gender(txns: DataFrame) -> DataFrame:
    """Fraud rate per gender text."""
    return _by_rate(rate_table(txns, ["gender"]), "gender")


def fraud_rate_by_age_group(txns: DataFrame, as_of: str | date | None = None) -> DataFrame:
    """Fraud rate per age band (unreadable birth dates count as the oldest band), highest first."""
    band = age_band(F.col("dob"), as_of).alias("age_group")
    return _by_rate(rate_table(txns, [band], count_name="txn_count"), "age_group")


def risk_bucket(score: Column) -> Column:
    """Report band of a merchant risk score; scores outside 0 to 100 fall in the end bands."""
    expr = None
    for upper, label in RISK_BUCKETS:
        expr = F.when(score < upper, label) if expr is None else expr.when(score < upper, label)
    return expr.otherwise(RISK_BUCKET_TOP)


def fraud_rate_by_risk_bucket(silver: DataFrame) -> DataFrame:
    """Fraud rate per band of the joined merchant risk score; rows without a score are left out."""
    scored = silver.filter(F.col("risk_score").isNotNull())
    return rate_table(scored, [risk_bucket(F.col("risk_score")).alias("risk_bucket")]).orderBy("risk_bucket")


def fraud_rate_by_signals(silver: DataFrame) -> DataFrame:
    """Fraud rate for each combination of the four rule signals present (a plain grouping)."""
    rated = rate_table(silver, SIGNAL_COLUMNS, count_name="txn_count")
    return rated.orderBy(F.col("fraud_rate_pct").desc_nulls_last(), *SIGNAL_COLUMNS)


def top_customers_by_spend(txns: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` full names by total spend from unmasked Bronze; namesakes merge.

    The name is first name, one space, last name as stored (null when either is
    null). Spend is summed exactly as decimals, so the total does not depend on
    the order rows are added in.
    """
    name = F.concat(F.col("customer_first_name"), F.lit(" "), F.col("customer_last_name")).alias("customer_full_name")
    spend = txns.groupBy(name).agg(F.sum(money(F.col("amt"))).cast("double").alias("total_spend"))
    return top_k(spend, "total_spend", "customer_full_name", k)


def exact_mean(value: Column) -> Column:
    """Mean of the non-null values, computed from an exact decimal sum; null when there are none."""
    return F.sum(money(value)).cast("double") / F.count(money(value))


def top_merchants_by_avg_amount(txns: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` merchants by mean amount, with the count of non-null transaction ids."""
    agg = txns.groupBy("merchant").agg(
        exact_mean(F.col("amt")).alias("avg_transaction_amount"),
        F.count("transaction_id").alias("total_transactions"),
    )
    return top_k(agg, "avg_transaction_amount", "merchant", k)


def top_merchants_by_volume(txns: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` merchants by number of non-null transaction ids."""
    agg = txns.groupBy("merchant").agg(F.count("transaction_id").alias("transaction_count"))
    return top_k(agg, "transaction_count", "merchant", k)


def top_merchants_by_fraud(txns: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` merchants by number of rows labelled fraud."""
    agg = txns.filter(F.col("is_fraud") == 1).groupBy("merchant").agg(F.count(F.lit(1)).alias("fraud_count"))
    return top_k(agg, "fraud_count", "merchant", k)


def top_merchants_by_flagged(silver: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` merchants by number of rows the rules flag."""
    agg = silver.filter(F.col("fraud_flag")).groupBy("merchant").agg(F.count(F.lit(1)).alias("fraud_count"))
    return top_k(agg, "fraud_count", "merchant", k)


def compliance_listing(silver: DataFrame) -> DataFrame:
    """Distinct (merchant, category, compliance status), ordered by status then category."""
    return (
        silver.select("merchant", "category", "compliance_status")
        .distinct()
        .orderBy(
            F.col("compliance_status").asc_nulls_last(),
            F.col("category").asc_nulls_last(),
            F.col("merchant").asc_nulls_last(),
        )
    )


def distinct_merchants(txns: DataFrame) -> DataFrame:
    """The set of non-null merchant texts seen in transactions."""
    return txns.select("merchant").filter(F.col("merchant").isNotNull()).distinct()
