"""Data tests on the Gold tables, each returning its failure count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.joins import join_lookup

CHECK_COLUMNS = ["check_name", "failures", "should_warn", "should_error"]


def _named(name: str, failures: DataFrame) -> DataFrame:
    return failures.select(F.lit(name).alias("check_name"), F.col("failures").cast("bigint"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` that occur on more than one row."""
    repeats = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    return repeats.agg(F.count(F.lit(1)).alias("failures"))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no matching ``field`` in ``parent``.

    The child's rows are counted by key first, so the join gets each key once.
    """
    keys = parent.select(F.col(field).alias(column)).filter(F.col(column).isNotNull()).distinct()
    asked = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    orphans = join_lookup(asked, keys, [column], "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures"))


def check_no_negative_amounts(fact: DataFrame) -> DataFrame:
    """Fact rows with a negative amount; zero and null pass."""
    return fact.agg(F.count_if(F.col("amt") < 0).alias("failures"))


def check_report(checks: list[tuple[str, DataFrame]]) -> DataFrame:
    """Stack named failure counts; warn and error are both true exactly when a check fails."""
    stacked = reduce(DataFrame.unionByName, [_named(n, df) for n, df in checks])
    failing = F.col("failures") > 0
    return stacked.select("check_name", "failures", failing.alias("should_warn"), failing.alias("should_error"))


def gold_checks(customers: DataFrame, merchants: DataFrame, times: DataFrame, fact: DataFrame) -> DataFrame:
    """The Gold data tests: not-null keys, unique customers, both foreign keys, no negative amounts.

    The relationship checks compare the fact table with the distinct keys of
    each dimension.
    """
    customer_keys = customers.select("customer_id").distinct()
    merchant_keys = merchants.select("merchant_id").distinct()
    return check_report(
        [
            ("not_null_dim_customers_customer_id", check_not_null(customers, "customer_id")),
            ("unique_dim_customers_customer_id", check_unique(customers, "customer_id")),
            ("not_null_dim_merchants_merchant_id", check_not_null(merchants, "merchant_id")),
            ("not_null_dim_time_event_timestamp", check_not_null(times, "event_timestamp")),
            ("not_null_fact_transactions_transaction_id", check_not_null(fact, "transaction_id")),
            ("not_null_fact_transactions_customer_id", check_not_null(fact, "customer_id")),
            ("not_null_fact_transactions_merchant_id", check_not_null(fact, "merchant_id")),
            (
                "relationships_fact_transactions_customer_id",
                check_relationship(fact, "customer_id", customer_keys, "customer_id"),
            ),
            (
                "relationships_fact_transactions_merchant_id",
                check_relationship(fact, "merchant_id", merchant_keys, "merchant_id"),
            ),
            ("assert_no_negative_amounts", check_no_negative_amounts(fact)),
        ]
    )
