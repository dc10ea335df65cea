"""Jobs over each card's own history in the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.config import REPORT_AS_OF
from txnrisk.operators import cards
from txnrisk.plans.inputs import read_input
from txnrisk.session import new_run_folder
from txnrisk.sources.tables import Lake, read_table, write_table


def rolling_card_signals(spark: SparkSession, data_dir: str, recent_seconds: int = cards.HOUR, usual_seconds: int = 30 * cards.DAY) -> DataFrame:
    """Per transaction: the card's transactions and spend of the last hour, and its usual amount of the month before."""
    return cards.rolling_card_signals(read_input(spark, data_dir, "txn_history"), recent_seconds, usual_seconds)


def impossible_travel(spark: SparkSession, data_dir: str, max_kmh: float = 900.0) -> DataFrame:
    """Transactions too far from the card's previous one for the time between."""
    return cards.impossible_travel(read_input(spark, data_dir, "txn_history"), max_kmh)


def dim_customers_history(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Customer dimension with validity periods, written as a Gold table."""
    path = Lake(new_run_folder(spark, "gold")).gold("dim_customers_history")
    write_table(cards.customer_versions(read_input(spark, data_dir, "txn_history"), as_of), path)
    return read_table(spark, path)
