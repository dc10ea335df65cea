"""Shared inputs of the jobs: the project tables and the Silver they derive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_RULES, HISTORY_BATCH_SECONDS, REPORT_AS_OF, RuleConfig
from txnrisk.operators.merchants import latest_merchant_risk
from txnrisk.operators.scoring import build_silver, enrich_and_mask, with_event_batches
from txnrisk.schemas import SIGNAL_COLUMNS, SILVER_COLUMNS
from txnrisk.sources.history import canonicalize, read_raw_history

#: Silver columns that need the card velocity.
SCORED_COLUMNS = {"txn_count_in_batch", *SIGNAL_COLUMNS, "risk_score_computed", "fraud_flag"}


def table_path(data_dir: str, name: str) -> str:
    """Location of a project table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one project table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def canonical(spark: SparkSession, data_dir: str, table: str = "txn_history") -> DataFrame:
    """Canonical Bronze rows of a history export (``txn_history`` or ``txn_holdout``)."""
    return canonicalize(read_raw_history(spark, table_path(data_dir, table)))


def merchant_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Bronze merchant-risk history (all records, repeats and all-null rows included)."""
    return read_input(spark, data_dir, "merchant_updates")


def silver(
    spark: SparkSession,
    data_dir: str,
    table: str = "txn_history",
    as_of: str = REPORT_AS_OF,
    rules: RuleConfig = DEFAULT_RULES,
) -> DataFrame:
    """Batch Silver of a history export: six-hour event-time batches, current merchant risk."""
    txns = with_event_batches(canonical(spark, data_dir, table), HISTORY_BATCH_SECONDS)
    latest = latest_merchant_risk(merchant_updates(spark, data_dir))
    return build_silver(txns, latest, rules=rules, as_of=as_of)


def unscored_silver(
    spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF, keep_source_card: bool = False
) -> DataFrame:
    """The rows of :func:`silver` without velocity, signals and scores, for jobs that read none of them."""
    rows = enrich_and_mask(canonical(spark, data_dir), latest_merchant_risk(merchant_updates(spark, data_dir)), as_of)
    source_card = [F.col("cc_num").alias("_source_cc_num")] if keep_source_card else []
    return rows.select(*(c for c in SILVER_COLUMNS if c not in SCORED_COLUMNS), *source_card)
