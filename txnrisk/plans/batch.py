"""Batch jobs over the history export and the merchant history.

Reports whose columns Silver keeps unchanged (category, state, merchant,
label, amount, ids, names) read the canonical rows directly and skip the
enrichment and scoring work; reports that need joined risk fields, scores or
masked values read Silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import REPORT_AS_OF
from txnrisk.operators import evaluation, profiling, reports, star
from txnrisk.operators.merchants import (
    blacklisted_merchants as _blacklisted,
    enrichment_coverage as _coverage,
    high_risk_merchants as _high_risk,
    latest_merchant_risk as _latest,
    merchant_risk_summary as _risk_summary,
)
from txnrisk.plans.inputs import canonical, merchant_updates, read_input, silver, unscored_silver
from txnrisk.schemas import TRANSACTION_COLUMNS
from txnrisk.session import new_run_folder
from txnrisk.sources.tables import Lake, read_table, write_table


# Silver


def build_silver_history(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Enriched, masked and scored history in the fixed Silver column order, with its six-hour batch id, as stored."""
    path = Lake(new_run_folder(spark, "silver")).silver_transactions
    write_table(silver(spark, data_dir, as_of=as_of), path)
    return read_table(spark, path)


def latest_merchant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current risk record per merchant."""
    return _latest(merchant_updates(spark, data_dir))


def merchant_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: feed records, time span, score range, current score, blacklisted records, statuses."""
    return _risk_summary(merchant_updates(spark, data_dir))


def high_risk_merchants(spark: SparkSession, data_dir: str, above: int = 70) -> DataFrame:
    """Risk records scored strictly above ``above`` over the whole merchant history."""
    return _high_risk(merchant_updates(spark, data_dir), above)


def blacklisted_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk records marking a merchant blacklisted over the whole merchant history."""
    return _blacklisted(merchant_updates(spark, data_dir))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many history rows found their merchant in the current risk feed."""
    return _coverage(canonical(spark, data_dir), _latest(merchant_updates(spark, data_dir)))


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of Bronze transactions, Bronze merchant updates and Silver, plus ids and labelled fraud."""
    bronze = canonical(spark, data_dir)
    parts = [
        bronze.agg(
            F.count(F.lit(1)).alias("bronze_transactions_rows"),
            F.count("transaction_id").alias("non_null_transaction_ids"),
            F.count_if(F.col("is_fraud") == 1).alias("labelled_fraud_rows"),
        ).select(F.lit("bronze").alias("_part"), "*"),
        merchant_updates(spark, data_dir).agg(F.count(F.lit(1)).alias("bronze_merchant_updates_rows")).select(
            F.lit("merchants").alias("_part"), "*"
        ),
        unscored_silver(spark, data_dir).agg(F.count(F.lit(1)).alias("silver_rows")).select(F.lit("silver").alias("_part"), "*"),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    names = [
        "bronze_transactions_rows",
        "bronze_merchant_updates_rows",
        "silver_rows",
        "non_null_transaction_ids",
        "labelled_fraud_rows",
    ]
    return stacked.agg(*[F.max(n).cast("bigint").alias(n) for n in names])


# Rate reports


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per merchant category, highest first: which kinds of merchants attract fraud."""
    return reports.fraud_rate_by_category(canonical(spark, data_dir))


def fraud_rate_by_state(spark: SparkSession, data_dir: str, min_rows: int = 100, k: int = 10) -> DataFrame:
    """Top states by fraud rate among states with at least ``min_rows`` transactions."""
    return reports.fraud_rate_by_state(canonical(spark, data_dir), min_rows, k)


def fraud_rate_by_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate in day hours (6 to 21) against night hours; unreadable times count as night."""
    return reports.fraud_rate_by_day_night(canonical(spark, data_dir))


def fraud_rate_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate on weekends against weekdays; unreadable times count as weekdays."""
    return reports.fraud_rate_by_weekend(canonical(spark, data_dir))


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate for each hour of the day, with unreadable times as one null-hour group."""
    return reports.fraud_rate_by_hour(canonical(spark, data_dir))


def fraud_rate_by_merchant(spark: SparkSession, data_dir: str, min_rows: int = 30, k: int = 10) -> DataFrame:
    """Top merchants by fraud rate among merchants with at least ``min_rows`` transactions."""
    return reports.fraud_rate_by_merchant(canonical(spark, data_dir), min_rows, k)


def fraud_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per gender value."""
    return reports.fraud_rate_by_gender(canonical(spark, data_dir))


def fraud_rate_by_age_group(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Fraud rate per customer age band (as of ``as_of``), highest first."""
    return reports.fraud_rate_by_age_group(canonical(spark, data_dir), as_of)


def fraud_rate_by_risk_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per band of the joined merchant risk score: does feed risk track real fraud?"""
    return reports.fraud_rate_by_risk_bucket(unscored_silver(spark, data_dir))


def fraud_rate_by_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate for each combination of the four rule signals present in Silver."""
    return reports.fraud_rate_by_signals(silver(spark, data_dir))


def compliance_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct merchant, category and compliance status combinations seen in Silver."""
    return reports.compliance_listing(unscored_silver(spark, data_dir))


def distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant names seen in transactions, which the merchant risk feed must cover."""
    return reports.distinct_merchants(read_input(spark, data_dir, "txn_history"))


# Top-k listings


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top customers by total spend, by full name from unmasked Bronze."""
    return reports.top_customers_by_spend(canonical(spark, data_dir), k)


def top_merchants_by_avg_amount(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top merchants by mean transaction amount."""
    return reports.top_merchants_by_avg_amount(canonical(spark, data_dir), k)


def top_merchants_by_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top merchants by number of transaction ids (Silver keeps ids and merchants unchanged)."""
    return reports.top_merchants_by_volume(canonical(spark, data_dir), k)


def top_merchants_by_fraud(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top merchants by number of rows labelled fraud."""
    return reports.top_merchants_by_fraud(canonical(spark, data_dir), k)


def top_merchants_by_flagged(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top merchants by number of rows the rules flag."""
    return reports.top_merchants_by_flagged(silver(spark, data_dir), k)


# Detection quality


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule flag against true label over the history: true and false positives and negatives."""
    return evaluation.confusion_matrix(silver(spark, data_dir))


def flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of history rows the rules flag as suspicious."""
    return evaluation.flag_rate(silver(spark, data_dir))


def holdout_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules validated on the held-out export, built exactly like the history Silver."""
    return evaluation.precision_recall(silver(spark, data_dir, table="txn_holdout"))


def cutoff_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every score cutoff the rules can produce, to weigh the choice of 50."""
    return evaluation.cutoff_tradeoff(silver(spark, data_dir))


def fit_rule_cutoff(spark: SparkSession, data_dir: str, min_recall: float = 60.0) -> DataFrame:
    """Cutoff learned on the history under a recall floor, then measured on the held-out export."""
    return evaluation.fit_rule_cutoff(
        silver(spark, data_dir), silver(spark, data_dir, table="txn_holdout"), min_recall
    )


def signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate with and without each single rule signal."""
    return evaluation.signal_lift(silver(spark, data_dir))


def daily_detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date of the history: flags, labels, confusion cells, precision and recall."""
    return evaluation.daily_detection_quality(silver(spark, data_dir))


def velocity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of per-batch card velocity and its fraud rate."""
    return evaluation.velocity_distribution(silver(spark, data_dir))


# Profiling and data quality


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and column overview of the raw export: positions, names, types, non-null counts."""
    return profiling.dataset_overview(read_input(spark, data_dir, "txn_history"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of every numeric column of the raw export."""
    return profiling.describe_numeric(read_input(spark, data_dir, "txn_history"))


def describe_amount_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary statistics of the amount for fraud and genuine rows separately."""
    return profiling.describe_by(canonical(spark, data_dir), "is_fraud", "amt")


def amount_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: row count and exact mean, median and maximum amount in cents."""
    return profiling.amount_by_label(canonical(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quartiles per label, for histories too large for exact ones."""
    return profiling.approx_amount_quantiles(canonical(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat an earlier identical canonical row."""
    return profiling.duplicate_row_count(canonical(spark, data_dir), TRANSACTION_COLUMNS)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per canonical column."""
    return profiling.null_counts(canonical(spark, data_dir), TRANSACTION_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per canonical column."""
    return profiling.distinct_counts(canonical(spark, data_dir), TRANSACTION_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per canonical column from mergeable sketches."""
    return profiling.approx_distinct_counts(canonical(spark, data_dir), TRANSACTION_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fraud and genuine labels among labelled rows."""
    return profiling.class_balance(canonical(spark, data_dir))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids that occur more than once in Bronze, most repeated first."""
    return profiling.duplicate_keys(canonical(spark, data_dir), "transaction_id")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent values of category, state, job and gender."""
    return profiling.top_values(canonical(spark, data_dir))


def top_groups_by_fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values with the highest share of labelled fraud for five descriptive columns."""
    return profiling.top_groups_by_fraud_share(canonical(spark, data_dir))


def top_groups_by_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values with the highest mean amount for five descriptive columns."""
    return profiling.top_groups_by_avg_amount(canonical(spark, data_dir))


def silver_pii_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit Silver for clear personal lines and card numbers leaking from each row's source."""
    return profiling.silver_pii_audit(unscored_silver(spark, data_dir, keep_source_card=True))


# Star schema (lazy views; refresh_gold writes them)


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of Silver with the 24 columns the Gold models use."""
    return star.stg_transactions(silver(spark, data_dir))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: distinct attribute combinations keyed by the card hash."""
    return star.dim_customers(unscored_silver(spark, data_dir))


def dim_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant dimension from each merchant's most recent staged transaction."""
    return star.dim_merchants(unscored_silver(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension: calendar attributes of each distinct event time."""
    return star.dim_time(unscored_silver(spark, data_dir))


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction fact table with keys, amount, label, score and the four signals."""
    return star.fact_transactions(star.stg_transactions(silver(spark, data_dir)))


def customer_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card hashes with more than one customer-dimension row (the uniqueness check's failures)."""
    return star.customer_profile_conflicts(dim_customers(spark, data_dir))
