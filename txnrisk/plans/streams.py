"""Streaming jobs run to completion over the project tables.

The transaction topic table is read as a stream of Kafka-shaped records
(Spark's file source stands in for the broker), processed with an
``availableNow`` trigger, and the job returns the table it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_RULES, REPORT_AS_OF, TOPIC_BATCH_SECONDS, RuleConfig
from txnrisk.operators.merchants import enrich_as_of
from txnrisk.plans.inputs import read_input, table_path
from txnrisk.session import new_run_folder
from txnrisk.sources.tables import Lake
from txnrisk.sources.topic import stream_topic_records
from txnrisk.streaming.alerts import start_fraud_alert
from txnrisk.streaming.bronze import start_bronze_transactions
from txnrisk.streaming.clean import read_clean_transactions, start_clean_transactions, start_unusable_messages
from txnrisk.streaming.silver import append_silver, batch_metrics, read_silver, revise_silver, staged_records, start_silver

RUN_TO_END = {"availableNow": True}


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``txn_topic`` table of a data folder as a stream of topic records."""
    # A pattern matches the table whether it is one file or a folder of part files; a plain path must be a folder.
    return stream_topic_records(spark, f"{data_dir.rstrip('/')}/txn_topic.parque[t]")


def stream_bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into Bronze transactions and return the final Bronze table."""
    lake = Lake(new_run_folder(spark, "stream-bronze"))
    query = start_bronze_transactions(
        topic_stream(spark, data_dir), lake.bronze_transactions, lake.checkpoint("bronze_transactions"), RUN_TO_END
    )
    query.awaitTermination()
    return spark.read.parquet(lake.bronze_transactions)


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table with each transaction once; unusable messages go to a quarantine table."""
    lake = Lake(new_run_folder(spark, "stream-clean"))
    clean = lake.path("bronze", "clean_transactions")
    running = [
        start_clean_transactions(topic_stream(spark, data_dir), clean, lake.checkpoint("clean_transactions"), RUN_TO_END),
        start_unusable_messages(topic_stream(spark, data_dir), lake.path("bronze", "unusable_messages"),
                                lake.checkpoint("unusable_messages"), RUN_TO_END),
    ]
    for query in running:
        query.awaitTermination()
    return read_clean_transactions(spark, clean)


def run_silver_stream(spark: SparkSession, data_dir: str, slot_seconds: int = TOPIC_BATCH_SECONDS,
                      as_of: str = REPORT_AS_OF) -> Lake:
    """Run the Silver stream over the whole topic; returns the lake it wrote."""
    lake = Lake(new_run_folder(spark, "stream-silver"))
    updates = table_path(data_dir, "merchant_updates")
    query = start_silver(
        topic_stream(spark, data_dir),
        lambda: spark.read.parquet(updates),
        lake.silver_transactions,
        lake.path("silver", "batch_metrics"),
        lake.checkpoint("silver_transactions"),
        RUN_TO_END,
        slot_seconds=slot_seconds,
        as_of=as_of,
    )
    query.awaitTermination()
    return lake


def stream_silver(spark: SparkSession, data_dir: str, slot_seconds: int = TOPIC_BATCH_SECONDS) -> DataFrame:
    """Streaming Silver over the whole topic, one row per record, with its arrival slot (one hour by default)."""
    lake = run_silver_stream(spark, data_dir, slot_seconds)
    return read_silver(spark, lake.silver_transactions)


def silver_batch_metrics(spark: SparkSession, data_dir: str, slot_seconds: int = TOPIC_BATCH_SECONDS) -> DataFrame:
    """Rows written and flagged per Silver batch of the streamed topic."""
    lake = run_silver_stream(spark, data_dir, slot_seconds)
    return batch_metrics(read_silver(spark, lake.silver_transactions))


def rescore_silver(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Bring streamed Silver up to date with today's merchant risk; the records whose score that changes, with both scores.

    Silver is first written as it was scored on arrival, each record with the merchant risk known at that moment.
    """
    silver_path = Lake(new_run_folder(spark, "rescore")).silver_transactions
    staged = staged_records(read_input(spark, data_dir, "txn_topic"))
    updates = read_input(spark, data_dir, "merchant_updates")
    append_silver(staged, 0, enrich_as_of(staged, updates, "arrived_at"), silver_path, rules=rules, as_of=as_of)
    flagged = lambda score: F.col(score) >= rules.fraud_cutoff
    return revise_silver(spark, silver_path, updates, rules).select(
        F.col("topic_partition").alias("partition"), F.col("topic_offset").alias("offset"), "transaction_id", "score_on_arrival", "score_now",
        flagged("score_on_arrival").alias("flagged_on_arrival"), flagged("score_now").alias("flagged_now"))


def stream_fraud_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running alert totals after the whole topic has streamed through."""
    lake = Lake(new_run_folder(spark, "stream-alert"))
    totals = lake.gold("alert_totals")
    query = start_fraud_alert(
        topic_stream(spark, data_dir), totals, lake.gold("alerts"), lake.checkpoint("fraud_alert"), RUN_TO_END
    )
    query.awaitTermination()
    return spark.read.parquet(totals)
