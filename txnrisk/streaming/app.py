"""The streaming application: Bronze transactions, the merchant feed and Silver running together."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk.config import DEFAULT_RULES, TOPIC_BATCH_SECONDS, RuleConfig
from txnrisk.schemas import MERCHANT_COLUMNS, MERCHANT_SCHEMA
from txnrisk.sources.tables import Lake
from txnrisk.streaming.bronze import start_bronze_transactions
from txnrisk.streaming.common import read_stored
from txnrisk.streaming.feed import start_merchant_feed
from txnrisk.streaming.silver import start_silver


@dataclass(frozen=True)
class StreamingApp:
    """Sources and settings of the three streams.

    transactions:     returns a fresh stream of topic records (called once per query that reads the topic).
    merchant_files:   returns a stream of landed drop files for the merchant feed.
    merchant_seed:    optional path of merchant history loaded before the feed started.
    """

    lake: Lake
    transactions: Callable[[], DataFrame]
    merchant_files: Callable[[], DataFrame]
    merchant_seed: str | None = None
    trigger: dict | None = None
    slot_seconds: int = TOPIC_BATCH_SECONDS
    rules: RuleConfig = DEFAULT_RULES
    as_of: str | date | None = None


def merchant_history_reader(spark: SparkSession, app: StreamingApp) -> Callable[[], DataFrame]:
    """Reads the merchant history as it stands: the seed history plus every record the feed has landed."""

    def read() -> DataFrame:
        landed = read_stored(spark, app.lake.bronze_merchant_updates, MERCHANT_SCHEMA)
        return landed.unionByName(spark.read.parquet(app.merchant_seed).select(*MERCHANT_COLUMNS)) if app.merchant_seed else landed

    return read


def start_streaming_app(spark: SparkSession, app: StreamingApp) -> dict[str, StreamingQuery]:
    """Start the three streams, each with its own checkpoint below the lake root."""
    lake = app.lake
    return {
        "bronze_transactions": start_bronze_transactions(
            app.transactions(), lake.bronze_transactions, lake.checkpoint("bronze_transactions"), app.trigger
        ),
        "merchant_feed": start_merchant_feed(
            app.merchant_files(), lake.bronze_merchant_updates, lake.merchant_rejects,
            lake.checkpoint("merchant_feed"), app.trigger,
        ),
        "silver_transactions": start_silver(
            app.transactions(), merchant_history_reader(spark, app), lake.silver_transactions,
            lake.path("silver", "batch_metrics"), lake.checkpoint("silver_transactions"),
            trigger=app.trigger, slot_seconds=app.slot_seconds, rules=app.rules, as_of=app.as_of,
        ),
    }


def run_streaming_app(spark: SparkSession, app: StreamingApp, until: str = "any") -> dict[str, StreamingQuery]:
    """Run the application until one stream stops (``until="any"``) or all have stopped (``"all"``).

    A failure in any stream is raised. Restarting with the same lake resumes
    every stream from its own checkpoint.
    """
    spark.streams.resetTerminated()  # streams that ended earlier in the session do not count
    running = start_streaming_app(spark, app)
    if until == "all":
        for q in running.values():
            q.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()
    for q in running.values():
        if q.exception() is not None:
            raise q.exception()
    return running
