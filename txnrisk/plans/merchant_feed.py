"""Jobs of the merchant-risk feed, streamed from the drop zone listed in ``merchant_drops``.

The listed files are landed first, see :func:`~txnrisk.streaming.feed.land_drop_files`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import REPORT_AS_OF
from txnrisk.plans.inputs import read_input, table_path
from txnrisk.plans.streams import RUN_TO_END, topic_stream
from txnrisk.schemas import MERCHANT_SCHEMA, MERCHANT_TOPIC, SILVER_DDL, TRANSACTION_SCHEMA
from txnrisk.session import new_run_folder
from txnrisk.sources.tables import Lake
from txnrisk.streaming.app import StreamingApp, run_streaming_app as _run_app
from txnrisk.streaming.common import read_stored
from txnrisk.streaming.feed import MESSAGE_DDL, REJECTS_DDL, land_drop_files, start_merchant_feed, start_merchant_publisher, stream_landed_files


def _landed(spark: SparkSession, data_dir: str, run: str, max_files: int = 10) -> str:
    landing = f"{run}/landing"
    land_drop_files(read_input(spark, data_dir, "merchant_drops"), landing, max_files)
    return landing


def run_feed(spark: SparkSession, data_dir: str, max_files: int = 10) -> Lake:
    """Land the drops, stream them through the feed to the end, and return the lake."""
    lake = Lake(new_run_folder(spark, "stream-feed"))
    files = stream_landed_files(spark, _landed(spark, data_dir, lake.root, max_files), 1)
    start_merchant_feed(files, lake.bronze_merchant_updates, lake.merchant_rejects, lake.checkpoint("merchant_feed"), RUN_TO_END).awaitTermination()
    return lake


def stream_merchant_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid merchant records landed in Bronze after the whole drop zone has streamed through."""
    return read_stored(spark, run_feed(spark, data_dir).bronze_merchant_updates, MERCHANT_SCHEMA)


def merchant_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid and unparsable feed records quarantined by the feed stream, with file, position and reason."""
    return read_stored(spark, run_feed(spark, data_dir).merchant_rejects, REJECTS_DDL)


def publish_merchant_feed(spark: SparkSession, data_dir: str, max_files: int = 10) -> DataFrame:
    """Valid merchant records as messages on the merchant topic; landed files are archived once published."""
    lake = Lake(new_run_folder(spark, "publish-feed"))
    files = stream_landed_files(spark, _landed(spark, data_dir, lake.root, max_files), 1, archive=f"{lake.root}/archive")
    topic = lake.path("topics", MERCHANT_TOPIC)
    start_merchant_publisher(files, topic, lake.merchant_rejects, lake.checkpoint("merchant_publisher"), RUN_TO_END).awaitTermination()
    return read_stored(spark, topic, MESSAGE_DDL)


def run_streaming_app(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Run the three streams together over the topic and the drop zone; rows in each output."""
    lake = Lake(new_run_folder(spark, "stream-app"))
    landing = _landed(spark, data_dir, lake.root)
    app = StreamingApp(
        lake=lake,
        transactions=lambda: topic_stream(spark, data_dir),
        merchant_files=lambda: stream_landed_files(spark, landing, 1),
        merchant_seed=table_path(data_dir, "merchant_updates"),
        trigger=RUN_TO_END,
        as_of=as_of,
    )
    _run_app(spark, app, until="all")
    outputs = {
        "bronze_transactions": (lake.bronze_transactions, TRANSACTION_SCHEMA),
        "bronze_merchant_updates": (lake.bronze_merchant_updates, MERCHANT_SCHEMA),
        "merchant_rejects": (lake.merchant_rejects, REJECTS_DDL),
        "silver_transactions": (lake.silver_transactions, SILVER_DDL),
    }
    counts = [read_stored(spark, path, schema).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, (path, schema) in outputs.items()]
    return reduce(DataFrame.unionByName, counts)
