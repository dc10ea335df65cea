"""Bronze transactions: every topic record parsed and appended unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnrisk.sources.topic import parse_merchant_updates, parse_transactions
from txnrisk.streaming.common import with_trigger


def start_bronze_transactions(
    records: DataFrame,
    bronze_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str = "bronze_transactions",
) -> StreamingQuery:
    """Parse each topic record into the 21 canonical columns and append it to Bronze.

    Resent and late records stay; unparsable ones become all-null rows. Spark's
    file sink commits each micro-batch in its metadata log, so a restart from
    the checkpoint neither loses nor repeats records, and a micro-batch with no
    new records writes nothing.
    """
    writer = (
        parse_transactions(records)
        .writeStream.format("parquet")
        .queryName(query_name)
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return with_trigger(writer, trigger).start()


def start_bronze_merchant_updates(
    records: DataFrame,
    updates_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str = "bronze_merchant_updates",
) -> StreamingQuery:
    """Parse merchant-topic records (arrays or lone objects) and append every record to Bronze, exactly once."""
    writer = (
        parse_merchant_updates(records)
        .writeStream.format("parquet")
        .queryName(query_name)
        .option("path", updates_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return with_trigger(writer, trigger).start()
