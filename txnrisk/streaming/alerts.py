"""Running fraud-alert totals over the transaction stream, and the alert records they leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.config import TOPIC_BATCH_SECONDS
from txnrisk.functions.numeric import money
from txnrisk.functions.timefmt import arrival_slot
from txnrisk.operators.alerts import write_alerts
from txnrisk.sources.topic import parse_transactions
from txnrisk.streaming.common import with_trigger


def slot_exposure(records: DataFrame, slot_seconds: int = TOPIC_BATCH_SECONDS) -> DataFrame:
    """Streaming totals of fraud-labelled transactions per arrival slot: count and exact amount sum, in checkpointed state.

    Silver keeps the id, label and amount of each record unchanged, so the
    totals are taken from the parsed records without waiting for scoring. Slots
    without fraud count too: an alert that stands is raised again in each.
    """
    parsed = parse_transactions(records, keep=["timestamp"]).withColumn("read_at", F.current_timestamp())
    fraud = F.col("transaction_id").isNotNull() & (F.col("is_fraud") == 1)
    return parsed.groupBy(arrival_slot(F.col("timestamp"), slot_seconds).alias("batch_id")).agg(
        F.count_if(fraud).alias("frauds"), F.sum(F.when(fraud, money(F.col("amt")))).alias("exposure"),
        F.max("read_at").alias("read_at"))


def start_fraud_alert(
    records: DataFrame,
    totals_path: str,
    alerts_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    slot_seconds: int = TOPIC_BATCH_SECONDS,
    query_name: str = "fraud_alert",
) -> StreamingQuery:
    """Keep the alert totals current every micro-batch; append an alert record for each slot that calls for one.

    The running aggregate lives in Spark's state store under the checkpoint, so
    totals after a restart equal those of an uninterrupted run. It has one row per
    slot, which the latest totals and the slots' alerts are added up from. The totals
    overwrite ``totals_path``; a repeated micro-batch replaces its own alert records.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        so_far = Window.orderBy("batch_id")
        slots = batch.select(
            "batch_id", "read_at", F.sum("frauds").over(so_far).cast("bigint").alias("high_risk_count"),
            F.coalesce(F.sum("exposure").over(so_far), F.lit(0)).cast("double").alias("total_exposure_amount"),
        ).persist()
        try:
            latest = slots.agg(F.max(F.struct("batch_id", "high_risk_count", "total_exposure_amount")).alias("t"))
            totals = latest.select(F.coalesce("t.high_risk_count", F.lit(0)).cast("bigint").alias("high_risk_count"),
                                   F.coalesce("t.total_exposure_amount", F.lit(0.0)).alias("total_exposure_amount"))
            totals.withColumn("send_alert", F.col("high_risk_count") > 0).write.mode("overwrite").parquet(totals_path)
            # Slots that this micro-batch had records of carry its time; the others have their alerts already.
            now = slots.agg(F.max("read_at")).first()[0]
            if now is not None:
                write_alerts(slots.filter(F.col("read_at") == F.lit(now)), alerts_path, "stream", f"stream-{epoch:09d}")
        finally:
            slots.unpersist()

    writer = (
        slot_exposure(records, slot_seconds)
        .writeStream.queryName(query_name)
        .outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()
