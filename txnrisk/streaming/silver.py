"""Streaming Silver: each micro-batch enriched with the merchant history as it stands, masked, scored and appended.

What has been committed is never written again. Velocity counts a card's records within one
arrival-time slot (one hour by default), and a slot can span micro-batches; merchant risk can change
after a transaction was scored. Both only change a few values of few rows, so they are kept in small
append-only tables beside Silver:

* ``<silver>_velocity``: transactions per slot and card, a row for each micro-batch that had some;
* ``<silver>_revisions``: newer merchant fields of single rows, see :func:`revise_silver`.

:func:`read_silver` puts the three together. Each micro-batch writes only partitions of its own
(arrival day, micro-batch), which its repetition after a failure replaces.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.config import DEFAULT_RULES, TOPIC_BATCH_SECONDS, RuleConfig
from txnrisk.functions.timefmt import arrival_slot
from txnrisk.operators.merchants import enrich, latest_merchant_risk
from txnrisk.operators.scoring import card_velocity_counts, mask, rescore, score, signal_flags
from txnrisk.schemas import MERCHANT_COLUMNS, SILVER_COLUMNS, SILVER_DDL, TRANSACTION_COLUMNS
from txnrisk.sources.topic import parse_transactions
from txnrisk.streaming.common import overwrite_partitions, path_exists, read_partitions, read_stored, with_trigger

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ["arrival_day", "epoch"]

#: Names a topic record in Silver and in its revisions.
RECORD_KEY = ["topic_partition", "topic_offset"]

RISK_FIELDS = [c for c in MERCHANT_COLUMNS if c != "merchant"]
_VELOCITY_KEY = ["_vk_batch", "_vk_card"]
_STORED_DDL = f"{SILVER_DDL}, topic_partition int, topic_offset bigint, arrival_day bigint, epoch bigint"
_VELOCITY_DDL = "_vk_batch bigint, _vk_card string, txn_count_in_batch int, arrival_day bigint, epoch bigint"
_REVISION_DDL = ("topic_partition int, topic_offset bigint, transaction_id string, score_on_arrival int, score_now int, risk_score int, "
                 "is_blacklisted boolean, last_flagged_date string, compliance_status string, last_updated string, revised_at timestamp")


def staged_records(records: DataFrame, slot_seconds: int = TOPIC_BATCH_SECONDS) -> DataFrame:
    """Parsed records with their arrival slot as ``batch_id``, their time of arrival and their place in the topic."""
    return parse_transactions(records, keep=["partition", "offset", "timestamp"]).select(
        *TRANSACTION_COLUMNS, arrival_slot(F.col("timestamp"), slot_seconds).alias("batch_id"), F.col("timestamp").alias("arrived_at"),
        F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"))


def append_silver(
    staged: DataFrame,
    epoch: int,
    enriched: DataFrame,
    silver_path: str,
    slot_seconds: int = TOPIC_BATCH_SECONDS,
    rules: RuleConfig = DEFAULT_RULES,
    as_of: str | date | None = None,
) -> list[int]:
    """Score one micro-batch and append it; returns the arrival days it wrote.

    ``enriched`` is ``staged`` with merchant fields. Its velocity counts are stored first, then the rows are
    scored with all counts of their slots so far.
    """
    spark, velocity_path = staged.sparkSession, f"{silver_path}_velocity"
    day = lambda slot: F.floor(F.col(slot) * F.lit(slot_seconds) / F.lit(86400)).cast("bigint")
    marks = lambda df, slot: df.withColumns({"arrival_day": day(slot), "epoch": F.lit(epoch).cast("bigint")})
    overwrite_partitions(marks(card_velocity_counts(staged), "_vk_batch"), velocity_path, PARTITION_COLUMNS)
    days = sorted(r[0] for r in staged.select(day("batch_id")).distinct().collect())
    counts = (read_partitions(spark, velocity_path, "arrival_day", days).filter(F.col("epoch") <= epoch)
              .groupBy(*_VELOCITY_KEY).agg(F.sum("txn_count_in_batch").cast("int").alias("txn_count_in_batch")))
    overwrite_partitions(marks(score(mask(enriched, as_of), counts, rules, keep=RECORD_KEY), "batch_id"), silver_path, PARTITION_COLUMNS)
    return days


def start_silver(
    records: DataFrame,
    merchant_history: Callable[[], DataFrame],
    silver_path: str,
    metrics_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    slot_seconds: int = TOPIC_BATCH_SECONDS,
    rules: RuleConfig = DEFAULT_RULES,
    as_of: str | date | None = None,
    query_name: str = "silver_transactions",
) -> StreamingQuery:
    """Start the Silver stream.

    ``merchant_history`` is called for every micro-batch, so merchant updates
    landed meanwhile are used by the next batch. Per micro-batch, rows written
    and rows flagged for each slot it wrote are logged and stored in
    ``metrics_path`` (one partition per micro-batch).
    """

    def process(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        spark, staged = batch.sparkSession, staged_records(batch, slot_seconds)
        enriched = enrich(staged, latest_merchant_risk(merchant_history()))
        days = append_silver(staged, epoch, enriched, silver_path, slot_seconds, rules, as_of)
        folders = [f"{silver_path.rstrip('/')}/arrival_day={d}/epoch={epoch}" for d in days]
        metrics = batch_metrics(spark.read.parquet(*folders)).withColumn("epoch", F.lit(epoch).cast("bigint"))
        overwrite_partitions(metrics, metrics_path, ["epoch"])
        for r in read_partitions(spark, metrics_path, "epoch", [epoch]).collect():
            log.info("Silver batch %s (slot %s): wrote %s rows (%s flagged)", epoch, r["batch_id"],
                     r["rows_written"], r["rows_flagged"])

    writer = records.writeStream.queryName(query_name).foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_silver(spark: SparkSession, silver_path: str, rules: RuleConfig = DEFAULT_RULES, keep: list[str] | None = None) -> DataFrame:
    """The Silver table as it stands, in the fixed column order with ``batch_id`` and any ``keep`` of :data:`RECORD_KEY`.

    Rows of cards that had more transactions in the same slot later, and rows with revised merchant
    fields, are scored again. Before the first micro-batch the table is empty.
    """
    path = silver_path.rstrip("/")
    rows, velocity, revisions = (read_stored(spark, p, ddl) for p, ddl in (
        (path, _STORED_DDL), (f"{path}_velocity", _VELOCITY_DDL), (f"{path}_revisions", _REVISION_DDL)))
    grown = velocity.groupBy(*_VELOCITY_KEY).agg(F.sum("txn_count_in_batch").cast("int").alias("txn_count_in_batch"), F.count("*").alias("parts"))
    keyed = rows.withColumns({"_vk_batch": F.col("batch_id"), "_vk_card": F.coalesce("cc_num_hash", F.lit(""))})
    current = rescore(keyed, grown.filter("parts > 1"), _VELOCITY_KEY, ["txn_count_in_batch"], rules)
    if path_exists(spark, f"{path}_revisions"):
        newest = revisions.groupBy(*RECORD_KEY).agg(F.max(F.struct("revised_at", *RISK_FIELDS)).alias("r")).select(*RECORD_KEY, "r.*")
        current = rescore(current, newest, RECORD_KEY, RISK_FIELDS, rules)
    return current.select(*SILVER_COLUMNS, "batch_id", *(keep or []))


def revise_silver(spark: SparkSession, silver_path: str, merchants: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Bring Silver rows up to date whose score is another with today's merchant risk; returns these rows.

    ``merchants`` is the merchant history. The rows found, with both scores and their new merchant
    fields, are appended to the revisions table; no other row changes. A second run finds nothing new.
    """
    stored = read_silver(spark, silver_path, rules, keep=RECORD_KEY)
    known = stored.select(*RECORD_KEY, "transaction_id", "merchant", "amt", "txn_count_in_batch", F.col("risk_score_computed").alias("score_on_arrival"))
    now = signal_flags(enrich(known, latest_merchant_risk(merchants)), rules).withColumnRenamed("risk_score_computed", "score_now")
    changed = now.filter("score_now <> score_on_arrival").select(
        *RECORD_KEY, "transaction_id", "score_on_arrival", "score_now", *RISK_FIELDS, F.current_timestamp().alias("revised_at"))
    path = f"{silver_path.rstrip('/')}_revisions"
    earlier = read_stored(spark, path, _REVISION_DDL).agg(F.max("revised_at")).first()[0]
    changed.write.mode("append").parquet(path)
    written = spark.read.schema(_REVISION_DDL).parquet(path)
    return written if earlier is None else written.filter(F.col("revised_at") > F.lit(earlier))


def batch_metrics(silver: DataFrame) -> DataFrame:
    """Rows written and rows flagged per Silver batch id."""
    return (
        silver.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("rows_written"), F.count_if(F.col("fraud_flag")).alias("rows_flagged"))
        .orderBy("batch_id")
    )
