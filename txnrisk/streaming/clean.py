"""Each transaction once: the at-least-once topic turned into a table without resends.

Two streams run side by side. One keeps, for each transaction id, the record that reached the broker
first; the other sets aside records without an id. What has been seen is keyed state in the streams'
checkpoints, so copies are found however far apart they arrive, and a restart neither loses nor
repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from txnrisk.sources.topic import parse_transactions
from txnrisk.streaming.common import overwrite_partitions, with_trigger

#: Order in which records reached the broker.
ARRIVAL = ["timestamp", "partition", "offset"]

CLEAN_DDL = (", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TRANSACTION_SCHEMA)
             + ", arrival struct<timestamp: timestamp, partition: int, offset: bigint>, batch bigint, replaces boolean")
UNUSABLE_DDL = "partition int, offset bigint, reason string"


def first_arrivals(records: DataFrame) -> DataFrame:
    """Streaming aggregate: for each transaction id its first record, and when that and the id's last one were read.

    The time of reading is the micro-batch's own, which a repeated micro-batch keeps. It tells which
    first records are new.
    """
    parsed = parse_transactions(records, keep=ARRIVAL).filter(F.col("transaction_id").isNotNull())
    seen = parsed.select("transaction_id", F.struct(F.struct(*ARRIVAL).alias("arrival"), F.current_timestamp().alias("read_at"),
                                                    F.struct(*TRANSACTION_COLUMNS).alias("txn")).alias("record"))
    return seen.groupBy("transaction_id").agg(
        F.min("record").alias("first"), F.min("record.read_at").alias("first_read"), F.max("record.read_at").alias("last_read"))


def start_clean_transactions(records: DataFrame, clean_path: str, checkpoint: str, trigger: dict | None = None,
                             query_name: str = "clean_transactions") -> StreamingQuery:
    """Append each transaction once to ``clean_path``; :func:`read_clean_transactions` reads it.

    Each micro-batch writes a partition of its own, which a repeated micro-batch replaces. Should a copy
    turn up late that had reached the broker before the one written, it is added as its replacement.
    The state holds one record per id: on large topics use Spark's RocksDB state store.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        new = batch.filter(F.col("first.read_at") == F.col("last_read")).select(
            "first.txn.*", "first.arrival", F.lit(epoch).cast("bigint").alias("batch"), (F.col("first_read") < F.col("last_read")).alias("replaces"))
        overwrite_partitions(new, clean_path, ["batch", "replaces"])

    writer = (first_arrivals(records).writeStream.queryName(query_name).outputMode("update")
              .foreachBatch(process).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def start_unusable_messages(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                            query_name: str = "unusable_messages") -> StreamingQuery:
    """Append each record without a transaction id once to ``path``, with its partition, offset and the reason."""
    parsed = parse_transactions(records, keep=["partition", "offset"]).filter(F.col("transaction_id").isNull())
    something = F.coalesce(*(F.col(c).cast("string") for c in TRANSACTION_COLUMNS)).isNotNull()
    reason = F.when(something, "no transaction id").otherwise("not a readable transaction")
    writer = (parsed.select("partition", "offset", reason.alias("reason")).dropDuplicates(["partition", "offset"])
              .writeStream.format("parquet").queryName(query_name).option("path", path).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def read_clean_transactions(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean table: one row per transaction id, with the values of the record that arrived first.

    Replacements lie in partitions of their own and are few, so the table is otherwise read as written.
    """
    stored = spark.read.schema(CLEAN_DDL).parquet(clean_path)
    replaced = stored.filter("replaces").groupBy("transaction_id").agg(F.min(F.struct("arrival", F.struct(*TRANSACTION_COLUMNS).alias("txn"))).alias("first"))
    return (stored.filter("not replaces").join(replaced, "transaction_id", "left_anti").select(*TRANSACTION_COLUMNS)
            .unionByName(replaced.select("first.txn.*")))
