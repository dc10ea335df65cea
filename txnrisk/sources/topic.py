"""The transaction topic: card-keyed JSON messages.

Each record carries one transaction as a UTF-8 JSON object under the canonical
names, keyed by the card number. The same parsing serves a Kafka stream, a
file stream of Kafka-shaped records and a batch read of such records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import ArrayType, StringType

from txnrisk.schemas import MERCHANT_COLUMNS, MERCHANT_SCHEMA, TOPIC_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from txnrisk.session import ANY_FILE_AGE

# Kafka-shaped record schema used when the topic is read from files.
TOPIC_RECORD_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


# A number in a text field, which the JSON parser would write anew: 1.50 as 1.5. Quotes within JSON text are escaped,
# so the pattern matches names of fields only.
_TEXT_FIELDS = "|".join(f.name for f in TRANSACTION_SCHEMA if isinstance(f.dataType, StringType))
_NUMBER_AS_TEXT = rf'"({_TEXT_FIELDS})"(\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}}])'


def parse_transactions(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode each ``value`` as one JSON object into the 21 canonical columns.

    Other fields are ignored and absent fields are null. A JSON number in a text
    column keeps its text. A field that does not fit its column type becomes null
    while the rest of the object still fills; a bare ``NaN`` amount becomes null.
    A null, empty, truncated or non-object value gives a row of 21 nulls, so no
    record is ever dropped. ``keep`` names record columns carried along in front.
    """
    text = F.regexp_replace(F.col("value").cast("string"), _NUMBER_AS_TEXT, '"$1"$2"$3"')
    parsed = F.from_json(text, TRANSACTION_SCHEMA, {"mode": "PERMISSIVE"})
    carried = [F.col(c) for c in (keep or [])]
    out = messages.select(*carried, parsed.alias("_txn"))
    cols = []
    for name in TRANSACTION_COLUMNS:
        col = F.col(f"_txn.{name}")
        if name == "amt":
            col = F.when(~F.isnan(col), col)
        cols.append(col.alias(name))
    return out.select(*[F.col(c) for c in (keep or [])], *cols)


def parse_merchant_updates(messages: DataFrame) -> DataFrame:
    """Decode merchant-topic values into the six merchant columns, one row per record.

    A value may hold a JSON array of records (as the feed publishes whole files)
    or a lone record object; both are read. An empty array holds no records. A
    value that parses as neither gives one all-null row, so no message disappears.
    """
    text = F.col("value").cast("string")
    as_array = F.from_json(text, ArrayType(MERCHANT_SCHEMA), {"mode": "PERMISSIVE"})
    as_object = F.from_json(text, MERCHANT_SCHEMA, {"mode": "PERMISSIVE"})
    is_array = F.coalesce(F.trim(text).startswith("["), F.lit(False)) & as_array.isNotNull()
    records = F.when(is_array, as_array).otherwise(F.array(as_object))
    return messages.select(F.inline(records)).select(*MERCHANT_COLUMNS)


def encode_merchant_updates(records: DataFrame) -> DataFrame:
    """Merchant records as messages ``(file_path, position, value)`` without keys.

    ``value`` is the UTF-8 JSON of the six merchant fields, nulls included; other fields are left out.
    """
    value = F.to_json(F.struct(*MERCHANT_COLUMNS), {"ignoreNullFields": "false"})
    return records.select("file_path", "position", F.encode(value, "UTF-8").alias("value"))


def encode_events(df: DataFrame, key: str = "cc_num", extra: list[str] | None = None) -> DataFrame:
    """Encode canonical rows as ``(key, value)`` messages.

    ``value`` is the UTF-8 JSON of the canonical fields (plus ``extra`` columns),
    every field present and nulls written as JSON null; ``key`` is the UTF-8 text
    of the card number, or ``nan`` when it is missing.
    """
    fields = [F.col(c) for c in TRANSACTION_COLUMNS + list(extra or [])]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(
        F.encode(F.coalesce(F.col(key).cast("string"), F.lit("nan")), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def read_topic_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of Kafka-shaped topic records stored as Parquet."""
    return spark.read.parquet(path).select(*TOPIC_COLUMNS)


def stream_topic_records(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Stream Kafka-shaped topic records landed as Parquet files in ``folder`` (an offline stand-in for Kafka).

    ``glob`` restricts the files read (for a folder that also holds other tables).
    """
    reader = spark.readStream.schema(TOPIC_RECORD_DDL).option("latestFirst", False).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def stream_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``(key, value)`` messages to a Kafka topic in one batch write."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
