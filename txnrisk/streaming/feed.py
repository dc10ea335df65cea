"""Merchant feed: drop-zone files validated, then appended to Bronze merchant updates or published to their topic."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators.quantiles import global_ranks
from txnrisk.schemas import MERCHANT_COLUMNS
from txnrisk.session import ANY_FILE_AGE
from txnrisk.sources.dropzone import validate_merchant_files
from txnrisk.sources.topic import encode_merchant_updates
from txnrisk.streaming.common import overwrite_partitions, with_trigger

# A landed drop file: its path in the drop zone, modification time and whole text.
LANDED_FILE_DDL = "file_path string, modified_at timestamp, content string"

REJECTS_DDL = "file_path string, position int, reason string"

#: A message of the merchant topic, with the drop file and position of its record.
MESSAGE_DDL = "file_path string, position int, value binary"


def land_drop_files(drops: DataFrame, folder: str, max_files: int = 10) -> None:
    """Write drop files ``(file_path, modified_at, content)`` to a new landing folder, to be streamed oldest first.

    A landed file holds half of ``max_files`` drops. Stream one landed file per micro-batch: a restart may
    take up the listing that it interrupted together with the next one, and still has at most
    ``max_files``. Paths and times alone are sorted; the texts are written by as many tasks as there
    are landed files. Their modification times tell Spark's file source the order.
    """
    per_file = max(1, max_files // 2)
    order = global_ranks(drops.select("file_path", "modified_at"), [F.col("modified_at"), F.col("file_path")])
    group = order.select("file_path", F.floor(F.col("_rank") / per_file).alias("landed"))
    drops.join(group, "file_path").repartition("landed").write.partitionBy("landed").parquet(folder)

    jvm, conf = drops.sparkSession.sparkContext._jvm, drops.sparkSession.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    made = [(int(name.split("=")[1]), d.getPath()) for d in fs.listStatus(root) if (name := d.getPath().getName()).startswith("landed=")]

    def stamp(landed: tuple) -> None:
        for f in fs.listStatus(landed[1]):
            fs.setTimes(f.getPath(), 1000 * (landed[0] + 1), -1)

    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(stamp, made))


def stream_landed_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 10,
                        glob: str | None = None, archive: str | None = None) -> DataFrame:
    """Stream landed drop files, oldest first, ``max_files_per_trigger`` landed files per micro-batch.

    Unlike a raw directory listing, landing keeps files
    whose names start with '_'; the feed's own rule (skip names starting with
    '.') is applied when records are split. With ``archive``, a landed file is moved to
    that folder after its micro-batch is committed; those of the last one follow
    when the stream goes on.
    """
    reader = (
        spark.readStream.schema(LANDED_FILE_DDL)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .option("maxFileAge", ANY_FILE_AGE)
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return reader.parquet(landing_dir)


def _start_validated(files: DataFrame, valid, valid_path: str, rejects_path: str, checkpoint: str,
                     trigger: dict | None, query_name: str) -> StreamingQuery:
    """Write what ``valid`` makes of each micro-batch's valid records, and the rejects.

    Both outputs are written as the micro-batch's own partition
    (``feed_batch``), overwritten on a retry, so each file is accounted for
    exactly once across stops and restarts. Empty micro-batches are skipped.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        checked = validate_merchant_files(batch.select("file_path", "content")).persist()
        try:
            for rows, path in ((valid(checked.filter("is_valid")), valid_path),
                               (checked.filter("not is_valid").select("file_path", "position", "reason"), rejects_path)):
                overwrite_partitions(rows.withColumn("feed_batch", F.lit(epoch).cast("bigint")), path, ["feed_batch"])
        finally:
            checked.unpersist()

    writer = files.writeStream.queryName(query_name).foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def start_merchant_feed(files: DataFrame, updates_path: str, rejects_path: str, checkpoint: str,
                        trigger: dict | None = None, query_name: str = "merchant_feed") -> StreamingQuery:
    """Validate each micro-batch of files; append valid records to Bronze, rejects to a quarantine table, each once."""
    return _start_validated(files, lambda rows: rows.select(*MERCHANT_COLUMNS), updates_path, rejects_path, checkpoint, trigger, query_name)


def start_merchant_publisher(files: DataFrame, topic_path: str, rejects_path: str, checkpoint: str,
                             trigger: dict | None = None, query_name: str = "merchant_publisher") -> StreamingQuery:
    """Validate each micro-batch of files; publish valid records to the topic folder, one message each and once.

    Invalid records are never published; they go to a quarantine table.
    """
    return _start_validated(files, encode_merchant_updates, topic_path, rejects_path, checkpoint, trigger, query_name)
