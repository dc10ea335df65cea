"""Shared streaming helpers: triggers and idempotent micro-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. ``{"availableNow": True}`` or ``{"processingTime": "30 seconds"}``."""
    return writer.trigger(**trigger) if trigger else writer


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing only the partitions it contains (a retried micro-batch rewrites the same ones).

    Rows are rebalanced on the partition columns first, so each partition is
    written by few tasks (not one small file per task and partition) while
    adaptive execution still splits a partition that is too large for one task.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitions(spark, root: str, column: str, values: list) -> DataFrame:
    """Read only the named partitions of a partitioned Parquet table (no listing of the whole table)."""
    paths = [f"{root.rstrip('/')}/{column}={v}" for v in values]
    return spark.read.option("basePath", root).parquet(*paths)


def read_stored(spark, path: str, schema) -> DataFrame:
    """The columns of ``schema`` of the table at ``path``; the table is empty as long as nothing has been written."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


def path_exists(spark, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
