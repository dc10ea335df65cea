"""Layer tables: Bronze, Silver and Gold as Parquet folders below one root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnrisk.schemas import MERCHANT_SCHEMA, SILVER_DDL, TRANSACTION_SCHEMA


@dataclass(frozen=True)
class Lake:
    """Locations of the layer tables below ``root``."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    @property
    def bronze_transactions(self) -> str:
        return self.path("bronze", "transactions")

    @property
    def bronze_merchant_updates(self) -> str:
        return self.path("bronze", "merchant_updates")

    @property
    def merchant_rejects(self) -> str:
        return self.path("bronze", "merchant_rejects")

    @property
    def silver_transactions(self) -> str:
        return self.path("silver", "transactions_enriched")

    def gold(self, table: str) -> str:
        return self.path("gold", table)

    def checkpoint(self, name: str) -> str:
        return self.path("_checkpoints", name)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "append",
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write a layer table (append by default)."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a layer table."""
    return spark.read.format(fmt).load(path)


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_layers(spark: SparkSession, lake: Lake) -> None:
    """Declare the three layer namespaces and the typed Bronze and Silver tables.

    Existing tables are kept (``IF NOT EXISTS``), so re-running setup never empties them.
    """
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{lake.path(layer, '')}'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS bronze.transactions ({_ddl(TRANSACTION_SCHEMA)}) "
        f"USING parquet LOCATION '{lake.bronze_transactions}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS bronze.merchant_updates ({_ddl(MERCHANT_SCHEMA)}) "
        f"USING parquet LOCATION '{lake.bronze_merchant_updates}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS silver.transactions_enriched ({SILVER_DDL}) "
        f"USING parquet LOCATION '{lake.silver_transactions}'"
    )
