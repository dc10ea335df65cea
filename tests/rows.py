"""Builders for small hand-made input rows (all values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.schemas import MERCHANT_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

BASE = {
    "transaction_id": None,
    "event_timestamp": "2024-01-05 12:00:00",
    "cc_num": "4000000000000001",
    "merchant": "M1",
    "category": "grocery",
    "amt": 10.0,
    "customer_first_name": "Ann",
    "customer_last_name": "Lee",
    "gender": "F",
    "street": "1 Main St",
    "city": "Town",
    "state": "CA",
    "zip": "90001",
    "lat": 34.0,
    "long": -118.0,
    "city_pop": 1000,
    "job": "Clerk",
    "dob": "1980-01-01",
    "merch_lat": 34.1,
    "merch_long": -118.1,
    "is_fraud": 0,
}


def txns(spark: SparkSession, *rows: dict, batch_id: int | None = 0) -> DataFrame:
    """Canonical transactions from partial dicts; ids default to T0, T1, ...; adds ``batch_id``."""
    full = []
    for i, r in enumerate(rows):
        row = {**BASE, "transaction_id": f"T{i}", **r}
        full.append(tuple(row[c] for c in TRANSACTION_COLUMNS))
    df = spark.createDataFrame(full, TRANSACTION_SCHEMA)
    from pyspark.sql import functions as F

    if "batch_id" in (rows[0] if rows else {}):
        return df
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def merchants(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Merchant risk records as (merchant, risk_score, is_blacklisted, last_flagged_date, status, last_updated)."""
    return spark.createDataFrame(list(rows), MERCHANT_SCHEMA)
