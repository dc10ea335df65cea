"""Schemas and fixed column orders of the layer tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Canonical transaction columns, in Bronze order.
TRANSACTION_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("event_timestamp", StringType()),
        StructField("cc_num", StringType()),
        StructField("merchant", StringType()),
        StructField("category", StringType()),
        StructField("amt", DoubleType()),
        StructField("customer_first_name", StringType()),
        StructField("customer_last_name", StringType()),
        StructField("gender", StringType()),
        StructField("street", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("zip", StringType()),
        StructField("lat", DoubleType()),
        StructField("long", DoubleType()),
        StructField("city_pop", IntegerType()),
        StructField("job", StringType()),
        StructField("dob", StringType()),
        StructField("merch_lat", DoubleType()),
        StructField("merch_long", DoubleType()),
        StructField("is_fraud", IntegerType()),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# Raw history export names that differ from the canonical names.
RAW_RENAMES = {
    "trans_num": "transaction_id",
    "trans_date_trans_time": "event_timestamp",
    "first": "customer_first_name",
    "last": "customer_last_name",
}

# Merchant risk record, as landed in Bronze.
MERCHANT_SCHEMA = StructType(
    [
        StructField("merchant", StringType()),
        StructField("risk_score", IntegerType()),
        StructField("is_blacklisted", BooleanType()),
        StructField("last_flagged_date", StringType()),
        StructField("compliance_status", StringType()),
        StructField("last_updated", StringType()),
    ]
)
MERCHANT_COLUMNS = [f.name for f in MERCHANT_SCHEMA.fields]

# Silver column order; the sink is positional, so this order is part of the table definition.
SILVER_COLUMNS = [
    "transaction_id", "event_timestamp", "cc_num_hash", "merchant", "category",
    "amt", "customer_first_name", "customer_last_name", "gender", "street",
    "city", "state", "zip", "lat", "long", "city_pop",
    "job", "dob", "merch_lat", "merch_long", "is_fraud",
    "risk_score", "is_blacklisted", "last_flagged_date", "compliance_status", "last_updated",
    "txn_count_in_batch", "high_amount_flag", "high_velocity_flag",
    "high_risk_merchant_flag", "blacklisted_merchant_flag",
    "risk_score_computed", "age_group", "fraud_flag",
]

#: Types of the Silver columns.
_SILVER_TYPES = {
    **{f.name: f.dataType.simpleString() for f in [*TRANSACTION_SCHEMA, *MERCHANT_SCHEMA]},
    **dict.fromkeys(["txn_count_in_batch", "high_amount_flag", "high_velocity_flag", "high_risk_merchant_flag",
                     "blacklisted_merchant_flag", "risk_score_computed"], "int"),
    "cc_num_hash": "string", "age_group": "string", "fraud_flag": "boolean",
}
SILVER_DDL = ", ".join(f"`{c}` {_SILVER_TYPES[c]}" for c in SILVER_COLUMNS) + ", batch_id bigint"

SIGNAL_COLUMNS = [
    "high_amount_flag",
    "high_velocity_flag",
    "high_risk_merchant_flag",
    "blacklisted_merchant_flag",
]

# Staging view columns read by the Gold models.
STAGING_COLUMNS = [
    "transaction_id", "event_timestamp", "cc_num_hash", "merchant", "category", "amt",
    "customer_first_name", "customer_last_name", "gender", "state", "city", "zip", "job",
    "age_group", "is_fraud", "risk_score", "is_blacklisted", "compliance_status",
    "fraud_flag", "risk_score_computed",
    *SIGNAL_COLUMNS,
]

# Personal fields whose lines are masked in Silver.
MASKED_COLUMNS = ["customer_first_name", "customer_last_name", "street", "dob"]

# Kafka record shape used by the transaction topic.
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

TRANSACTION_TOPIC = "raw.transactions"
MERCHANT_TOPIC = "raw.merchant_updates"
