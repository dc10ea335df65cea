"""Whole jobs over small table folders whose results can be counted by hand. All rows are made up."""

from __future__ import annotations

import json
from datetime import datetime

from tests.rows import merchants
from txnrisk.plans import batch

HISTORY = ("row_index long, trans_date_trans_time string, cc_num string, merchant string, category string, amt double, first string, last string, "
           "gender string, street string, city string, state string, zip string, lat double, long double, city_pop long, job string, dob string, "
           "trans_num string, unix_time long, merch_lat double, merch_long double, is_fraud long")


def write_history(spark, folder, rows: list[dict]) -> str:
    names = [c.split()[0] for c in HISTORY.split(", ")]
    full = [tuple({**dict.fromkeys(names), "row_index": i, "trans_date_trans_time": "2024-01-01 10:00:00", **r}.values()) for i, r in enumerate(rows)]
    spark.createDataFrame(full, HISTORY).write.parquet(f"{folder}/txn_history.parquet")
    merchants(spark, ("M", 80, False, None, "clear", "2024-01-01T00:00:00"), (None,) * 6).write.parquet(f"{folder}/merchant_updates.parquet")
    return str(folder)


def test_layer_counts_and_velocity(spark, tmp_path):
    rows = [{"trans_num": f"t{i}", "cc_num": "1", "is_fraud": int(i == 0)} for i in range(3)]  # three in one batch
    rows += [{"trans_num": "u", "cc_num": "2", "is_fraud": None}, {"trans_num": None, "cc_num": "3", "is_fraud": 1}]
    folder = write_history(spark, tmp_path, rows)
    assert batch.layer_counts(spark, folder).first().asDict() == {
        "bronze_transactions_rows": 5, "bronze_merchant_updates_rows": 2, "silver_rows": 5, "non_null_transaction_ids": 4, "labelled_fraud_rows": 2}
    assert [tuple(r) for r in batch.velocity_distribution(spark, folder).collect()] == [(0, 1, 1, 100.0), (1, 1, None, None), (3, 3, 1, 33.33)]
