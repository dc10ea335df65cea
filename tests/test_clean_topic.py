"""Each transaction once: copies far apart, late first copies, restarts, and messages without an id. All records are made up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from tests.test_streaming import FIRST_BATCH, RUN_TO_END, chunk_stream, finish, trigger_of
from txnrisk.sources.topic import TOPIC_RECORD_DDL
from txnrisk.streaming.clean import (
    UNUSABLE_DDL,
    read_clean_transactions,
    start_clean_transactions,
    start_unusable_messages,
)

START = datetime(2025, 1, 1)


def record(partition: int, offset: int, second: int, value) -> tuple:
    text = value if value is None or isinstance(value, str) else json.dumps(value)
    return (None, None if text is None else text.encode(), "raw.transactions", partition, offset, START + timedelta(seconds=second), 0)


def test_each_transaction_once_over_restarts(spark, tmp_path):
    files = [
        [record(0, 0, 10, {"transaction_id": "a", "amt": 1.0}), record(0, 1, 11, {"transaction_id": "a", "amt": 2.0}),
         record(1, 0, 10, {"transaction_id": "b", "amt": 3.0}), record(1, 1, 12, {"amt": 9.0}), record(1, 2, 13, "{cut")],
        [record(0, 2, 500_000, {"transaction_id": "a", "amt": 4.0}),  # a resend, days later
         record(2, 0, 9, {"transaction_id": "b", "amt": 5.0}),  # read later, though it had arrived first
         record(2, 1, 20, {"transaction_id": "c", "event_timestamp": "1999-01-01 00:00:00"}), record(1, 1, 12, {"amt": 9.0})],
        [record(2, 2, 8, {"transaction_id": "b", "amt": 6.0}), record(0, 3, 600_000, None), record(0, 4, 600_001, {"transaction_id": "c"})],
    ]
    folder = str(tmp_path / "topic")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, TOPIC_RECORD_DDL).coalesce(1).write.parquet(f"{folder}/part={i}")
    clean, unusable = str(tmp_path / "clean"), str(tmp_path / "unusable")
    for trigger in (FIRST_BATCH, RUN_TO_END, RUN_TO_END):
        finish(start_clean_transactions(chunk_stream(spark, folder, 1), clean, str(tmp_path / "c1"), trigger_of(trigger)), trigger)
        finish(start_unusable_messages(chunk_stream(spark, folder, 1), unusable, str(tmp_path / "c2"), trigger_of(trigger)), trigger)
    got = {r["transaction_id"]: (r["amt"], r["event_timestamp"]) for r in read_clean_transactions(spark, clean).collect()}
    assert got == {"a": (1.0, None), "b": (6.0, None), "c": (None, "1999-01-01 00:00:00")}
    # Three transactions and the replacements of b: two, or one if the restart reads two files at once.
    assert spark.read.parquet(clean).count() in (4, 5)
    aside = sorted(tuple(r) for r in spark.read.schema(UNUSABLE_DDL).parquet(unusable).collect())
    assert aside == [(0, 3, "not a readable transaction"), (1, 1, "no transaction id"), (1, 2, "not a readable transaction")]


def test_empty_topic(spark, tmp_path):
    folder, clean = str(tmp_path / "topic"), str(tmp_path / "clean")
    spark.createDataFrame([], TOPIC_RECORD_DDL).write.parquet(f"{folder}/part=0")
    start_clean_transactions(chunk_stream(spark, folder, 1), clean, str(tmp_path / "c"), RUN_TO_END).awaitTermination()
    assert read_clean_transactions(spark, clean).count() == 0
