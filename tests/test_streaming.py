"""Streaming jobs: stream equals batch, restarts neither lose nor repeat rows, slots spanning micro-batches."""

from __future__ import annotations

import os
from datetime import datetime

import pyspark.sql.functions as F
import pytest
from pyspark.sql import Window

from tests.conftest import as_multiset
from txnrisk.operators.merchants import latest_merchant_risk
from txnrisk.operators.scoring import build_silver
from txnrisk.plans.inputs import read_input
from txnrisk.schemas import SILVER_COLUMNS
from txnrisk.sources.tables import Lake
from txnrisk.sources.topic import TOPIC_RECORD_DDL
from txnrisk.streaming.alerts import start_fraud_alert
from txnrisk.streaming.bronze import start_bronze_transactions
from txnrisk.streaming.feed import (
    LANDED_FILE_DDL,
    MESSAGE_DDL,
    land_drop_files,
    start_merchant_feed,
    start_merchant_publisher,
    stream_landed_files,
)
from txnrisk.streaming.silver import read_silver, staged_records, start_silver

RUN_TO_END = {"availableNow": True}
FIRST_BATCH = "first-batch"


def finish(query, trigger):
    """Wait for the query; for FIRST_BATCH stop it right after its first committed micro-batch."""
    import time

    if trigger == FIRST_BATCH:
        while not query.recentProgress and query.isActive:
            time.sleep(0.05)
        query.stop()
    else:
        query.awaitTermination()
    return query


def trigger_of(trigger):
    return RUN_TO_END if trigger == FIRST_BATCH else trigger


@pytest.fixture(scope="module")
def topic_chunks(spark, sf001, tmp_path_factory):
    """The topic table split into 6 Parquet files by offset order (one landing per file)."""
    folder = str(tmp_path_factory.mktemp("topic"))
    records = read_input(spark, sf001, "txn_topic")
    ordered = records.withColumn("_chunk", F.ntile(6).over(Window.orderBy("timestamp", "partition", "offset")))
    for i in range(1, 7):
        records_i = ordered.filter(F.col("_chunk") == i).drop("_chunk")
        records_i.coalesce(1).write.parquet(os.path.join(folder, f"chunk={i:02d}"))
    return folder, records


def chunk_stream(spark, folder, per_trigger):
    return spark.readStream.schema(
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    ).option("maxFilesPerTrigger", per_trigger).option("recursiveFileLookup", True).parquet(folder)


def batch_silver(spark, sf001, records):
    latest = latest_merchant_risk(read_input(spark, sf001, "merchant_updates"))
    return build_silver(staged_records(records), latest, as_of="2025-02-01").select(*SILVER_COLUMNS, "batch_id")


def test_silver_stream_equals_batch_across_micro_batches(spark, sf001, topic_chunks, tmp_path):
    folder, records = topic_chunks
    lake = Lake(str(tmp_path))
    updates = os.path.join(sf001, "merchant_updates.parquet")
    q = start_silver(
        chunk_stream(spark, folder, 1), lambda: spark.read.parquet(updates), lake.silver_transactions,
        lake.path("silver", "metrics"), lake.checkpoint("silver"), RUN_TO_END, as_of="2025-02-01",
    )
    q.awaitTermination()
    streamed = read_silver(spark, lake.silver_transactions)
    expected = batch_silver(spark, sf001, records)
    assert streamed.count() == records.count()
    assert as_multiset(streamed.collect()) == as_multiset(expected.collect())
    metrics = spark.read.parquet(lake.path("silver", "metrics"))
    assert metrics.select("epoch").distinct().count() == 6


def test_silver_restart_neither_loses_nor_repeats(spark, sf001, topic_chunks, tmp_path):
    folder, records = topic_chunks
    lake = Lake(str(tmp_path))
    updates = os.path.join(sf001, "merchant_updates.parquet")

    def run(trigger):
        q = start_silver(
            chunk_stream(spark, folder, 2), lambda: spark.read.parquet(updates), lake.silver_transactions,
            lake.path("silver", "metrics"), lake.checkpoint("silver"), trigger_of(trigger), as_of="2025-02-01",
        )
        return finish(q, trigger)

    run(FIRST_BATCH)
    partial = read_silver(spark, lake.silver_transactions).count()
    assert 0 < partial <= records.count()
    run(RUN_TO_END)
    streamed = read_silver(spark, lake.silver_transactions)
    assert as_multiset(streamed.collect()) == as_multiset(batch_silver(spark, sf001, records).collect())


def test_bronze_stream_restart_and_alert_totals(spark, sf001, topic_chunks, tmp_path):
    folder, records = topic_chunks
    lake = Lake(str(tmp_path))
    for trigger in (FIRST_BATCH, RUN_TO_END):
        finish(start_bronze_transactions(chunk_stream(spark, folder, 2), lake.bronze_transactions,
                                         lake.checkpoint("bronze"), trigger_of(trigger)), trigger)
        finish(start_fraud_alert(chunk_stream(spark, folder, 2), lake.gold("totals"), lake.gold("alerts"),
                                 lake.checkpoint("alert"), trigger_of(trigger)), trigger)
    bronze = spark.read.parquet(lake.bronze_transactions)
    assert bronze.count() == records.count()
    from txnrisk.sources.topic import parse_transactions

    assert as_multiset(bronze.collect()) == as_multiset(parse_transactions(records).collect())
    fraud = bronze.filter(F.col("transaction_id").isNotNull() & (F.col("is_fraud") == 1))
    totals = spark.read.parquet(lake.gold("totals")).collect()[0]
    assert totals["high_risk_count"] == fraud.count()
    assert totals["send_alert"] == (fraud.count() > 0)


def test_merchant_feed_takes_at_most_ten_files_per_batch_and_each_once(spark, tmp_path):
    import json

    good = {"merchant": "M", "risk_score": 7, "is_blacklisted": False, "last_flagged_date": None,
            "compliance_status": "clear", "last_updated": "2025-01-01T00:00:00"}
    landing = str(tmp_path / "landing")
    # made-up drop files; one is hidden and one is deliberately not JSON
    rows = []
    for i in range(23):
        name = f"dz/2025/01/{i:02d}/" + ("." if i == 3 else "_" if i == 4 else "") + f"merchant_batch_{i}.json"
        content = json.dumps([{**good, "merchant": f"M{i}"}]) if i != 5 else "not json"
        rows.append((name, content))
    drops = spark.createDataFrame([(n, datetime(2025, 1, 1 + (i * 7) % 23), c) for i, (n, c) in enumerate(rows)], LANDED_FILE_DDL)
    land_drop_files(drops, landing, 10)
    lake = Lake(str(tmp_path / "lake"))
    for trigger in (FIRST_BATCH, RUN_TO_END):
        q = start_merchant_feed(stream_landed_files(spark, landing, 1), lake.bronze_merchant_updates,
                                lake.merchant_rejects, lake.checkpoint("feed"), trigger_of(trigger))
        finish(q, trigger)
    valid = spark.read.parquet(lake.bronze_merchant_updates)
    rejects = spark.read.parquet(lake.merchant_rejects)
    # every file here holds one record, so records per micro-batch bound the files per micro-batch
    per_batch = valid.select("feed_batch").unionByName(rejects.select("feed_batch")).groupBy("feed_batch").count()
    counts = [r["count"] for r in per_batch.collect()]
    assert len(counts) >= 3 and max(counts) <= 10
    # the oldest files come first
    first = {int(r["merchant"][1:]) * 7 % 23 for r in valid.filter("feed_batch = 0").collect()}
    assert max(first) < 10
    assert sorted(r["merchant"] for r in valid.collect()) == sorted(f"M{i}" for i in range(23) if i not in (3, 5))
    assert [r["file_path"] for r in rejects.collect()] == ["dz/2025/01/05/merchant_batch_5.json"]


def test_bronze_merchant_updates_stream_appends_every_record_once(spark, tmp_path):
    from txnrisk.streaming.bronze import start_bronze_merchant_updates

    record = '{"merchant": "M%d", "risk_score": 5, "is_blacklisted": false, "last_flagged_date": null, ' \
             '"compliance_status": "clear", "last_updated": "2025-01-01T00:00:00"}'
    folder = str(tmp_path / "merchant_topic")
    for i in range(3):
        values = [(f"[{record % (10 * i)}, {record % (10 * i + 1)}]".encode(),), ((record % (10 * i + 2)).encode(),)]
        spark.createDataFrame(values, "value binary").write.parquet(f"{folder}/part={i}")
    lake = Lake(str(tmp_path / "lake"))
    for trigger in (FIRST_BATCH, RUN_TO_END):
        stream = spark.readStream.schema("value binary").option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True).parquet(folder)
        finish(start_bronze_merchant_updates(stream, lake.bronze_merchant_updates, lake.checkpoint("m"),
                                             trigger_of(trigger)), trigger)
    merchants = sorted(r["merchant"] for r in spark.read.parquet(lake.bronze_merchant_updates).collect())
    assert merchants == sorted(f"M{10 * i + j}" for i in range(3) for j in range(3))


def test_longer_arrival_slots_merge_batches(spark, data_root):
    from txnrisk.plans.streams import stream_silver

    folder = os.path.join(data_root, "sf0.001")
    hourly = stream_silver(spark, folder)
    two_hourly = stream_silver(spark, folder, slot_seconds=7200)
    assert hourly.count() == two_hourly.count()
    assert two_hourly.select("batch_id").distinct().count() <= hourly.select("batch_id").distinct().count()
    # every row's two-hour group contains its one-hour group, so velocity only grows
    total = F.sum("txn_count_in_batch").alias("v")
    assert two_hourly.agg(total).collect()[0]["v"] >= hourly.agg(total).collect()[0]["v"]


def test_silver_never_rewrites_a_committed_partition(spark, sf001, topic_chunks, tmp_path):
    folder, records = topic_chunks
    lake = Lake(str(tmp_path / "lake"))
    landing = tmp_path / "landing"
    landing.mkdir()
    updates = os.path.join(sf001, "merchant_updates.parquet")
    written: dict[str, int] = {}
    for i in range(1, 7):
        os.symlink(os.path.join(folder, f"chunk={i:02d}"), landing / f"chunk={i:02d}")
        start_silver(spark.readStream.schema(TOPIC_RECORD_DDL).parquet(str(landing)), lambda: spark.read.parquet(updates), lake.silver_transactions,
                     lake.path("silver", "metrics"), lake.checkpoint("silver"), RUN_TO_END, as_of="2025-02-01").awaitTermination()
        files = {str(p): p.stat().st_mtime_ns for p in (tmp_path / "lake" / "silver").rglob("*.parquet")}
        assert written.items() <= files.items()
        written = files
    assert spark.read.parquet(lake.silver_transactions).count() == records.count()  # each row was written once
    assert as_multiset(read_silver(spark, lake.silver_transactions).collect()) == as_multiset(batch_silver(spark, sf001, records).collect())


def test_silver_of_a_topic_without_records_is_empty(spark, tmp_path):
    assert read_silver(spark, str(tmp_path / "silver")).columns == [*SILVER_COLUMNS, "batch_id"]
    assert read_silver(spark, str(tmp_path / "silver")).count() == 0


def test_revised_merchant_risk_changes_only_the_rows_it_concerns(spark, tmp_path):
    import json

    from tests.rows import merchants
    from txnrisk.operators.merchants import enrich_as_of
    from txnrisk.streaming.silver import append_silver, revise_silver

    # made-up transactions; M1's risk rises between the first and the second, and M2's falls later
    messages = [("a", "M1", 1, 0), ("b", "M1", 3, 1), ("c", "M2", 3, 2), ("d", "M3", 3, 3), (None, None, 3, 4)]
    rows = [(None, json.dumps({"transaction_id": t, "merchant": m, "cc_num": f"card {t}", "amt": 300.0}).encode(), "raw.transactions", 0, offset,
             datetime(2025, 1, day), 0) for t, m, day, offset in messages]
    feed = [("M1", 10, False, None, "clear", "2024-12-01T00:00:00"), ("M1", 90, True, None, "flagged", "2025-01-02T00:00:00.5"),
            ("M2", 80, False, None, "clear", "2025-01-03T00:00:00"), ("M2", 5, False, None, "clear", "2025-01-04T00:00:00"),
            ("M3", 71, False, None, "clear", None), ("M3", 72, False, None, "clear", "soon")]
    staged, updates, silver = staged_records(spark.createDataFrame(rows, TOPIC_RECORD_DDL)), merchants(spark, *feed), str(tmp_path / "silver")
    append_silver(staged, 0, enrich_as_of(staged, updates, "arrived_at"), silver)
    before = {r["transaction_id"]: r.asDict() for r in read_silver(spark, silver).collect()}
    assert {t: r["risk_score_computed"] for t, r in before.items()} == {"a": 25, "b": 70, "c": 50, "d": 25, None: 25}
    changed = {r["transaction_id"]: (r["score_on_arrival"], r["score_now"]) for r in revise_silver(spark, silver, updates).collect()}
    assert changed == {"a": (25, 70), "c": (50, 25), "d": (25, 50)}
    after = {r["transaction_id"]: r.asDict() for r in read_silver(spark, silver).collect()}
    assert {t: r["risk_score_computed"] for t, r in after.items()} == {"a": 70, "b": 70, "c": 25, "d": 50, None: 25}
    assert after["a"]["is_blacklisted"] and after["c"]["risk_score"] == 5 and after["b"] == before["b"] and after[None] == before[None]
    assert revise_silver(spark, silver, updates).count() == 0


def test_published_files_are_archived_and_published_once(spark, tmp_path):
    import json

    # made-up records; one field is extra, one is missing, and every second record is invalid
    record = {"last_updated": "2025-01-01T00:00:00", "extra": 1, "merchant": 'A "B" \\ \n\u0001 é', "risk_score": 7, "is_blacklisted": False,
              "compliance_status": "clear"}
    drops = [(f"dz/{i:02d}.json", datetime(2025, 1, 1 + i), json.dumps([record, {**record, "risk_score": "x"}])) for i in range(9)]
    landing, archive, topic, rejects = (str(tmp_path / n) for n in ("landing", "archive", "topic", "rejects"))
    land_drop_files(spark.createDataFrame(drops, LANDED_FILE_DDL), landing, 4)
    for trigger in (FIRST_BATCH, RUN_TO_END, RUN_TO_END):
        finish(start_merchant_publisher(stream_landed_files(spark, landing, 1, archive=archive), topic, rejects, str(tmp_path / "c"), trigger_of(trigger)), trigger)
    messages = spark.read.schema(MESSAGE_DDL).parquet(topic).collect()
    assert sorted((m["file_path"], m["position"]) for m in messages) == [(d[0], 0) for d in drops]
    assert {bytes(m["value"]).decode() for m in messages} == {
        '{"merchant":"A \\"B\\" \\\\ \\n\\u0001 é","risk_score":7,"is_blacklisted":false,"last_flagged_date":null,'
        '"compliance_status":"clear","last_updated":"2025-01-01T00:00:00"}'}
    assert spark.read.parquet(rejects).count() == 9
    left, moved = (len(list((tmp_path / n).rglob("part-*.parquet"))) for n in ("landing", "archive"))
    assert left <= 1 and left + moved == 5


def test_application_runs_with_a_clean_feed_and_an_empty_topic(spark, tmp_path):
    import json

    from txnrisk.plans.merchant_feed import run_streaming_app
    from txnrisk.schemas import MERCHANT_SCHEMA

    good = {"merchant": "M", "risk_score": 7, "is_blacklisted": False, "compliance_status": "clear", "last_updated": "2025-01-01T00:00:00"}
    spark.createDataFrame([("dz/1.json", datetime(2025, 1, 1), json.dumps(good))], LANDED_FILE_DDL).write.parquet(str(tmp_path / "merchant_drops.parquet"))
    spark.createDataFrame([], TOPIC_RECORD_DDL).write.parquet(str(tmp_path / "txn_topic.parquet"))
    spark.createDataFrame([], MERCHANT_SCHEMA).write.parquet(str(tmp_path / "merchant_updates.parquet"))
    counts = {r["table_name"]: r["row_count"] for r in run_streaming_app(spark, str(tmp_path)).collect()}
    assert counts == {"bronze_transactions": 0, "bronze_merchant_updates": 1, "merchant_rejects": 0, "silver_transactions": 0}
