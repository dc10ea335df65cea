"""Rule boundaries, velocity, masking, age bands and enrichment of Silver (hand-made rows)."""

from __future__ import annotations

from tests.rows import merchants, txns
from txnrisk.config import RuleConfig
from txnrisk.operators.merchants import enrich, latest_merchant_risk
from txnrisk.operators.scoring import build_silver, possible_scores, signal_flags
from txnrisk.schemas import SILVER_COLUMNS

NO_MERCHANTS = (None, None, None, None, None, None)


def silver_of(spark, *rows, feed=None, as_of="2024-02-01", batch_id=0):
    updates = merchants(spark, *(feed or [("M0", 1, False, None, "clear", "2024-01-01")]))
    return build_silver(txns(spark, *rows, batch_id=batch_id), latest_merchant_risk(updates), as_of=as_of)


def by_id(df):
    return {r["transaction_id"]: r for r in df.collect()}


def test_amount_flag_is_strictly_above_200(spark):
    out = by_id(silver_of(spark, {"amt": 200.0}, {"amt": 200.01}, {"amt": None}, {"amt": -5.0}))
    assert [out[f"T{i}"]["high_amount_flag"] for i in range(4)] == [0, 1, 0, 0]


def test_velocity_marks_every_row_of_a_card_with_three_in_a_batch(spark):
    two = [{"cc_num": "A"}] * 2
    three = [{"cc_num": "B"}] * 3
    out = silver_of(spark, *two, *three).collect()
    flags = {(r["transaction_id"], r["txn_count_in_batch"], r["high_velocity_flag"]) for r in out}
    assert flags == {("T0", 2, 0), ("T1", 2, 0), ("T2", 3, 1), ("T3", 3, 1), ("T4", 3, 1)}


def test_velocity_does_not_add_up_across_batches(spark):
    a = txns(spark, {"cc_num": "C"}, {"cc_num": "C"}, batch_id=1)
    b = txns(spark, {"cc_num": "C", "transaction_id": "X"}, batch_id=2)
    latest = latest_merchant_risk(merchants(spark, ("M0", 1, False, None, "clear", "2024-01-01")))
    out = build_silver(a.unionByName(b), latest).collect()
    assert sorted(r["txn_count_in_batch"] for r in out) == [1, 2, 2]
    assert all(r["high_velocity_flag"] == 0 for r in out)


def test_velocity_counts_ids_and_treats_null_cards_as_one_card(spark):
    rows = [{"cc_num": None}, {"cc_num": None}, {"cc_num": None, "transaction_id": None}]
    out = silver_of(spark, *rows).collect()
    assert [r["txn_count_in_batch"] for r in out] == [2, 2, 2]
    assert all(r["cc_num_hash"] is None for r in out)


def test_merchant_risk_threshold_and_unmatched(spark):
    feed = [("R69", 69, False, None, "clear", "2024-01-01"), ("R70", 70, False, None, "clear", "2024-01-01")]
    out = by_id(silver_of(spark, {"merchant": "R69"}, {"merchant": "R70"}, {"merchant": "nope"}, feed=feed))
    assert [out[f"T{i}"]["high_risk_merchant_flag"] for i in range(3)] == [0, 1, 0]
    assert out["T2"]["risk_score"] is None and out["T2"]["compliance_status"] is None


def test_weights_and_cutoff(spark):
    feed = [("BL", 10, True, None, "clear", "2024-01-01"), ("HR", 90, False, None, "clear", "2024-01-01")]
    out = by_id(silver_of(spark, {"merchant": "BL", "amt": 500.0}, {"merchant": "HR", "amt": 500.0}, feed=feed))
    assert (out["T0"]["risk_score_computed"], out["T0"]["fraud_flag"]) == (45, False)
    assert (out["T1"]["risk_score_computed"], out["T1"]["fraud_flag"]) == (50, True)


def test_all_sixteen_signal_combinations(spark):
    rows = []
    for amount in (0, 1):
        for velocity in (0, 1):
            for risk in (0, 1):
                for black in (0, 1):
                    rows.append((amount, velocity, risk, black))
    df = spark.createDataFrame(
        [(300.0 if a else 1.0, 3 if v else 1, 80 if r else 10, bool(b)) for a, v, r, b in rows],
        "amt double, txn_count_in_batch int, risk_score int, is_blacklisted boolean",
    )
    out = signal_flags(df).collect()
    flagged = sum(1 for r in out if r["fraud_flag"])
    assert flagged == 9
    for r in out:
        single = r["high_amount_flag"] + r["high_velocity_flag"] + r["high_risk_merchant_flag"] + r["blacklisted_merchant_flag"]
        if single <= 1:
            assert not r["fraud_flag"]
    assert possible_scores(RuleConfig()) == [0, 20, 25, 30, 45, 50, 55, 70, 75, 80, 100]


def test_age_bands_at_boundaries(spark):
    # as_of 2024-02-01; a dob `days` days earlier gives int(days / 365.25) whole years
    import datetime as dt

    as_of = dt.date(2024, 2, 1)
    ages = [17, 25, 26, 35, 36, 50, 51, 65, 66]
    rows = []
    for age in ages:
        dob = as_of - dt.timedelta(days=int(age * 365.25) + 1)
        rows.append({"dob": dob.isoformat()})
    rows.append({"dob": None})
    rows.append({"dob": "30/04/1968"})
    out = by_id(silver_of(spark, *rows))
    got = [out[f"T{i}"]["age_group"] for i in range(len(rows))]
    assert got == ["18-25", "18-25", "26-35", "26-35", "36-50", "36-50", "51-65", "51-65", "65+", "65+", "65+"]


def test_masking_keeps_null_and_empty_and_masks_each_line(spark):
    rows = [
        {"customer_first_name": "Ann", "street": "12 Long Road\nFlat 3"},
        {"customer_first_name": "", "street": None},
        {"customer_first_name": None, "dob": "1970-05-05", "street": "\nx\n"},
    ]
    out = by_id(silver_of(spark, *rows))
    assert out["T0"]["customer_first_name"] == "***MASKED***"
    assert out["T0"]["street"] == "***MASKED***\n***MASKED***"
    assert out["T1"]["customer_first_name"] == "" and out["T1"]["street"] is None
    assert out["T2"]["customer_first_name"] is None
    assert out["T2"]["street"] == "\n***MASKED***\n"
    assert out["T2"]["dob"] == "***MASKED***"
    assert "cc_num" not in silver_of(spark, {}).columns


def test_card_hash_is_sha256_hex(spark):
    import hashlib

    # a made-up card number for the test
    out = silver_of(spark, {"cc_num": "4000123412341234"}).collect()[0]
    assert out["cc_num_hash"] == hashlib.sha256(b"4000123412341234").hexdigest()


def test_newest_merchant_record_wins_and_ties_break_on_values(spark):
    feed = [
        ("M", 10, False, None, "clear", "2024-01-02T00:00:00"),
        ("M", 90, True, None, "flagged", "2024-01-01T00:00:00"),
        ("M", 10, False, None, "clear", "2024-01-02T00:00:00"),
        ("T", 5, False, None, "clear", "2024-01-03"),
        ("T", 7, False, None, "clear", "2024-01-03"),
        ("N", 99, True, None, "clear", None),
        ("N", 1, False, None, "clear", "2023-01-01"),
        (None, 50, True, None, "clear", "2025-01-01"),
    ]
    latest = {r["merchant"]: r for r in latest_merchant_risk(merchants(spark, *feed)).collect()}
    assert set(latest) == {"M", "T", "N"}
    assert latest["M"]["risk_score"] == 10
    assert latest["T"]["risk_score"] == 7
    assert latest["N"]["risk_score"] == 1


def test_enrichment_keeps_every_row_once(spark):
    feed = [("M1", 80, False, None, "clear", "2024-01-01"), ("M1", 20, False, None, "clear", "2023-01-01")]
    t = txns(spark, {"merchant": "M1"}, {"merchant": "m1"}, {"merchant": None}, {"merchant": "M1 "})
    out = enrich(t, latest_merchant_risk(merchants(spark, *feed))).collect()
    assert len(out) == 4
    assert sorted((r["merchant"] or "", r["risk_score"] or 0) for r in out) == [("", 0), ("M1", 80), ("M1 ", 0), ("m1", 0)]


def test_silver_column_order(spark):
    assert silver_of(spark, {}).columns == SILVER_COLUMNS + ["batch_id"]


def test_enrichment_broadcasts_by_size_in_bytes(spark, tmp_path):
    feed = str(tmp_path / "feed")
    merchants(spark, ("M1", 80, False, None, "clear", "2024-01-01")).write.parquet(feed)
    joined = lambda: enrich(txns(spark, {"merchant": "M1"}), latest_merchant_risk(spark.read.parquet(feed)))
    small = joined()._jdf.queryExecution().executedPlan().toString()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10b")
    try:
        large = joined()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in small and "SortMergeJoin" in large


def test_silver_plan_has_no_python_udf_or_cartesian_product(spark):
    plan = silver_of(spark, {}, {"cc_num": "B"})._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_velocity_join_shuffles_neither_card_hash_nor_merchant_fields(spark):
    silver = build_silver(txns(spark, {}, {"cc_num": None}), merchants(spark, ("M1", 80, False, None, "ok", None)))
    silver = silver.select("cc_num_hash", "txn_count_in_batch", "risk_score")
    above, below = silver._jdf.queryExecution().optimizedPlan().toString().split("Join Inner", 1)
    assert "Join LeftOuter" in above and "sha2(" in above and "sha2(" not in below


def test_null_batches_and_cards_are_counted_apart_from_empty_ones(spark):
    rows = [{"cc_num": card, "batch_id": batch} for card, batch in ((None, None), (None, None), (None, 0), ("", None), ("", 0), ("", 0), ("", 0))]
    given = txns(spark, *({"cc_num": r["cc_num"]} for r in rows)).drop("batch_id")
    batches = spark.createDataFrame([(f"T{i}", r["batch_id"]) for i, r in enumerate(rows)], "transaction_id string, batch_id bigint")
    out = build_silver(given.join(batches, "transaction_id"), merchants(spark, ("M1", 80, False, None, "ok", None)))
    counts = {r["transaction_id"]: (r["batch_id"], r["txn_count_in_batch"]) for r in out.collect()}
    assert [counts[f"T{i}"] for i in range(len(rows))] == [(None, 2), (None, 2), (0, 1), (None, 1), (0, 3), (0, 3), (0, 3)]
