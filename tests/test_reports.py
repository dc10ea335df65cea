"""Report, star-schema, check and alert semantics on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.rows import merchants, txns
from txnrisk.operators import checks, evaluation, reports, star
from txnrisk.operators.alerts import alert_records, fraud_exposure
from txnrisk.operators.merchants import enrichment_coverage, latest_merchant_risk
from txnrisk.operators.scoring import build_silver
from txnrisk.schemas import SIGNAL_COLUMNS
from txnrisk.streaming.silver import batch_metrics


def silver_of(spark, *rows, feed=None):
    updates = merchants(spark, *(feed or [("M0", 1, False, None, "clear", "2024-01-01")]))
    return build_silver(txns(spark, *rows), latest_merchant_risk(updates), as_of="2024-02-01")


def test_day_night_boundaries_and_unreadable_times(spark):
    rows = [
        {"event_timestamp": "2024-01-05 05:59:59"},
        {"event_timestamp": "2024-01-05 06:00:00"},
        {"event_timestamp": "2024-01-05 21:59:59"},
        {"event_timestamp": "2024-01-05 22:00:00"},
        {"event_timestamp": "01/05/2024 12:00"},
        {"event_timestamp": None},
    ]
    out = {r["time_period"]: r["total_transactions"] for r in reports.fraud_rate_by_day_night(txns(spark, *rows)).collect()}
    assert out == {"Day (6am-10pm)": 2, "Night (10pm-6am)": 4}
    hours = {r["hour_of_day"]: r["total_transactions"] for r in reports.fraud_rate_by_hour(txns(spark, *rows)).collect()}
    assert hours == {5: 1, 6: 1, 21: 1, 22: 1, None: 2}


def test_weekend_and_time_dimension(spark):
    rows = [{"event_timestamp": f"2024-01-0{d} 10:00:00"} for d in (5, 6, 7)] + [{"event_timestamp": "bad"}]
    out = {r["day_type"]: r["total_transactions"] for r in reports.fraud_rate_by_weekend(txns(spark, *rows)).collect()}
    assert out == {"Weekday": 2, "Weekend": 2}
    stg = star.stg_transactions(silver_of(spark, *rows))
    dims = {r["event_timestamp"]: r for r in star.dim_time(stg).collect()}
    assert [dims[f"2024-01-0{d} 10:00:00"]["day_of_week"] for d in (5, 6, 7)] == [5, 6, 0]
    assert [dims[f"2024-01-0{d} 10:00:00"]["is_weekend"] for d in (5, 6, 7)] == [False, True, True]
    bad = dims["bad"]
    assert (bad["date"], bad["hour_of_day"], bad["is_weekend"], bad["time_period"]) == (None, None, False, "Night")


def test_rates_round_half_up_from_the_exact_quotient(spark):
    # 23 of 160 is 14.375 %: exactly half-way, so it rounds up to 14.38
    rows = [{"is_fraud": 1, "category": "c"}] * 23 + [{"is_fraud": 0, "category": "c"}] * 137
    out = reports.fraud_rate_by_category(txns(spark, *rows)).collect()[0]
    assert (out["total_transactions"], out["fraud_count"], out["fraud_rate_pct"]) == (160, 23, 14.38)


def test_null_labels_count_in_the_denominator_and_null_keys_group(spark):
    rows = [{"gender": None, "is_fraud": None}, {"gender": None, "is_fraud": None}, {"gender": "F", "is_fraud": 1}]
    out = {r["gender"]: r for r in reports.fraud_rate_by_gender(txns(spark, *rows)).collect()}
    assert out[None]["total_transactions"] == 2 and out[None]["fraud_count"] is None
    assert out[None]["fraud_rate_pct"] is None
    assert out["F"]["fraud_rate_pct"] == 100.0


def test_min_rows_filters(spark):
    rows = [{"state": "AA"}] * 99 + [{"state": "BB"}] * 100
    states = [r["state"] for r in reports.fraud_rate_by_state(txns(spark, *rows)).collect()]
    assert states == ["BB"]
    rows = [{"merchant": "X"}] * 29 + [{"merchant": "Y"}] * 30
    assert [r["merchant"] for r in reports.fraud_rate_by_merchant(txns(spark, *rows)).collect()] == ["Y"]


def test_top_k_ties_go_to_the_smaller_key_and_nulls_last(spark):
    rows = [{"merchant": m, "amt": 5.0} for m in ("b", "a", None, "c")]
    out = [r["merchant"] for r in reports.top_merchants_by_avg_amount(txns(spark, *rows), k=3).collect()]
    assert out == ["a", "b", "c"]


def test_risk_buckets(spark):
    feed = [(f"R{s}", s, False, None, "clear", "2024-01-01") for s in (24, 25, 49, 50, 74, 75, 120, -3)]
    rows = [{"merchant": f"R{s}"} for s in (24, 25, 49, 50, 74, 75, 120, -3)] + [{"merchant": "none"}]
    out = {r["risk_bucket"]: r["total_transactions"] for r in reports.fraud_rate_by_risk_bucket(silver_of(spark, *rows, feed=feed)).collect()}
    assert out == {"Low (0-24)": 2, "Medium (25-49)": 2, "High (50-74)": 2, "Very High (75-100)": 2}


def test_full_name_is_null_when_a_part_is_null(spark):
    rows = [{"customer_first_name": "A", "customer_last_name": None, "amt": 5.0},
            {"customer_first_name": "A", "customer_last_name": "B", "amt": 5.0},
            {"customer_first_name": "A", "customer_last_name": "B", "amt": -2.0}]
    out = {r["customer_full_name"]: r["total_spend"] for r in reports.top_customers_by_spend(txns(spark, *rows)).collect()}
    assert out == {"A B": 3.0, None: 5.0}


def test_checks_pass_on_clean_and_fail_on_dirty_gold(spark):
    clean = star.stg_transactions(silver_of(spark, {"cc_num": "1"}, {"cc_num": "2", "amt": 0.0}))
    t = star.gold_tables(clean)
    report = {r["check_name"]: r for r in checks.gold_checks(t["dim_customers"], t["dim_merchants"], t["dim_time"], t["fact_transactions"]).collect()}
    assert len(report) == 10 and all(r["failures"] == 0 and not r["should_error"] for r in report.values())

    dirty = star.stg_transactions(silver_of(
        spark,
        {"cc_num": "1", "city": "Old"}, {"cc_num": "1", "city": "New"},
        {"cc_num": None, "merchant": None, "amt": -0.01}, {"transaction_id": None},
    ))
    t = star.gold_tables(dirty)
    orphan_fact = t["fact_transactions"].unionByName(
        t["fact_transactions"].limit(1).withColumn("customer_id", F.lit("ghost"))
    )
    report = {r["check_name"]: r["failures"] for r in checks.gold_checks(t["dim_customers"], t["dim_merchants"], t["dim_time"], orphan_fact).collect()}
    assert report["unique_dim_customers_customer_id"] == 1
    assert report["not_null_fact_transactions_customer_id"] == 1
    assert report["not_null_fact_transactions_merchant_id"] == 1
    assert report["assert_no_negative_amounts"] == 1
    assert report["relationships_fact_transactions_customer_id"] == 1
    conflicts = star.customer_profile_conflicts(t["dim_customers"]).collect()
    assert [(r["profile_count"]) for r in conflicts] == [2]


def test_alert_only_when_fraud_is_labelled(spark):
    none = star.fact_transactions(star.stg_transactions(silver_of(spark, {"is_fraud": 0}, {"is_fraud": None})))
    m = fraud_exposure(none).collect()[0]
    assert (m["high_risk_count"], m["total_exposure_amount"], m["send_alert"]) == (0, 0.0, False)
    assert alert_records(fraud_exposure(none)).count() == 0
    some = star.fact_transactions(star.stg_transactions(silver_of(spark, {"is_fraud": 1, "amt": 0.1}, {"is_fraud": 1, "amt": 0.2})))
    m = fraud_exposure(some).collect()[0]
    assert (m["high_risk_count"], m["total_exposure_amount"], m["send_alert"]) == (2, 0.3, True)
    assert alert_records(fraud_exposure(some)).count() == 1


def test_cutoff_tradeoff_laws(spark):
    feed = [("HR", 90, False, None, "clear", "2024-01-01"), ("BL", 5, True, None, "clear", "2024-01-01")]
    rows = [{"merchant": "HR", "amt": 500.0, "is_fraud": 1}, {"merchant": "BL", "is_fraud": 0},
            {"amt": 300.0, "is_fraud": 1}, {"is_fraud": 0}, {"is_fraud": None}]
    silver = silver_of(spark, *rows, feed=feed)
    table = evaluation.cutoff_tradeoff(silver).collect()
    recalls = [r["recall_pct"] for r in table]
    assert recalls == sorted(recalls, reverse=True)
    at50 = [r for r in table if r["cutoff"] == 50][0]
    cm = evaluation.confusion_matrix(silver).collect()[0]
    assert (at50["true_positives"], at50["false_positives"], at50["false_negatives"]) == (
        cm["true_positives"], cm["false_positives"], cm["false_negatives"])
    lift = evaluation.signal_lift(silver).collect()
    for signal in {r["signal"] for r in lift}:
        assert sum(r["txn_count"] for r in lift if r["signal"] == signal) == 5


def test_the_fitted_cutoff_has_the_best_precision_among_those_with_enough_recall(spark):
    def scored(*rows):
        return spark.createDataFrame(list(rows), "risk_score_computed int, is_fraud int")

    train = scored((80, 1), (50, 1), (50, 0), (25, 1), (0, 0), (100, None))
    holdout = scored((25, 1), (0, 1), (100, 0))

    def fitted(min_recall):
        return [tuple(r) for r in evaluation.fit_rule_cutoff(train, holdout, min_recall).collect()]

    # At 25 and at 20 three of four flagged rows are fraud: the higher cutoff wins.
    assert fitted(60.0) == [(25, 75.0, 100.0, 50.0, 50.0)]
    assert fitted(30.0) == [(80, 100.0, 33.33, 0.0, 0.0)]
    assert fitted(101.0) == [(0, 60.0, 100.0, 66.67, 100.0)]


def test_detection_quality_of_each_day(spark):
    rows = [("2024-01-05 23:59:59", True, 1), ("2024-01-05 00:00:00", True, 0), ("2024-01-05 10:00:00", False, 1),
            ("2024-01-06 00:00:00", False, 0), ("2024-01-06 01:00:00", False, None), ("no time", True, 1), (None, False, 1)]
    silver = spark.createDataFrame(rows, "event_timestamp string, fraud_flag boolean, is_fraud int")
    found = [(str(r["event_date"]), *tuple(r)[1:]) for r in evaluation.daily_detection_quality(silver).collect()]
    assert found == [("2024-01-05", 3, 2, 2, 1, 1, 1, 50.0, 50.0), ("2024-01-06", 2, 0, 0, 0, 0, 0, None, None),
                     ("None", 2, 1, 2, 1, 0, 1, 100.0, 50.0)]


def test_empty_inputs_give_null_rates_not_errors(spark):
    empty = silver_of(spark, {}).limit(0)
    assert evaluation.flag_rate(empty).collect()[0]["my_detection_flag_rate_pct"] is None
    pr = evaluation.precision_recall(empty).collect()[0]
    assert (pr["true_positives"], pr["precision_pct"], pr["recall_pct"]) == (0, None, None)
    assert reports.fraud_rate_by_category(empty).count() == 0
    tradeoff = evaluation.cutoff_tradeoff(empty).collect()
    assert len(tradeoff) == 11 and all(r["precision_pct"] is None for r in tradeoff)


def test_alert_predicate_can_use_rule_flags(spark, sf001):
    from txnrisk.plans.gold import fraud_alert

    by_label = fraud_alert(spark, sf001).collect()[0]
    by_flag = fraud_alert(spark, sf001, predicate=F.col("fraud_flag")).collect()[0]
    assert by_label["send_alert"] and by_flag["send_alert"]
    assert by_flag["high_risk_count"] != by_label["high_risk_count"]


def test_merchant_dimension_takes_the_latest_row_then_the_greatest_id(spark):
    feed = [("M", 10, False, None, "clear", "2024-01-01"), ("N", 90, True, None, "flagged", "2024-01-01")]
    rows = [
        {"transaction_id": "A", "merchant": "M", "category": "old", "event_timestamp": "2024-01-01 00:00:00"},
        {"transaction_id": "C", "merchant": "M", "category": "newest-c", "event_timestamp": "2024-02-01 00:00:00"},
        {"transaction_id": "B", "merchant": "M", "category": "newest-b", "event_timestamp": "2024-02-01 00:00:00"},
        {"transaction_id": "D", "merchant": "M", "category": "no-time", "event_timestamp": None},
        {"transaction_id": None, "merchant": "N", "category": "only", "event_timestamp": None},
        {"transaction_id": "E", "merchant": None, "category": "none"},
    ]
    stg = star.stg_transactions(silver_of(spark, *rows, feed=feed))
    dims = {r["merchant_id"]: r for r in star.dim_merchants(stg).collect()}
    assert set(dims) == {"M", "N"}
    assert dims["M"]["merchant_category"] == "newest-c" and dims["M"]["risk_score"] == 10
    assert dims["N"]["merchant_category"] == "only" and dims["N"]["is_blacklisted"] is True


def test_high_risk_listing_is_strictly_above_seventy(spark):
    from txnrisk.operators.merchants import blacklisted_merchants, high_risk_merchants

    feed = merchants(spark, ("A", 70, False, None, "clear", "x"), ("B", 71, True, None, "clear", "x"),
                     ("B", 150, False, None, "clear", "y"), (None, 99, None, None, None, None))
    assert sorted(r["risk_score"] for r in high_risk_merchants(feed).collect()) == [71, 99, 150]
    assert [r["merchant"] for r in blacklisted_merchants(feed).collect()] == ["B"]


def test_malformed_message_is_kept_in_silver_and_left_out_of_the_fact(spark):
    import datetime as dt

    from txnrisk.streaming.silver import staged_records

    when = dt.datetime(2025, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    # made-up messages for the test; the second is deliberately cut off
    records = spark.createDataFrame(
        [(b'{"transaction_id": "ok", "cc_num": 4000, "amt": 5.0}', when, 0, 0), (b'{"transaction_id": "bro', when, 0, 1)],
        "value binary, timestamp timestamp, partition int, offset bigint",
    )
    latest = latest_merchant_risk(merchants(spark, ("M0", 1, False, None, "clear", "2024-01-01")))
    silver = build_silver(staged_records(records), latest, as_of="2025-02-01")
    rows = silver.collect()
    assert len(rows) == 2
    broken = [r for r in rows if r["transaction_id"] is None][0]
    assert broken["fraud_flag"] is False and broken["risk_score_computed"] == 0
    fact = star.fact_transactions(star.stg_transactions(silver)).collect()
    assert [r["transaction_id"] for r in fact] == ["ok"]


def test_merchant_risk_summary_agrees_with_the_current_record(spark):
    from txnrisk.operators.merchants import merchant_risk_summary

    feed = merchants(
        spark,
        ("M", 10, False, None, "clear", "2024-01-01"),
        ("M", 80, True, "2024-01-15", "flagged", "2024-02-01"),
        ("M", 80, True, "2024-01-15", "flagged", "2024-02-01"),
        ("M", 30, False, None, "Clear ", "2024-01-15"),
        (None, 99, True, None, "clear", "2025-01-01"),
    )
    rows = {r["merchant"]: r for r in merchant_risk_summary(feed).collect()}
    assert set(rows) == {"M"}
    m = rows["M"]
    assert (m["records"], m["first_updated"], m["last_updated"]) == (4, "2024-01-01", "2024-02-01")
    assert (m["min_risk_score"], m["max_risk_score"], m["latest_risk_score"]) == (10, 80, 80)
    assert (m["blacklisted_records"], m["statuses"]) == (2, 3)
    assert latest_merchant_risk(feed).collect()[0]["risk_score"] == m["latest_risk_score"]


def test_gold_refresh_twice_gives_the_same_tables(spark, tmp_path):
    from txnrisk.plans.gold import refresh_gold_tables
    from txnrisk.sources.tables import Lake

    from tests.conftest import as_multiset

    lake = Lake(str(tmp_path / "lake"))
    rows = [{"cc_num": "1", "amt": 300.0, "is_fraud": 1}, {"cc_num": "1", "city": "Moved"}, {"amt": -1.0}]
    first = refresh_gold_tables(spark, silver_of(spark, *rows), lake)
    before = {n: as_multiset(spark.read.parquet(p).collect()) for n, p in first.items()}
    second = refresh_gold_tables(spark, silver_of(spark, *rows), lake)
    after = {n: as_multiset(spark.read.parquet(p).collect()) for n, p in second.items()}
    assert before == after
    report = {r["check_name"]: r["failures"] for r in spark.read.parquet(second["gold_check_report"]).collect()}
    assert report["assert_no_negative_amounts"] == 1 and report["unique_dim_customers_customer_id"] == 1


def test_rates_by_age_group(spark):
    rows = [{"dob": "2000-01-01", "is_fraud": 1}, {"dob": "2000-06-01"}, {"dob": "1930-01-01"}, {"dob": "unknown"}, {"dob": None}]
    out = [(r["txn_count"], r["fraud_count"], r["fraud_rate_pct"]) for r in reports.fraud_rate_by_age_group(txns(spark, *rows), "2024-02-01").collect()]
    assert out == [(2, 1, 50.0), (3, 0, 0.0)]


def test_rates_by_signal_combination(spark):
    rows = [{"cc_num": "A", "amt": 500.0, "is_fraud": 1}, {"cc_num": "B", "amt": 300.0}, {"cc_num": "C", "is_fraud": None}]
    out = [tuple(r) for r in reports.fraud_rate_by_signals(silver_of(spark, *rows)).collect()]
    amount_only = tuple(int(c == "high_amount_flag") for c in SIGNAL_COLUMNS)
    assert out == [(*amount_only, 2, 1, 50.0), (0, 0, 0, 0, 1, None, None)]


def test_merchant_rankings_count_what_they_name(spark):
    rows = [
        {"merchant": "B", "transaction_id": None, "is_fraud": 1},
        {"merchant": "B", "transaction_id": "1", "is_fraud": 1},
        {"merchant": "A", "transaction_id": "2", "is_fraud": 1},
        {"merchant": "A", "transaction_id": "3", "is_fraud": 0},
        {"merchant": "C", "transaction_id": "4", "is_fraud": None},
        {"merchant": None, "transaction_id": "5", "is_fraud": 0},
    ]
    df = txns(spark, *rows)
    assert [tuple(r) for r in reports.top_merchants_by_volume(df, 3).collect()] == [("A", 2), ("B", 1), ("C", 1)]
    assert [tuple(r) for r in reports.top_merchants_by_fraud(df).collect()] == [("B", 2), ("A", 1)]
    assert sorted(r["merchant"] for r in reports.distinct_merchants(df).collect()) == ["A", "B", "C"]


def test_flagged_ranking_follows_the_rules_not_the_labels(spark):
    feed = [("Bad", 90, True, None, "blocked", "2024-01-01"), ("Good", 1, False, None, "clear", "2024-01-01")]
    rows = [{"merchant": "Bad", "amt": 900.0, "cc_num": "A"}, {"merchant": "Good", "is_fraud": 1, "cc_num": "B"}]
    out = reports.top_merchants_by_flagged(silver_of(spark, *rows, feed=feed)).collect()
    assert [tuple(r) for r in out] == [("Bad", 1)]


def test_compliance_listing_is_distinct_and_ordered(spark):
    feed = [("M1", 1, False, None, "review", "2024-01-01"), ("M2", 1, False, None, "clear", "2024-01-01")]
    rows = [{"merchant": "M1"}, {"merchant": "M1"}, {"merchant": "M2", "category": "z"}, {"merchant": "M2", "category": "a"}, {"merchant": "M3"}]
    out = [tuple(r) for r in reports.compliance_listing(silver_of(spark, *rows, feed=feed)).collect()]
    assert out == [("M2", "a", "clear"), ("M2", "z", "clear"), ("M1", "grocery", "review"), ("M3", "grocery", None)]


def test_enrichment_coverage_counts_each_case(spark):
    feed = merchants(spark, ("M1", 1, False, None, "clear", "2024-01-01"))
    rows = txns(spark, {"merchant": "M1"}, {"merchant": "M2"}, {"merchant": None})
    assert tuple(enrichment_coverage(rows, latest_merchant_risk(feed)).first()) == (3, 1, 1, 1, 33.33)


def test_metrics_per_silver_batch(spark):
    feed = [("Bad", 90, True, None, "blocked", "2024-01-01")]
    out = batch_metrics(silver_of(spark, {"merchant": "Bad", "amt": 900.0, "cc_num": "A"}, {"cc_num": "B"}, feed=feed)).collect()
    assert [tuple(r) for r in out] == [(0, 2, 1)]
