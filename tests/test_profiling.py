"""Exact quantiles against numpy, and the profiling measures on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tests.rows import txns
from txnrisk.operators import profiling
from txnrisk.operators.quantiles import exact_percentiles, global_ranks


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(5)
    rows = []
    for key, n in (("a", 1), ("b", 2), ("c", 997), ("d", 4000)):
        for _ in range(n):
            rows.append((key, float(rng.choice([rng.randint(-50, 50), rng.random() * 1000]))))
    rows += [("c", None), ("c", float("nan")), ("e", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r["k"]: r for r in exact_percentiles(df, ["k"], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).collect()}
    assert "e" not in got
    for key in ("a", "b", "c", "d"):
        values = np.array([v for k, v in rows if k == key and v is not None and not math.isnan(v)])
        for name, p in (("p25", 25), ("p50", 50), ("p75", 75)):
            assert math.isclose(got[key][name], float(np.percentile(values, p)), rel_tol=1e-12, abs_tol=1e-9)


def test_global_ranks_are_a_permutation(spark):
    df = spark.range(0, 5000).withColumn("v", (F.col("id") * 7919) % 1013).repartition(9)
    ranked = global_ranks(df, [F.col("v"), F.col("id")]).collect()
    assert sorted(r["_rank"] for r in ranked) == list(range(5000))
    ordered = sorted(ranked, key=lambda r: r["_rank"])
    assert [(r["v"], r["id"]) for r in ordered] == sorted((r["v"], r["id"]) for r in ranked)


def test_describe_and_median_on_small_groups(spark):
    rows = [{"amt": 1.0, "is_fraud": 1}, {"amt": 2.0, "is_fraud": 0}, {"amt": 4.0, "is_fraud": 0},
            {"amt": None, "is_fraud": None}, {"amt": 1.005, "is_fraud": 0}]
    t = txns(spark, *rows)
    stats = {r["is_fraud"]: r for r in profiling.describe_by(t).collect()}
    assert stats[1]["count"] == 1 and stats[1]["std"] is None and stats[1]["p50"] == 1.0
    assert stats[0]["p50"] == 2.0
    labels = {r["is_fraud"]: r for r in profiling.amount_by_label(t).collect()}
    assert labels[None]["txn_count"] == 1 and labels[None]["avg_amount"] is None
    # mean of 2.0, 4.0 and 1.005 is 2.335 exactly, which rounds half-up to 2.34
    assert labels[0]["avg_amount"] == 2.34 and labels[0]["median_amount"] == 2.0
    assert labels[0]["max_amount"] == 4.0


def test_median_of_an_even_group_rounds_half_up(spark):
    t = txns(spark, {"amt": 9.42}, {"amt": 9.43})
    assert profiling.amount_by_label(t).collect()[0]["median_amount"] == 9.43


def test_distinct_counts_and_duplicates(spark):
    rows = [{"amt": 0.0}, {"amt": -0.0}, {"amt": None}, {"category": "A"}, {"category": "a"}, {"category": "a "}]
    t = txns(spark, *rows).drop("batch_id")
    distinct = {r["column_name"]: r["distinct_count"] for r in profiling.distinct_counts(t).collect()}
    assert distinct["amt"] == 2
    assert distinct["category"] == 4
    approx = {r["column_name"]: r["approx_distinct"] for r in profiling.approx_distinct_counts(t).collect()}
    assert approx == {k: float(v) for k, v in distinct.items()}
    same = txns(spark, {}, {}, {"amt": 3.0}).drop("batch_id").drop("transaction_id")
    assert profiling.duplicate_row_count(same).collect()[0]["duplicate_rows"] == 1
    nulls = {r["column_name"]: r["null_count"] for r in profiling.null_counts(t).collect()}
    assert nulls["amt"] == 1 and nulls["category"] == 0


def test_overview_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan"), "x"), (None, 1.0, "")], "a bigint, b double, c string")
    out = {r["column_name"]: r for r in profiling.dataset_overview(df).collect()}
    assert (out["a"]["position"], out["a"]["data_type"], out["a"]["non_null_count"]) == (1, "bigint", 1)
    assert out["b"]["non_null_count"] == 1 and out["c"]["non_null_count"] == 2
    assert {r["row_count"] for r in out.values()} == {2}


def test_top_values_keeps_two_genders_and_breaks_ties_by_text(spark):
    rows = [{"gender": g} for g in ("M", "F", "X", "M", "F", "X")]
    out = [(r["column_name"], r["value"]) for r in profiling.top_values(txns(spark, *rows)).collect()]
    assert [v for c, v in out if c == "gender"] == ["F", "M"]


def test_pii_audit_finds_clear_lines_and_card_leaks(spark):
    # made-up rows and card numbers for the test
    df = spark.createDataFrame(
        [("***MASKED***", "***MASKED***", "***MASKED***\n***MASKED***", "", "city 4111", "4111"),
         ("Ann", "***MASKED***", None, None, "x", "4222"),
         ("***MASKED***", "***MASKED***", "***MASKED***\nFlat 2", "***MASKED***", "4333", "4333")],
        "customer_first_name string, customer_last_name string, street string, dob string, city string, _source_cc_num string",
    )
    out = profiling.silver_pii_audit(df).collect()[0]
    assert (out["rows_checked"], out["unmasked_rows"], out["card_number_leaks"]) == (3, 2, 2)


def test_keep_frequent_is_a_semi_join(spark):
    rows = [{"merchant": "A"}] * 3 + [{"merchant": "B"}] * 2 + [{"merchant": None}] * 5
    kept = profiling.keep_frequent(txns(spark, *rows), "merchant", 3).collect()
    assert [r["merchant"] for r in kept] == ["A", "A", "A"]
    assert profiling.preview(txns(spark, *rows), 5).count() == 5


def test_band_selection_and_full_sort_agree_with_numpy(spark):
    from txnrisk.operators.quantiles import _quantile_points_by_sort, linear_interpolation, quantile_points

    rng = random.Random(11)
    rows = [("x", float(rng.choice([0, 0, 0, rng.randint(1, 9), rng.random() * 1e6]))) for _ in range(3000)]
    rows += [("y", 7.0)] * 5 + [(None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]

    def values(points):
        out = points.withColumn("pv", linear_interpolation(F.col("lo"), F.col("hi"), F.col("frac"))).collect()
        return {(r["k"], r["q"]): r["pv"] for r in out}

    expected = {}
    for key in ("x", "y", None):
        vals = np.array([v for k, v in rows if k == key])
        for q, p in enumerate(probs):
            expected[(key, q)] = float(np.percentile(vals, p * 100))
    for accuracy in (10, 1000, 100000):
        got = values(quantile_points(df, ["k"], "v", probs, accuracy=accuracy))
        assert got.keys() == expected.keys()
        for k, v in expected.items():
            assert math.isclose(got[k], v, rel_tol=1e-12, abs_tol=1e-9)
    by_sort = values(_quantile_points_by_sort(df.withColumnRenamed("v", "_v"), ["k"], "_v", probs))
    for k, v in expected.items():
        assert math.isclose(by_sort[k], v, rel_tol=1e-12, abs_tol=1e-9)


def test_repeated_values_are_not_sorted(spark, monkeypatch):
    import txnrisk.operators.quantiles as quantiles

    monkeypatch.setattr(quantiles, "global_ranks", None)  # any sort would fail
    df = spark.createDataFrame([("a", float(i % 10 == 0)) for i in range(1000)], "k string, v double")
    out = quantiles.exact_percentiles(df, ["k"], "v", [0.25, 0.95], ["low", "high"]).first()
    assert (out["low"], out["high"]) == (0.0, 1.0)


def test_percentiles_of_no_values_are_no_rows(spark):
    df = spark.createDataFrame([("a", None), ("b", float("nan"))], "k string, v double")
    assert exact_percentiles(df, ["k"], "v", [0.5], ["median"]).count() == 0


def test_class_balance_leaves_out_unlabelled_rows(spark):
    rows = [{"is_fraud": 1}] + [{"is_fraud": 0}] * 3 + [{"is_fraud": None}] * 4
    assert [tuple(r) for r in profiling.class_balance(txns(spark, *rows)).collect()] == [(0, 0.75), (1, 0.25)]


def test_duplicate_keys_lists_repeated_ids_and_null(spark):
    rows = [{"transaction_id": t} for t in ("b", "a", "b", "a", "c", None, None, None)]
    assert [tuple(r) for r in profiling.duplicate_keys(txns(spark, *rows)).collect()] == [(None, 3), ("a", 2), ("b", 2)]


def test_top_groups_by_share_and_by_amount(spark):
    rows = [
        {"state": "CA", "is_fraud": 1, "amt": 1.0},
        {"state": "CA", "is_fraud": 0, "amt": 2.0},
        {"state": "NY", "is_fraud": None, "amt": 9.0},
        {"state": "NY", "is_fraud": 1, "amt": None},
        {"state": "TX", "is_fraud": 0, "amt": 1.5},
        {"state": None, "is_fraud": 1, "amt": 99.0},
    ]
    df = txns(spark, *rows)
    share = profiling.top_groups_by_fraud_share(df, ["state"], k=2).collect()
    assert [(r["value"], r["fraud_share"]) for r in share] == [("NY", 1.0), ("CA", 0.5)]
    mean = profiling.top_groups_by_avg_amount(df, ["state"], k=3).collect()
    assert [(r["value"], r["avg_amount"]) for r in mean] == [("NY", 9.0), ("CA", 1.5), ("TX", 1.5)]
    often = profiling.top_groups_by_avg_amount(df, ["state"], k=3, min_rows={"state": 2}).collect()
    assert [r["value"] for r in often] == ["NY", "CA"]


def test_numeric_summary_of_an_empty_table_has_a_row_per_column(spark):
    empty = spark.createDataFrame([], "a double, name string, b long")
    assert [(r["column_name"], r["count"], r["mean"], r["max"]) for r in profiling.describe_numeric(empty).collect()] == [("a", 0, None, None), ("b", 0, None, None)]
