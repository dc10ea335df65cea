"""The learned fraud model: odd rows, missing labels, and its ranking against the rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.fraud_model import MEASURES, fit_fraud_model, fraud_probability, model_features, ranking_quality
from txnrisk.operators.merchants import latest_merchant_risk
from txnrisk.plans.inputs import merchant_updates, read_input, silver


def test_ranking_quality_counts_ties_half(spark):
    rows = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.7, 0), (0.2, None)], "score double, label int")
    assert ranking_quality(rows, "score", "label") == pytest.approx((3 + 1.5) / 6)
    assert math.isnan(ranking_quality(rows.filter("label = 0"), "score", "label"))


def test_model_ranks_fraud_as_well_as_the_rules_and_reads_no_held_out_label(spark, sf001):
    latest = latest_merchant_risk(merchant_updates(spark, sf001))
    model = fit_fraud_model(model_features(read_input(spark, sf001, "txn_history"), latest), trees=20)
    holdout = read_input(spark, sf001, "txn_holdout")
    scores = fraud_probability(model, model_features(holdout, latest)).persist()
    rules = ranking_quality(silver(spark, sf001, "txn_holdout"), "risk_score_computed", "is_fraud")
    assert ranking_quality(scores.join(holdout, "row_index"), "fraud_probability", "is_fraud") >= rules - 0.02
    assert scores.count() == holdout.count() and scores.filter("fraud_probability between 0 and 1").count() == holdout.count()
    turned = fraud_probability(model, model_features(holdout.withColumn("is_fraud", 1 - F.col("is_fraud")), latest))
    assert turned.exceptAll(scores).count() == 0


def test_without_any_fraud_there_is_no_model(spark, sf001):
    rows = read_input(spark, sf001, "txn_history").filter("is_fraud = 0").limit(50)  # a small input is enough here
    features = model_features(rows, latest_merchant_risk(merchant_updates(spark, sf001)))
    assert fit_fraud_model(features) is None
    assert {r["fraud_probability"] for r in fraud_probability(None, features).collect()} == {0.0}


def test_all_categories_are_one_feature_of_the_trees(spark):
    rows = [(i, int(i % 4 == 0), f"kind {i % 4}", *[1.0] * len(MEASURES)) for i in range(200)]
    features = spark.createDataFrame(rows, "row_index long, is_fraud int, category string, " + ", ".join(f"{m} double" for m in MEASURES))
    model = fit_fraud_model(features, trees=5, depth=2)
    assert model.stages[-1].numFeatures == len(MEASURES) + 1
    assert ranking_quality(fraud_probability(model, features).join(features, "row_index"), "fraud_probability", "is_fraud") == 1.0
