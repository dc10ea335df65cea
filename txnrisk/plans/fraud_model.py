"""Train the fraud model on the history export and score the held-out one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.fraud_model import fit_fraud_model, fraud_probability, model_features, ranking_quality
from txnrisk.operators.merchants import latest_merchant_risk
from txnrisk.plans.inputs import merchant_updates, read_input, silver
from txnrisk.session import new_run_folder
from txnrisk.sources.tables import Lake, read_table, write_table


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of every held-out transaction, by a model learned from the labelled history.

    The run's folder keeps the features learned from, the model (``models/fraud``), the scores and
    ``gold/model_quality``: the ranking quality of model and rules side by side.
    """
    lake = Lake(new_run_folder(spark, "fraud-model"))
    latest = latest_merchant_risk(merchant_updates(spark, data_dir))
    # Training reads its input several times; stored, the cards' histories are gone through only once.
    write_table(model_features(read_input(spark, data_dir, "txn_history"), latest), lake.gold("fraud_features"))
    model = fit_fraud_model(read_table(spark, lake.gold("fraud_features")))
    if model is not None:
        model.save(lake.path("models", "fraud"))
    holdout = read_input(spark, data_dir, "txn_holdout")
    write_table(fraud_probability(model, model_features(holdout, latest)), lake.gold("fraud_probability"))
    scores = read_table(spark, lake.gold("fraud_probability"))
    quality = [("model", ranking_quality(scores.join(holdout, "row_index"), "fraud_probability", "is_fraud")),
               ("rules", ranking_quality(silver(spark, data_dir, "txn_holdout"), "risk_score_computed", "is_fraud"))]
    write_table(spark.createDataFrame(quality, "scored_by string, ranking_quality double"), lake.gold("model_quality"))
    return scores
