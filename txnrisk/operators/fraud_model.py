"""A fraud model learned from labelled transactions, as an alternative to the hand-set rules."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.cards import great_circle_km, rolling_card_signals
from txnrisk.operators.merchants import enrich

#: Stands for an unknown value: below all known ones.
UNKNOWN = -1.0

#: Groups that categories are hashed to, however many there are.
KINDS = 64

MEASURES = ["amount", "hour", "recent_txns", "recent_amount", "times_usual", "merchant_risk", "blacklisted", "km_from_home"]


def _number(value: Column, unknown: float = UNKNOWN) -> Column:
    """A finite double; anything else is ``unknown``."""
    value = value.cast("double")
    return F.when(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")), value).otherwise(unknown)


def model_features(txns: DataFrame, latest: DataFrame) -> DataFrame:
    """``(row_index, is_fraud, category, *measures)`` of raw export rows; no measure is null and none reads a label.

    The amount, the hour, the card's activity in the last hour, the amount against the card's usual one,
    the merchant's current risk, and how far from the holder's home the merchant is.
    """
    recent = rolling_card_signals(txns.select("row_index", "cc_num", "unix_time", "amt"))
    rows = enrich(txns.select("row_index", "merchant", "category", "amt", "unix_time", "lat", "long", "merch_lat", "merch_long", "is_fraud"), latest)
    amount = _number(F.col("amt"), 0.0)
    usual = F.when(F.col("usual_amount") > 0, amount / F.col("usual_amount"))
    distance = great_circle_km(*(F.col(c) for c in ("lat", "long", "merch_lat", "merch_long")))
    measures = {
        "amount": amount, "hour": _number(F.pmod(F.floor(F.col("unix_time") / 3600), F.lit(24))), "recent_txns": _number(F.col("txns_last_hour")),
        "recent_amount": _number(F.col("amount_last_hour")), "times_usual": _number(usual), "merchant_risk": _number(F.col("risk_score")),
        "blacklisted": F.coalesce(F.col("is_blacklisted"), F.lit(False)).cast("double"), "km_from_home": _number(distance)}
    return rows.join(recent, "row_index").select("row_index", "is_fraud", F.coalesce("category", F.lit("")).alias("category"),
                                                 *(c.alias(name) for name, c in measures.items()))


def with_kind(features: DataFrame) -> DataFrame:
    """``features`` with ``kind``, the hash group of the category, marked as categorical for Spark's trees.

    A tree then looks at one feature for all categories instead of one for each.
    """
    kind = F.pmod(F.xxhash64("category"), F.lit(KINDS)).cast("double")
    return features.withColumn("kind", kind).withMetadata("kind", {"ml_attr": {"type": "nominal", "name": "kind", "num_vals": KINDS}})


def fit_fraud_model(features: DataFrame, trees: int = 60, depth: int = 8, seed: int = 7) -> PipelineModel | None:
    """Random forest over all rows labelled 0 or 1; None if either label is missing.

    Fraud is rare, so its rows get the same total weight as the genuine ones. The features are read
    several times, so callers with many rows store them first.
    """
    labelled = features.filter(F.col("is_fraud").isin(0, 1))
    total, fraud = labelled.agg(F.count("*"), F.coalesce(F.sum("is_fraud"), F.lit(0))).first()
    if fraud in (0, total):
        return None
    weight = F.when(F.col("is_fraud") == 1, (total - fraud) / fraud).otherwise(1.0)
    rows = with_kind(labelled).select("kind", *MEASURES, F.col("is_fraud").cast("double").alias("label"), weight.alias("weight"))
    steps = [
        VectorAssembler(inputCols=[*MEASURES, "kind"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=KINDS, seed=seed, weightCol="weight", featureSubsetStrategy="onethird",
                               minInstancesPerNode=5),
    ]
    return Pipeline(stages=steps).fit(rows)


def fraud_probability(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """``(row_index, fraud_probability)`` of every row; 0 if there is no model."""
    if model is None:
        return features.select("row_index", F.lit(0.0).alias("fraud_probability"))
    return model.transform(with_kind(features)).select("row_index", vector_to_array("probability")[1].alias("fraud_probability"))


def ranking_quality(scored: DataFrame, score: str, label: str) -> float:
    """Chance that a random fraud scores above a random genuine row, ties counting half; NaN if either is missing."""
    rows = scored.filter(F.col(label).isin(0, 1)).select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    # The evaluator sorts and reads its input several times: it gets each score once, with its number of rows.
    counts = rows.groupBy("score", "label").agg(F.count("*").cast("double").alias("rows")).persist()
    try:
        if counts.select("label").distinct().count() < 2:
            return float("nan")
        return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", weightCol="rows", numBins=0).evaluate(counts)
    finally:
        counts.unpersist()
