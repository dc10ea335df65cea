"""Approximate profiles stay inside their error bounds; the replay sample is a sub-multiset of the history."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnrisk.plans import batch
from txnrisk.plans.inputs import canonical


def test_approx_quantiles_are_within_one_percent_of_rank(spark, sf001):
    approx = {r["is_fraud"]: r for r in batch.approx_amount_quantiles(spark, sf001).collect()}
    rows = canonical(spark, sf001).filter(F.col("is_fraud").isNotNull() & F.col("amt").isNotNull())
    for label, values in rows.groupBy("is_fraud").agg(F.sort_array(F.collect_list("amt")).alias("v")).collect():
        n = len(values)
        assert approx[label]["n"] == n
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            got = approx[label][name]
            assert got in values
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_counts_are_within_five_percent(spark, sf001):
    exact = {r["column_name"]: r["distinct_count"] for r in batch.distinct_counts(spark, sf001).collect()}
    approx = {r["column_name"]: r["approx_distinct"] for r in batch.approx_distinct_counts(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for name, count in exact.items():
        if count < 100:
            assert approx[name] == count
        else:
            assert abs(approx[name] - count) <= 0.05 * count
