"""Joins in which one key holds most rows."""

from __future__ import annotations

import pytest

from tests.rows import merchants, txns
from txnrisk.operators.checks import check_relationship
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.merchants import enrich, latest_merchant_risk
from txnrisk.operators.scoring import build_silver

SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def hot(spark):
    """3,000 rows of one card and merchant, and 60 of others, with limits at which Spark splits that little."""
    before = {k: spark.conf.get(k, None) for k in SPLIT_EARLY}
    for k, v in SPLIT_EARLY.items():
        spark.conf.set(k, v)
    yield txns(spark, *[{"street": f"{i} Main St"} for i in range(3000)], *[{"cc_num": f"C{i}", "merchant": f"N{i}"} for i in range(60)])
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def executed(df) -> tuple[list, str]:
    return df.collect(), df._jdf.queryExecution().executedPlan().toString()


def test_a_busy_card_is_split_over_tasks(spark, hot):
    latest = latest_merchant_risk(merchants(spark, ("M1", 80, False, None, "clear", "2024-01-01")))
    rows, plan = executed(build_silver(hot, latest))
    assert "skew=true" in plan
    assert sorted(r["txn_count_in_batch"] for r in rows) == [1] * 60 + [3000] * 3000


def test_a_busy_merchant_is_split_over_tasks(spark, hot):
    latest = latest_merchant_risk(merchants(spark, ("M1", 80, False, None, "clear", "2024-01-01")))
    rows, plan = executed(enrich(hot, latest))
    assert "skew=true" in plan
    assert sum(r["risk_score"] == 80 for r in rows) == 3000 and len(rows) == 3060


def test_relationship_counts_orphans_of_a_busy_key(spark, hot):
    parents = hot.filter("cc_num like 'C%'").select("merchant")
    assert check_relationship(hot, "merchant", parents, "merchant").first()["failures"] == 3000


def test_null_keys_match_nothing(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2), ("a", None)], "k string, n int")
    lookup = spark.createDataFrame([("a", 1, "x"), (None, 2, "y"), ("a", None, "z")], "k string, n int, found string")
    out = join_lookup(rows, lookup, ["k", "n"], "left").collect()
    assert sorted(map(tuple, out), key=repr) == sorted([("a", 1, "x"), (None, 2, None), ("a", None, None)], key=repr)


def test_relationship_check_joins_each_key_once(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), ("b",), (None,)], "merchant string")
    failures = check_relationship(child, "merchant", spark.createDataFrame([("a",), (None,)], "merchant string"), "merchant")
    assert failures.first()["failures"] == 3
    assert failures._jdf.queryExecution().optimizedPlan().toString().split("Join LeftAnti", 1)[1].count("Aggregate") == 2
    assert check_relationship(child.filter("merchant = 'a'"), "merchant", child, "merchant").first()["failures"] == 0
