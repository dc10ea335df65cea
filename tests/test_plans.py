"""Physical-plan properties that matter at scale: pushdown, pruning, no Python UDFs, no cartesian products."""

from __future__ import annotations

import pytest

from txnrisk.plans import batch, gold, inputs
from txnrisk.session import lake_root
from txnrisk.sources.tables import Lake


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_parquet_scan(spark, sf001):
    plan = plan_of(batch.high_risk_merchants(spark, sf001))
    assert "PushedFilters: [IsNotNull(risk_score), GreaterThan(risk_score,70)]" in plan


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = plan_of(batch.fraud_rate_by_category(spark, sf001))
    assert "ReadSchema: struct<category:string,is_fraud:bigint>" in plan
    plan = plan_of(batch.confusion_matrix(spark, sf001))
    assert "street" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize(
    "job",
    [inputs.silver, batch.fraud_rate_by_signals, batch.describe_numeric, batch.dim_merchants,
     batch.top_groups_by_avg_amount],
)
def test_no_python_udfs_or_cartesian_products(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_hot_keys_are_combined_before_the_shuffle(spark, sf001):
    plan = plan_of(batch.dim_merchants(spark, sf001))
    assert "partial_max" in plan
    plan = plan_of(batch.fraud_rate_by_merchant(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan


@pytest.mark.parametrize(
    "job",
    [batch.dim_time, batch.dim_customers, batch.dim_merchants, batch.fraud_rate_by_risk_bucket, batch.compliance_listing,
     batch.silver_pii_audit, batch.layer_counts, batch.customer_profile_conflicts],
)
def test_jobs_without_scores_do_not_count_card_velocity(spark, sf001, job):
    assert "txn_count_in_batch" not in job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()


def test_each_alert_run_appends_to_the_same_table(spark, sf001):
    alerts = Lake(lake_root(spark)).gold("alerts")
    metrics = [gold.fraud_alert(spark, sf001).first() for _ in range(2)]
    found = spark.read.parquet(alerts).filter("source = 'batch'").orderBy("alerted_at").collect()[-2:]
    assert [(r["high_risk_count"], r["total_exposure_amount"]) for r in found] == [(m[0], m[1]) for m in metrics]
    assert len({r["alerted_at"] for r in found}) == 2


def test_a_second_refresh_leaves_one_current_set_of_gold_tables(spark, sf001):
    register = Lake(lake_root(spark)).gold("current")
    runs = [(sorted(map(tuple, gold.refresh_gold(spark, sf001).collect())), gold.current_tables(spark, register)) for _ in range(2)]
    (first, before), (second, after) = runs
    assert first == second and before.keys() == after.keys() and not set(before.values()) & set(after.values())
    for name, path in after.items():
        assert spark.read.parquet(before[name]).exceptAll(spark.read.parquet(path)).count() == 0  # the former tables are still there


def test_silver_history_is_stored(spark, sf001):
    stored = batch.build_silver_history(spark, sf001)
    assert stored.inputFiles() and "txn_history" not in " ".join(stored.inputFiles())
