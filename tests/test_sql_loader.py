"""The expected-result SQL loader prepends exactly the shared expressions a query uses, in dependency order."""

from __future__ import annotations

import duckdb

from txnrisk.plans.sql import oracle_query


def test_dependencies_come_first_and_only_when_used():
    silver = oracle_query("stream_silver")
    assert silver.index("topic_parsed AS (") < silver.index("latest AS (") < silver.index("silver_topic AS (")
    assert "canonical AS (" not in silver
    plain = oracle_query("high_risk_merchants")
    assert not plain.startswith("WITH")
    holdout = oracle_query("holdout_precision_recall")
    assert "txn_holdout" in holdout and "silver_holdout AS (" in holdout and "FROM txn_history" not in holdout
