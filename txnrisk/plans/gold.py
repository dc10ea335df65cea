"""Gold refresh, data checks and the fraud alert.

The refresh materializes Silver once, replaces the staging view, overwrites
the four Gold tables in full and then runs the data checks on the written
tables, so every check reads stored Parquet rather than recomputing Silver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import REPORT_AS_OF
from txnrisk.operators import star
from txnrisk.operators.alerts import ALERTS_DDL, alert_history as history_of, fraud_exposure, write_alerts
from txnrisk.operators.checks import gold_checks
from txnrisk.plans.inputs import canonical, silver
from txnrisk.plans.streams import RUN_TO_END, topic_stream
from txnrisk.session import lake_root, new_run_folder
from txnrisk.sources.tables import Lake, read_table, write_table
from txnrisk.streaming.alerts import start_fraud_alert
from txnrisk.streaming.common import read_stored

STAGING_VIEW = "stg_transactions"


def refresh_gold_tables(spark: SparkSession, silver_df: DataFrame, lake: Lake) -> dict[str, str]:
    """Replace the staging view and overwrite the Gold tables from ``silver_df``; run the checks after.

    Returns the locations written, including ``gold_check_report``.
    """
    # A full refresh rewrites Silver whole; it is stored unpartitioned because six-hour
    # batch partitions would mean thousands of small folders per year of history.
    write_table(silver_df, lake.silver_transactions, mode="overwrite")
    stored_silver = read_table(spark, lake.silver_transactions)
    stg = star.stg_transactions(stored_silver)
    stg.createOrReplaceTempView(STAGING_VIEW)
    # The four tables only read the stored Silver, so they are written as concurrent Spark jobs.
    gold = star.gold_tables(spark.table(STAGING_VIEW))
    with ThreadPoolExecutor(max_workers=len(gold)) as pool:
        for done in [pool.submit(write_table, df, lake.gold(name), "overwrite") for name, df in gold.items()]:
            done.result()
    written = {name: lake.gold(name) for name in gold}
    tables = {name: read_table(spark, path) for name, path in written.items()}
    report = gold_checks(tables["dim_customers"], tables["dim_merchants"], tables["dim_time"], tables["fact_transactions"])
    write_table(report, lake.gold("gold_check_report"), mode="overwrite")
    written["gold_check_report"] = lake.gold("gold_check_report")
    return written


def switch_tables(spark: SparkSession, written: dict[str, str], register: str) -> None:
    """Make ``written`` (name to folder) the current Gold tables: one row each in the ``register`` table, in one file.

    Readers find the former tables or the new ones, never a mixture, and nothing is deleted.
    """
    rows = spark.createDataFrame([(written,)], "tables map<string,string>").withColumn("switched_at", F.current_timestamp())
    rows.coalesce(1).write.mode("append").parquet(register)


def current_tables(spark: SparkSession, register: str) -> dict[str, str]:
    """Folders of the current Gold tables by name, as the last switch has set them."""
    return read_table(spark, register).agg(F.max_by("tables", "switched_at")).first()[0]


def refresh_gold(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Replace the staging view and the four Gold tables with ones rebuilt from Silver; row count of each afterwards.

    Each refresh writes new folders and then switches the tables' names to them, see :func:`current_tables`.
    The register of current tables is ``gold/current`` below the lake root.
    """
    register = Lake(lake_root(spark)).gold("current")
    switch_tables(spark, refresh_gold_tables(spark, silver(spark, data_dir, as_of=as_of), Lake(new_run_folder(spark, "gold"))), register)
    current = current_tables(spark, register)
    objects = {STAGING_VIEW: spark.table(STAGING_VIEW), **{name: read_table(spark, current[name]) for name in star.GOLD_TABLES}}
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in objects.items()]
    return reduce(DataFrame.unionByName, counts)


def gold_check_report(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Refresh Gold, then return the data checks with their failure counts."""
    lake = Lake(new_run_folder(spark, "gold"))
    written = refresh_gold_tables(spark, silver(spark, data_dir, as_of=as_of), lake)
    return read_table(spark, written["gold_check_report"])


def fraud_alert(
    spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF, predicate: Column | None = None, alerts_path: str | None = None
) -> DataFrame:
    """Alert metrics over the whole fact table; an alert record is appended when one must go out.

    ``predicate`` selects the rows that count (default: labelled fraud, ``is_fraud = 1``);
    ``F.col("fraud_flag")`` alerts on rule flags instead. All runs append to one alerts table,
    ``gold/alerts`` below the lake root unless ``alerts_path`` names another.
    """
    run = new_run_folder(spark, "alerts")
    if predicate is None:  # Silver and the fact table keep id, label and amount as they are: nothing needs scoring
        fact = canonical(spark, data_dir).filter(F.col("transaction_id").isNotNull())
    else:
        fact = star.fact_transactions(star.stg_transactions(silver(spark, data_dir, as_of=as_of)))
    metrics_path = Lake(run).gold("alert_metrics")
    write_table(fraud_exposure(fact, predicate), metrics_path, mode="overwrite")
    metrics = read_table(spark, metrics_path)
    write_alerts(metrics, alerts_path or Lake(lake_root(spark)).gold("alerts"), "batch", run.rsplit("/", 1)[1])
    return metrics


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert records that the batch alert and then the streaming alert leave in one table."""
    lake = Lake(new_run_folder(spark, "alert-history"))
    alerts = lake.gold("alerts")
    fraud_alert(spark, data_dir, alerts_path=alerts)
    start_fraud_alert(topic_stream(spark, data_dir), lake.gold("alert_totals"), alerts, lake.checkpoint("fraud_alert"), RUN_TO_END).awaitTermination()
    return history_of(read_stored(spark, alerts, ALERTS_DDL))
