"""Spark session settings and the shared work folder.

Jobs write their layer tables and streaming checkpoints below one root. On a
cluster that root is the shared folder the cluster names in
``spark.checkpoint.dir`` (or ``spark.txnrisk.lake``, when set). A local folder
is only created when Spark runs in local mode and neither setting is given.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Spark's file streams skip files much older than the newest one; this age lets late arrivals in.
ANY_FILE_AGE = "36500d"

LAKE_CONF = "spark.txnrisk.lake"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution with skew splitting, and UTC
# as the session zone so broker timestamps and dates read the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "txnrisk",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only when it is unset and Spark is local."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and tables"
            )
        configured = tempfile.mkdtemp(prefix="txnrisk-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_root(spark: SparkSession) -> str:
    """Root of the layer tables: ``spark.txnrisk.lake`` or a folder below the checkpoint root."""
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/lake"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the lake root for one job run (nothing is created or removed)."""
    return f"{lake_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
