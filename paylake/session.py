"""Spark session settings for the warehouse jobs and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from measured
# sizes, coalesces small shuffle partitions and splits skewed ones; timestamps
# are zone-less, so the session zone only matters for display. Streaming state
# (per-transaction aggregates, seen log rows) lives in RocksDB on local disk
# instead of the executor heap, so it can grow with the data.
DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "paylake", **conf: str) -> SparkSession:
    """Create or reuse a session with the warehouse defaults (conf overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from spark.checkpoint.dir.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh local folder is made and registered as the checkpoint folder. On a
    cluster the setting is required: a machine-local folder would not be seen
    by the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="paylake-")
    sc.setCheckpointDir(folder)
    return folder
