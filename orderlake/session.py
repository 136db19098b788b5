"""Spark session settings the jobs rely on.

All business times are UTC, so the session time zone must be UTC: ISO-8601
text without a zone is then read as UTC and day boundaries are UTC days.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark 4.1 takes a union of bucketed scans for bucketed but reads them one after another, and groups
    # over it come out twice.
    "spark.sql.unionOutputPartitioning": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "orderlake",
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a local session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.driver.memory", driver_memory)
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Set the session options every job depends on (idempotent)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, checkpoints and stream state.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session may name none: a fresh local
    folder is then created and set. On a cluster that folder would be missing on the executors.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="orderlake-")
        sc.setCheckpointDir(current)
    return current


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new path for one job run under the shared work folder, unique per call.

    Nothing is created here: the path may be on a store that only Spark's writers reach.
    """
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
