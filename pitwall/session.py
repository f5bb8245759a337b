"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_DIR_CONF = "pitwall.warehouse.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every warehouse job relies on.

    All timestamps in the warehouse are UTC; parsing sensor text, truncating to the minute
    and rendering minutes inside hashed keys all follow the session zone, so it is fixed here.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Spark would start a task for each folder that it lists, however many days a table has.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables and checkpoints.

    Taken from ``pitwall.warehouse.dir`` when set, else from ``spark.checkpoint.dir``; a job
    never falls back to a machine-local folder, since executors may not share it.
    """
    root = spark.conf.get(WAREHOUSE_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or pitwall.warehouse.dir) to a path "
            "that every executor can reach"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/pitwall/{name}-{uuid.uuid4().hex[:12]}"
