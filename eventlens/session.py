"""Session settings the jobs rely on.

The caller owns the SparkSession; jobs only pin what their results depend on
(the UTC session zone used to render and parse timestamps); partitioning is
left to adaptive execution, which is on by default. Lineage is cut with reliable checkpoints in
the cluster's shared ``spark.checkpoint.dir``; a fallback folder is chosen only
when that setting is missing, as in local runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: all event times in the logs are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs and return the session."""
    use_utc(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder). If
    neither is set, a local run gets a folder under the SQL warehouse; a cluster
    has to name one that all its executors share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        configured = warehouse.rstrip("/") + "/_eventlens_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
