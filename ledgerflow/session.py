"""Spark session helpers and shared storage locations.

Jobs that cut lineage or keep streaming state need a folder that every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``; it is read from the
session and only set here when it is missing (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "ledgerflow", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the operators assume.

    Adaptive execution stays on (runtime broadcast of small sides, partition coalescing and
    skew-join splitting), the session time zone is UTC and the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the session names it. A local session without it gets a
    new folder under the system temporary directory, recorded in the session so later calls
    agree. On a cluster the setting is required: executors cannot share a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared root, for one run of one job."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex}")


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")
