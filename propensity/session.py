"""Session-level settings the jobs rely on.

Jobs write their stored tables (feature table, splits, model store,
predictions, quarantine tables, stream checkpoints) below one shared folder.
On a cluster that folder is the one named by ``spark.checkpoint.dir`` (a
location every executor can reach); it is read from the session, never
invented here.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "propensity.work.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables and checkpoints.

    ``propensity.work.dir`` wins when set; otherwise the session's checkpoint
    folder; otherwise a ``propensity`` folder in the session's SQL warehouse
    (the catalog's own table location).
    """
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "propensity")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def warehouse_dir(spark: SparkSession) -> str:
    """Folder holding the jobs' stored tables for this session."""
    return os.path.join(shared_dir(spark), "warehouse")
