"""Spark session helpers.

``get_session`` builds a session with the settings the analytics rely on (UTC
session time zone, adaptive execution).  ``checkpoint_dir`` returns the reliable
checkpoint folder of a session: the one the cluster names in
``spark.checkpoint.dir`` when set; on a local master with none set, a fresh
folder is made for this process.  ``bound_tasks`` keeps tasks small on large inputs.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Adaptive execution merges the parts of a shuffle up to a size.  Many small parts keep a task small
#: however large the input is; with few, or a large size, tasks would grow with the input.  A task that reads a table
#: holds its rows until they are shuffled, and a topic takes many times its compressed size there.
TASK_SIZE_CONF = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
                  "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
                  "spark.sql.files.maxPartitionBytes": "8m"}
#: Whole texts go to a Python worker in batches, of which task and worker hold several copies.
BATCH_SIZE_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def get_session(master: str | None = None, app_name: str = "clickpulse", shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession configured for the analytics.

    On a cluster, pass ``master=None`` and let the launcher decide.  Locally,
    ``master="local[8]"`` runs eight task threads.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_dir(spark)
    return spark


def _set_defaults(spark: SparkSession, conf: dict[str, str]) -> None:
    """Set what the session has no setting of its own for."""
    for key, value in conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def bound_tasks(spark: SparkSession) -> None:
    """Keep the tasks of scans and shuffles small, however much data there is; settings that the session already has stay."""
    _set_defaults(spark, TASK_SIZE_CONF)


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of a few MB, however long they are; a setting that the session already has stays."""
    _set_defaults(spark, BATCH_SIZE_CONF)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set up if needed.

    A cluster must name a shared folder in ``spark.checkpoint.dir``.  Only a local
    master without one gets a private folder, since local tasks share one disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a folder on shared storage that all executors can reach")
        configured = tempfile.mkdtemp(prefix="clickpulse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
