"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Window ids, ISO texts and day boundaries are all UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def list_folders_in_few_tasks(spark: SparkSession) -> None:
    """Let a task list many folders; by default, a table of thousands of windows is listed by as many tasks."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(name) == "10000":  # Spark's default
        spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Read from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``).  Only a local-mode session with neither set gets a
    fresh local folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="sluice-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_root(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run's tables, under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/sluice-{label}-{uuid.uuid4().hex}"
