"""Session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

# Settings the jobs are written for. Times are wall-clock UTC, ANSI mode
# stays on (untrusted values go through try_cast / try_divide), and AQE
# re-plans joins and skewed partitions from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "eventlens",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and spilled tables.

    Read from the running context first, then from ``spark.checkpoint.dir``,
    and only when neither names one, a folder below the SQL warehouse.
    Jobs that must cut lineage or round-trip files write below it, so the
    data lands on storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # No folder named: fall back to the warehouse, which a cluster keeps
        # on storage shared by every executor.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/eventlens-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/eventlens-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize a DataFrame in the shared checkpoint folder.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    Writing a checkpoint runs the plan a second time after the action that
    triggers it, so the rows are persisted around the write: the plan runs
    once and both passes see the same rows.
    """
    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
