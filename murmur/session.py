"""Session settings and shared working folders.

Jobs read and write only paths they are given, plus scratch output under the
cluster's checkpoint folder (``spark.checkpoint.dir``).  That folder must be
shared storage on a cluster; the library never picks a machine-local one.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Every time bucket in this library (hour, day, 10-minute window) is UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def use_small_batches(spark: SparkSession) -> None:
    """Long texts go to Python workers, and come back, in Arrow batches of about 4 MB.

    By default a batch may have 64 MB, and each running task holds several
    copies of one outside the heap.  Results don't depend on the size.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the actions inside the block, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Joins and aggregations keyed by (post id, ...) may reuse a partitioning by
# post id alone; one shuffle on the id then serves the whole pipeline.
REUSE_POST_PARTITIONING = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/murmur/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str = "steps") -> DataFrame:
    """``df`` written once to a fresh folder and read back: a step that later steps reuse.

    The files lie in the shared checkpoint folder, so nothing before them is
    computed again when an executor is lost.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def builder(app: str = "murmur", master: str | None = None) -> SparkSession.Builder:
    """Session defaults the jobs are tuned for: AQE on, UTC, UI off."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.ui.enabled", "false")
    )
