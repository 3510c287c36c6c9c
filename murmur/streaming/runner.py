"""Starting, triggering and reading back micro-batch jobs."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.sources.tables import fresh_name, write_partitioned

# Live jobs run one micro-batch every 10 seconds.
LIVE_TRIGGER = {"processingTime": "10 seconds"}
# Catch-up runs process everything landed so far, then stop.
CATCH_UP = {"availableNow": True}


def run(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    mode: str = "append",
):
    """Run ``handle(batch, batch_id)`` per micro-batch; ``mode`` says which rows of a streaming state it gets.

    Catching up (``availableNow``) waits until the stream stops; a live
    trigger returns once everything landed so far is processed, leaving the
    query running (stop it with ``query.stop()``).
    """
    trigger = trigger or CATCH_UP
    writer = stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    else:
        query.processAllAvailable()
    return query


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None, gathered: bool = False) -> str:
    """Write one attempt of a micro-batch into its own fresh folder.

    A batch replayed after a restart writes a second attempt beside the
    first; readers use one attempt per batch, so the replay adds nothing.
    """
    path = f"{root.rstrip('/')}/batch={batch_id}/attempt={fresh_name()}"
    write_partitioned(df, path, partition_by, gathered=gathered)
    return path


def _chosen_attempts(spark: SparkSession, root: str) -> list[str]:
    files = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/batch=*/attempt=*").inputFiles()
    latest: dict[str, str] = {}
    for f in files:
        m = re.search(r"/batch=(\d+)/attempt=([^/]+)/", f)
        if m and m.group(2) > latest.get(m.group(1), ""):
            latest[m.group(1)] = m.group(2)
    return [f"{root.rstrip('/')}/batch={b}/attempt={a}" for b, a in sorted(latest.items())]


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """One attempt of every micro-batch under ``root``, with its ``batch`` id column."""
    paths = _chosen_attempts(spark, root)
    return spark.read.option("basePath", root).parquet(*paths).drop("attempt")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether rows have been written under ``path``; any other fault is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def latest_results(results: DataFrame, group: list[str]) -> DataFrame:
    """Rows of the last batch that measured each group."""
    last = results.groupBy(*group).agg(F.max("batch").alias("batch"))
    return results.join(last, [*group, "batch"], "left_semi").drop("batch")
