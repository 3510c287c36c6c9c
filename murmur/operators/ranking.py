"""Top-k and row numbering.

``top_k`` is a descending sort with a limit, which Spark plans as a
per-partition bounded heap (``TakeOrderedAndProject``): no full sort and no
shuffle of the input.  ``number_rows`` numbers a whole, possibly huge,
ordering without sending it to one task: a range-partitioned sort, a count
per sorted partition, and each partition's offset added to its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 in column ``rank``.

    ``order`` must break every tie, so the result is deterministic.
    """
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias(rank), *df.columns)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1.

    Use only where groups are bounded (for example one user's keywords).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def nearby_value(
    df: DataFrame, group: Sequence[str], bucket: str, order: str, value: str, name: str, step: int
) -> DataFrame:
    """``df`` with column ``name``: ``value`` of the row before (``step`` -1) or after (1) it in its group.

    ``bucket`` cuts a group into consecutive parts by ``order`` (for example days).
    Rows are compared within a part; parts hand on one row each.  A group of any
    size is thus shared by many tasks.  Null where the group has no such row.
    """
    near, end = (F.lag, F.max_by) if step < 0 else (F.lead, F.min_by)
    parts = df.groupBy(*group, bucket).agg(end(value, order).alias("_end"))
    across = Window.partitionBy(*group).orderBy(bucket)
    parts = parts.select(*group, bucket, near("_end").over(across).alias("_across"))
    within = Window.partitionBy(*group, bucket).orderBy(order)
    found = df.withColumn(name, near(value).over(within)).join(parts, [*group, bucket])
    return found.select(*df.columns, F.coalesce(name, "_across").alias(name))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """All rows of ``df`` in ``order``, numbered from 1, without a single-task window.

    The sorted frame is checkpointed to the shared checkpoint folder so the
    per-partition counts and the numbering read the very same partitions.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    sorted_df = sorted_df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    counts = sorted_df.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    # One row per sorted partition: bounded by the partition count.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    numbered = sorted_df.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")
    return numbered.select(position.alias(name), *df.columns)
