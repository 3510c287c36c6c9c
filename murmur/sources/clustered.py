"""Tables stored in blocks that a filter on any of several columns can skip.

Each column's values are cut into a few ranges of about as many rows, and rows
that lie in the same range of every column form a block, a folder of its own.  A small
table beside it holds each block's least and greatest values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.session import stored
from murmur.sources.tables import current_version, new_version, switch_to, write_partitioned

RANGES = 8
#: Rows that are read to find the ranges; they shape the blocks, not the results.
SAMPLE_ROWS = 10_000


def _range_of(sample: DataFrame, column: str, ranges: int) -> Column:
    values = sorted(r[0] for r in sample.select(column).where(F.col(column).isNotNull()).collect())
    cuts = sorted({values[k * len(values) // ranges] for k in range(1, ranges)}) if values else []
    # Nulls and values below all cuts are in the first range.
    return sum((F.coalesce(F.col(column) >= F.lit(cut), F.lit(False)).cast("int") for cut in cuts), F.lit(0))


def write_clustered(df: DataFrame, root: str, columns: list[str], ranges: int = RANGES) -> str:
    """Write ``df`` as a new version under ``root`` and switch readers to it; there are at most ``ranges`` blocks for each of ``columns``, multiplied."""
    spark = df.sparkSession
    df = stored(df)
    share = min(1.0, SAMPLE_ROWS / max(df.count(), 1))
    sample = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(1_000_000)) < share * 1_000_000).select(*columns)
    block = F.lit(0)
    for column in columns:
        block = block * ranges + _range_of(sample, column, ranges)
    version = new_version(root)
    write_partitioned(df.withColumn("block", block.cast("int")), f"{version}/rows", ["block"], sort_by=columns)
    bounds = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("greatest", F.max))]
    spark.read.parquet(f"{version}/rows").groupBy("block").agg(*bounds).write.parquet(f"{version}/blocks")
    switch_to(spark, root, version)
    return version


def blocks_of(spark: SparkSession, root: str) -> DataFrame:
    """Each block's number, and the least and greatest value of each column."""
    return spark.read.parquet(f"{current_version(spark, root)}/blocks")


def blocks_between(blocks: DataFrame, column: str, low, high) -> DataFrame:
    """The blocks that may hold values of ``column`` from ``low`` to ``high``."""
    return blocks.where((F.col(f"greatest_{column}") >= F.lit(low)) & (F.col(f"least_{column}") <= F.lit(high)))


def read_clustered(spark: SparkSession, root: str, column: str | None = None, low=None, high=None) -> DataFrame:
    """The current version's rows, or those with ``column`` from ``low`` to ``high``; only blocks that may hold some are read."""
    rows = spark.read.parquet(f"{current_version(spark, root)}/rows")
    if column is None:
        return rows.drop("block")
    wanted = [r["block"] for r in blocks_between(blocks_of(spark, root), column, low, high).select("block").collect()]
    return rows.where(F.col("block").isin(wanted) & F.col(column).between(F.lit(low), F.lit(high))).drop("block")
