"""Parquet tables, landed post objects and versioned outputs.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files).  Jobs never overwrite or delete an existing
output: every run writes a fresh version folder, and a new pointer file
(named so that the newest sorts last) tells readers which version to use.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from murmur.schemas import FEED_LINE, SENTENCE_STORE, STATUS, TAG_STORE

# Small lookup tables are broadcast only when they stay under this many rows.
BROADCAST_ROW_LIMIT = 2_000_000

_DECLARED = {
    "statuses": STATUS,
    "feed_lines": FEED_LINE,
    "sentence_store": SENTENCE_STORE,
    "tag_store": TAG_STORE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; landed tables are read with their declared schema.

    ``data_dir`` may also be a folder that a job writes versions of tables to, such
    as compacted stores: the version that readers currently use is read then.
    """
    reader = spark.read
    schema = _DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(table_path(data_dir, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        try:
            version = current_version(spark, data_dir)
        except AnalysisException:
            raise missing from None
        return reader.parquet(f"{version}/{name}")


def read_statuses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed post objects (Parquet or JSON lines) with the nested schema."""
    return spark.read.schema(STATUS).format(fmt).load(path)


def _stream(spark: SparkSession, schema: StructType, data_dir: str, name: str, max_files: int | None) -> DataFrame:
    """The table as a file stream, whether it is one file or a folder that files are added to."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Only a pattern may match a single file; this one matches nothing but the table.
    return reader.parquet(f"{table_path(data_dir, name)[:-1]}[t]")


def read_statuses_stream(
    spark: SparkSession, data_dir: str, name: str = "statuses", max_files: int | None = None
) -> DataFrame:
    """Landed post objects as a file stream (new files are picked up as they land)."""
    return _stream(spark, STATUS, data_dir, name, max_files)


def read_lines_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Any landed table of ``data_dir`` as a file stream with a declared schema."""
    return _stream(spark, schema, data_dir, name, max_files)


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows (only those rows reach the driver)."""
    df.show(n, truncate=False)


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it is small; else leave it to the planner."""
    if df.count() <= limit:
        return F.broadcast(df)
    return df


def fresh_name() -> str:
    """A unique name that sorts after every name made earlier."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def new_version(root: str) -> str:
    """A version folder under ``root`` that no earlier run has used."""
    return f"{root.rstrip('/')}/v={fresh_name()}"


def write_partitioned(
    df: DataFrame,
    path: str,
    cols: list[str] | None,
    mode: str = "errorifexists",
    sort_by: list[str] | None = None,
    gathered: bool = False,
) -> None:
    """Write ``df`` to ``path``, partitioned by ``cols``, in files of a sensible size.

    A rebalance on the partition columns lets adaptive execution cut each
    partition value into tasks of the advisory size (and merge small ones),
    so a busy day is written by many tasks and a quiet one by few, instead of
    every task writing a small file for every value it holds.  Rows that are
    ``gathered`` already, so that a task holds few values, are written where they
    are, without that shuffle.  ``sort_by`` clusters rows inside each file.
    """
    if cols and not gathered:
        df = df.hint("rebalance", *cols)
    if sort_by:
        # Clustered files: Parquet min/max statistics then skip row groups on key lookups.
        # The partition columns come first, or the writer would sort by them and lose this order.
        df = df.sortWithinPartitions(*(cols or []), *sort_by)
    writer = df.write.mode(mode)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def write_versioned(
    frames: dict[str, DataFrame],
    root: str,
    partition_by: dict[str, list[str]] | None = None,
    gathered: bool = False,
) -> str:
    """Write several outputs to a new version and switch readers to it.

    Every frame is written under ``root/v=<id>/<name>``; only when all writes
    succeed is a new pointer added under ``root/_versions``, so readers never
    see a half-written set and nothing earlier is overwritten.  Returns the
    version folder.
    """
    spark = next(iter(frames.values())).sparkSession
    version = new_version(root)
    for name, df in frames.items():
        write_partitioned(df, f"{version}/{name}", (partition_by or {}).get(name), gathered=gathered)
    switch_to(spark, root, version)
    return version


def switch_to(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the one that readers of ``root`` use."""
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.text(
        f"{root.rstrip('/')}/_versions/{fresh_name()}"
    )


def current_version(spark: SparkSession, root: str) -> str:
    """The version folder readers of ``root`` currently use (the newest pointer)."""
    pointers = spark.read.text(f"{root.rstrip('/')}/_versions/*").select("value", F.input_file_name().alias("f"))
    return pointers.orderBy(F.col("f").desc()).first()[0]


def read_versioned(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{current_version(spark, root)}/{name}")
