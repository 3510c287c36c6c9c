"""Key-based deduplication: one row per key, chosen by a version.

Stored tables are append-only: every write adds rows and a later write of
the same key supersedes the earlier one.  ``latest_by_key`` reads such a
table as its current state with one hash aggregation (partial aggregation
on the map side, so a key written many times costs one row per task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: Sequence[str], version: Sequence[str], agg) -> DataFrame:
    key = list(key)
    others = [c for c in df.columns if c not in key]
    if not others:
        return df.select(*key).distinct()
    row = F.struct(*version, *[c for c in others if c not in version])
    picked = df.groupBy(*key).agg(agg(row).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def latest_by_key(df: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one with the greatest ``version``.

    Remaining columns break ties, so the choice is deterministic even when
    two rows share a key and a version but differ.
    """
    return _pick(df, key, version, F.max)


def latest_in_posts(df: DataFrame, post: str, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """As :func:`latest_by_key`, for keys that hold the post's id, the column ``post``; the result is partitioned by it.

    Rows of one post travel side by side, so what they share compresses well, and
    nothing that is grouped by post and more afterwards is shuffled again.
    """
    return latest_by_key(df.repartition(post), [post, *[c for c in key if c != post]], version)


def first_by_key(df: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one with the smallest ``version``."""
    return _pick(df, key, version, F.min)
