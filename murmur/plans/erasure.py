"""Deletion requests: one account and every mention of it leave the stored tables and the graph."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.plans.graph import graph_of
from murmur.plans.stores import current_sentences_of, current_tags_of
from murmur.schemas import SENTENCE_COLUMNS
from murmur.session import scratch_path, use_utc
from murmur.sources.tables import read_table, read_versioned, write_versioned

DEFAULT_USER = "kelvo_mart"


def _handle(user: str) -> str:
    """Pattern of ``@user``, but not of a longer name that begins with it."""
    return f"@{re.escape(user)}(?![\\p{{L}}\\p{{N}}_])"


def erase_from_sentences(sentences: DataFrame, user: str) -> DataFrame:
    """Sentence rows without the user's own and without the user's name in the others."""
    changed = {
        "reply_to": F.when(F.col("reply_to") == user, "").otherwise(F.col("reply_to")),
        "mentions": F.array_join(F.array_remove(F.split("mentions", " "), user), " "),
        "sentence": F.regexp_replace("sentence", _handle(user), ""),
    }
    return sentences.where(~F.col("user_id").eqNullSafe(user)).withColumns(changed)


def erase_from_tags(tags: DataFrame, user: str) -> DataFrame:
    """Tag rows without the user's own and without tags that name the user."""
    names_user = F.col("tag").eqNullSafe(user) | F.coalesce(F.col("tag").rlike(_handle(user)), F.lit(False))
    return tags.where(~F.col("userid").eqNullSafe(user) & ~names_user)


def erase_user(spark: SparkSession, data_dir: str, user: str = DEFAULT_USER, out_dir: str | None = None) -> DataFrame:
    """Write both tables, older versions of rows included, and the graph without ``user``; returns the current sentences.

    Readers of ``out_dir`` switch to the new version when all four are written.
    """
    use_utc(spark)
    root = out_dir or scratch_path(spark, "erase_user")
    sentences = erase_from_sentences(read_table(spark, data_dir, "sentence_store"), user)
    tags = erase_from_tags(read_table(spark, data_dir, "tag_store"), user)
    vertices, edges = graph_of(current_sentences_of(sentences), current_tags_of(tags))
    by_label = {"vertices": ["label"], "edges": ["label"]}
    write_versioned({"sentence_store": sentences, "tag_store": tags, "vertices": vertices, "edges": edges}, root, by_label)
    return current_sentences_of(read_versioned(spark, root, "sentence_store")).select(*SENTENCE_COLUMNS)
