"""Feed records: validate, decode, encode.

A line is valid, after deleting non-ASCII, when it has exactly 8 fields on
the literal field separator, field 0 is digits, field 4 is a
``yyyy-MM-dd HH:mm:ss+0000`` time, field 7 is empty, and field 2 is
non-empty with every entry ``text SCORE_SEP number``.  Invalid lines are set
aside with the first failing check instead of failing their batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.numbers import shortest_decimal
from murmur.functions.records import (
    FIELD_COUNT,
    FIELD_SEP,
    SCORE_SEP,
    SENT_SEP,
    split_literal,
    strip_separators,
)
from murmur.functions.text import ascii_only
from murmur.functions.time import parse_record_time, utc_time_text

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Reasons a line is set aside, in the order they are checked.
REASONS = ["field_count", "bad_id", "bad_time", "no_sentences", "bad_score"]


def _entry_ok(entry: Column) -> Column:
    parts = split_literal(entry, SCORE_SEP)
    return (F.size(parts) == 2) & F.get(parts, 1).rlike(NUMBER)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``_f`` (fields), ``_time`` and ``reason`` (null for valid lines)."""
    fields = split_literal(ascii_only(F.col("value")), FIELD_SEP)
    parsed = lines.withColumn("_f", fields)
    f = F.col("_f")
    time = parse_record_time(F.get(f, 4))
    entries = split_literal(F.get(f, 2), SENT_SEP)
    reason = (
        F.when((F.size(f) != FIELD_COUNT) | (F.get(f, 7) != ""), F.lit("field_count"))
        .when(~F.get(f, 0).rlike(r"^[0-9]+\z"), F.lit("bad_id"))
        .when(time.isNull(), F.lit("bad_time"))
        .when(F.get(f, 2) == "", F.lit("no_sentences"))
        .when(~F.forall(entries, _entry_ok), F.lit("bad_score"))
    )
    return parsed.withColumn("_time", time).withColumn("reason", reason)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("value", "received_at", "reason")


def entries(parsed: DataFrame) -> DataFrame:
    """One row per sentence entry of every valid line, with its record fields.

    ``entry_pos`` is the entry's position; ``sentence_line`` the position of
    the first entry with the same text (repeats share the earlier number).
    """
    f = F.col("_f")
    items = F.transform(split_literal(F.get(f, 2), SENT_SEP), lambda e: split_literal(e, SCORE_SEP))
    texts = F.transform(F.col("_items"), lambda p: F.get(p, 0))
    return (
        parsed.where(F.col("reason").isNull())
        .withColumn("_items", items)
        .select(
            "received_at",
            F.get(f, 0).alias("tweet_id"),
            F.get(f, 1).alias("user_id"),
            F.col("_time").alias("datetime"),
            F.get(f, 3).alias("location"),
            F.get(f, 5).alias("reply_to"),
            F.get(f, 6).alias("mentions"),
            F.get(f, 7).alias("retweet"),
            texts.alias("_texts"),
            F.posexplode("_items").alias("entry_pos", "_entry"),
        )
        .select(
            "received_at",
            "tweet_id",
            "user_id",
            F.col("entry_pos").cast("int").alias("entry_pos"),
            (F.array_position("_texts", F.get(F.col("_entry"), 0)) - 1).cast("int").alias("sentence_line"),
            F.get(F.col("_entry"), 0).alias("sentence"),
            F.get(F.col("_entry"), 1).cast("double").alias("sentiment"),
            "location",
            "datetime",
            "reply_to",
            "mentions",
            "retweet",
        )
    )


def encode_record(
    tweet_id: Column,
    user_id: Column,
    sentences: Column,
    location: Column,
    time: Column,
    reply_to: Column,
    mentions: Column,
) -> Column:
    """One feed record from its seven fields (separators inside fields removed).

    ``sentences`` is an array of ``struct(sentence, sentiment)`` in order.
    """
    packed = F.array_join(
        F.transform(
            sentences,
            lambda s: F.concat(strip_separators(s["sentence"]), F.lit(SCORE_SEP), shortest_decimal(s["sentiment"])),
        ),
        SENT_SEP,
    )
    fields = [
        strip_separators(tweet_id),
        strip_separators(user_id),
        packed,
        strip_separators(location),
        utc_time_text(time),
        strip_separators(reply_to),
        strip_separators(mentions),
    ]
    fields = [F.coalesce(c, F.lit("")) for c in fields]
    return F.concat(F.concat_ws(FIELD_SEP, *fields), F.lit(FIELD_SEP))
