"""Post objects: deduplicate deliveries, flatten, and row filters.

Every operator keeps the numeric post ``id`` as its first column, so the
hash partitioning made by the deduplication (one shuffle on ``id``) carries
through sentence splitting, scoring and collapsing without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import normalise_name, word_tokens
from murmur.operators.keys import first_by_key, latest_by_key
from murmur.sources.tables import sized_broadcast


def latest_delivery(statuses: DataFrame) -> DataFrame:
    """One row per post id: the delivery with the greatest ``received_at``."""
    return latest_by_key(statuses, ["id"], ["received_at"])


def first_delivery(statuses: DataFrame) -> DataFrame:
    """One row per post id: the delivery with the smallest ``received_at``."""
    return first_by_key(statuses, ["id"], ["received_at"])


def _blank_without_entities(value: Column) -> Column:
    return F.when(F.col("entities").isNull(), F.lit("")).otherwise(value)


def flatten(posts: DataFrame, time_source: str = "created_at") -> DataFrame:
    """The post fields the tables store, normalised.

    Names and locations are lower-cased with non-ASCII deleted; a missing
    location is 'none', a missing reply target ''.  When mention extraction
    failed (``entities`` is null), location, reply and mentions are all ''.
    ``datetime`` is the post's own time in whole seconds; pass
    ``time_source="received_at"`` to stamp arrival time instead.
    """
    mentions = F.array_join(
        F.transform(F.col("entities.user_mentions"), lambda m: normalise_name(m["screen_name"])),
        " ",
    )
    return posts.select(
        "id",
        F.col("id").cast("string").alias("tweet_id"),
        normalise_name(F.col("user.screen_name")).alias("user_id"),
        F.date_trunc("second", F.coalesce(F.col(time_source), F.col("received_at"))).alias("datetime"),
        "text",
        "lang",
        _blank_without_entities(F.coalesce(normalise_name(F.col("user.location")), F.lit("none"))).alias("location"),
        _blank_without_entities(F.coalesce(normalise_name(F.col("in_reply_to_screen_name")), F.lit(""))).alias(
            "reply_to"
        ),
        _blank_without_entities(F.coalesce(mentions, F.lit(""))).alias("mentions"),
    )


def in_languages(lang: Column, langs: Sequence[str] | None) -> Column:
    """Language allow-list; ``None`` keeps every language."""
    if langs is None:
        return F.lit(True)
    return lang.isin(list(langs))


def stable_sample(id_col: Column, fraction: float) -> Column:
    """Keep a post when the first 32 bits of md5(id) / 2^32 < fraction.

    Depends only on the id, so it is the same on every run and replay, and a
    larger fraction only adds posts.
    """
    h = F.conv(F.substring(F.md5(id_col.cast("string")), 1, 8), 16, 10).cast("double")
    return h / float(2**32) < F.lit(float(fraction))


def normalise_terms(terms: DataFrame) -> DataFrame:
    """Tracked terms: trimmed, lower-cased, one leading '#' removed, words split.

    Returns distinct ``(term, words)`` with words an array and term the words
    joined by single spaces.
    """
    cleaned = F.regexp_replace(F.lower(F.trim(F.col("term"))), "^#", "")
    words = F.filter(F.split(cleaned, " +", -1), lambda w: w != "")
    return (
        terms.select(words.alias("words"))
        .where(F.size("words") > 0)
        .select(F.array_join("words", " ").alias("term"), "words")
        .dropDuplicates(["term"])
    )


def match_terms(posts: DataFrame, terms: DataFrame, id_col: str = "id", keys: Sequence[str] | None = None) -> DataFrame:
    """(post keys, term) for every term all of whose words are among the post's tokens.

    Each post's distinct tokens are exploded once and joined to the term
    words (a small, size-checked table); a term matches when the number of
    its distinct words found equals its word count.  ``keys`` (default: the
    id column) identify a post; repeated rows of one post count once.
    """
    keys = list(keys or [id_col])
    tokens = posts.select(*keys, F.explode(F.array_distinct(word_tokens(F.col("text")))).alias("w"))
    term_words = terms.select(
        "term", F.size(F.array_distinct("words")).alias("n_words"), F.explode(F.array_distinct("words")).alias("w")
    )
    hits = tokens.join(sized_broadcast(term_words), "w")
    return (
        hits.groupBy(*keys, "term", "n_words")
        .agg(F.countDistinct("w").alias("found"))
        .where(F.col("found") == F.col("n_words"))
        .select(*keys, "term")
    )


def wildcard_to_like(pattern: str) -> str:
    """'*' is any run of characters, '?' one character, everything else literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


