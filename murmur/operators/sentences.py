"""Sentence cutting and lexicon scoring.

Scoring is a lexicon join: every sentence's word tokens are exploded with
the token before each, joined to the lexicon (broadcast after a size check)
and to the modifier words, and averaged back per sentence.  Only tokens
that hit the lexicon travel past the join, so the aggregation is small;
when the input is hash-partitioned by post id (as after
:func:`murmur.operators.posts.latest_delivery`) the aggregation and the join
back reuse that partitioning and add no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import ascii_only, clean_text, sentence_pieces, word_tokens
from murmur.sources.tables import sized_broadcast


def split_into_sentences(posts: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """One row per sentence: ``keep`` columns, ``sentence_line`` (from 0) and ``sentence``.

    The text is cleaned first; a post whose text is empty or only spaces
    gives no rows.
    """
    return posts.select(
        *keep,
        F.posexplode(sentence_pieces(clean_text(F.col(text)))).alias("sentence_line", "sentence"),
    )


def token_pairs(sentences: DataFrame, key: Sequence[str], text: str = "sentence") -> DataFrame:
    """One row per word token with the token directly before it (null for the first)."""
    toks = F.col("_toks")
    pairs = F.transform(
        toks,
        lambda t, i: F.struct(t.alias("word"), F.when(i > 0, F.get(toks, i - 1)).alias("prev")),
    )
    return (
        sentences.select(*key, word_tokens(F.col(text)).alias("_toks"))
        .select(*key, F.explode(pairs).alias("_p"))
        .select(*key, F.col("_p.word").alias("word"), F.col("_p.prev").alias("prev"))
    )


def word_contributions(pairs: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Each lexicon hit's polarity times the factor of a preceding modifier, in [-1, 1]."""
    lex = sized_broadcast(lexicon.select("word", F.col("polarity").cast("double").alias("polarity")))
    mods = sized_broadcast(modifiers.select(F.col("word").alias("prev"), F.col("factor").cast("double").alias("factor")))
    hits = pairs.join(lex, "word").join(mods, "prev", "left")
    raw = F.col("polarity") * F.coalesce(F.col("factor"), F.lit(1.0))
    return hits.withColumn("contribution", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))


def score(
    sentences: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
    key: Sequence[str],
    text: str = "sentence",
) -> DataFrame:
    """Add ``sentiment``: the mean contribution of the sentence's lexicon words, 0 when none."""
    key = list(key)
    hits = word_contributions(token_pairs(sentences, key, text), lexicon, modifiers)
    sums = hits.groupBy(*key).agg(F.sum("contribution").alias("_sum"), F.count("*").alias("_n"))
    return sentences.join(sums, key, "left").select(
        *sentences.columns,
        F.coalesce(F.col("_sum") / F.col("_n"), F.lit(0.0)).alias("sentiment"),
    )


def collapse_repeats(scored: DataFrame, post_key: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Store form of scored sentences: lower-case ASCII text, repeats collapsed.

    Sentences of one post that are equal in stored text and score keep only
    the lowest ``sentence_line`` (so later numbers keep their gaps).
    """
    stored = scored.withColumn("sentence", ascii_only(F.lower(F.col("sentence"))))
    # The carried post fields depend on the post key alone, so grouping by them
    # changes no group and leaves a numeric-only (hash-aggregated) buffer.
    return stored.groupBy(*post_key, *carry, "sentence", "sentiment").agg(F.min("sentence_line").alias("sentence_line"))
