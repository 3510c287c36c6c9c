"""Keyword rows: one per distinct keyword piece of every non-neutral sentence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import keyword_pieces
from murmur.schemas import TAG_COLUMNS


def tag_rows(sentences: DataFrame) -> DataFrame:
    """Keyword rows of stored sentence rows (columns of the sentence table).

    Neutral sentences (sentiment exactly 0) give none.  Each row copies the
    sentence's time, author, post, line, location and polarity.
    """
    return (
        sentences.where(F.col("sentiment") != 0)
        .select(
            F.explode(keyword_pieces(F.col("sentence"))).alias("tag"),
            "datetime",
            F.col("user_id").alias("userid"),
            F.col("tweet_id").alias("tweetid"),
            "sentence_line",
            "location",
            "sentiment",
        )
        .select(*TAG_COLUMNS)
    )
