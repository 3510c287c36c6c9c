"""People: whom others address on a topic, and where authors have been."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.text import normalise_name
from murmur.operators.graph import NO_NAME, mention_names
from murmur.operators.ranking import nearby_value, top_k_per_group
from murmur.plans.stores import current_sentences_of, current_tags_of
from murmur.session import use_utc
from murmur.sources.tables import read_table


def influencers_of(sentences: DataFrame, tags: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` people whom the most other authors address when they write about each tag.

    ``sentences`` and ``tags`` are current tables.  A post addresses everyone it
    mentions or replies to, once.  An author's posts are counted together before
    authors are, so a busy author is a few rows per tag and not a hot group.
    """
    names = F.array_union(F.array(F.col("reply_to")), mention_names(F.col("mentions")))
    addressed = (
        sentences.select("user_id", "tweet_id", "reply_to", "mentions")
        .distinct()
        .select("user_id", "tweet_id", F.explode(names).alias("name"))
        .where(~F.col("name").isin(NO_NAME) & (F.col("name") != F.col("user_id")))
        .distinct()
    )
    about = tags.select("tag", F.col("userid").alias("user_id"), F.col("tweetid").alias("tweet_id")).distinct()
    by_author = about.join(addressed, ["user_id", "tweet_id"]).groupBy("tag", "name", "user_id").agg(F.count("*").alias("posts"))
    counted = by_author.groupBy("tag", F.col("name").alias("userid")).agg(
        F.count("*").alias("authors"), F.sum("posts").alias("posts")
    )
    order = [F.col("authors").desc(), F.col("posts").desc(), F.col("userid").asc()]
    return top_k_per_group(counted, ["tag"], order, k).select("tag", "rank", "userid", "authors", "posts")


def influencers_by_tag(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every tag, the people whom the most other authors address when they write about it."""
    use_utc(spark)
    sentences = current_sentences_of(read_table(spark, data_dir, "sentence_store"))
    return influencers_of(sentences, current_tags_of(read_table(spark, data_dir, "tag_store")), k)


def author_locations_of(statuses: DataFrame) -> DataFrame:
    """Every profile location an author has had: (user_id, valid_from, valid_to, location).

    A period lasts until the author is first seen with another location; the last
    one is open (``valid_to`` is null).  Rows are compared within a day, and days
    with one another, so a busy author's rows never meet in one task.  Deliveries
    without an author or a time of arrival are left out.
    """
    seen = (
        statuses.select(
            normalise_name(F.col("user.screen_name")).alias("user_id"),
            "received_at",
            F.coalesce(normalise_name(F.col("user.location")), F.lit("none")).alias("location"),
        )
        .where(F.col("user_id").isNotNull() & F.col("received_at").isNotNull())
        .groupBy("user_id", "received_at")
        .agg(F.max("location").alias("location"))
        .withColumn("day", F.to_date("received_at"))
    )
    before = nearby_value(seen, ["user_id"], "day", "received_at", "location", "before", -1)
    starts = before.where(~F.col("before").eqNullSafe(F.col("location"))).drop("before")
    periods = nearby_value(starts, ["user_id"], "day", "received_at", "received_at", "valid_to", 1)
    return periods.select("user_id", F.col("received_at").alias("valid_from"), "valid_to", "location")


def author_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each author was, and when: one row for every period that a profile location held."""
    use_utc(spark)
    return author_locations_of(read_table(spark, data_dir, "statuses"))
