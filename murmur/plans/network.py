"""User network jobs: influence rank, communities and reachability over reply and mention links, and copied posts."""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.graph import user_vertices_of
from murmur.operators.linkanalysis import components, pagerank, reach, reachable, triangles, user_links
from murmur.operators.ranking import number_rows
from murmur.plans.stores import current_sentences_of
from murmur.session import checkpoint_root, use_utc
from murmur.sources.tables import read_table

DEFAULT_USER = "pulse_wire_daily"
DEFAULT_GAP = _dt.timedelta(hours=1)


def users_and_links(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Users and their distinct links, checkpointed so iterations start from short plans."""
    use_utc(spark)
    checkpoint_root(spark)
    t = current_sentences_of(read_table(spark, data_dir, "sentence_store")).persist(StorageLevel.MEMORY_AND_DISK)
    users = user_vertices_of(t).select("userid").checkpoint(eager=True)
    links = user_links(t, users).checkpoint(eager=True)
    t.unpersist()
    return users, links


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every user (damping 0.85) over distinct reply and mention links."""
    users, links = users_and_links(spark, data_dir)
    scores = pagerank(users, links)
    ranked = number_rows(scores, [F.col("score").desc(), F.col("userid").asc()], "rank")
    return ranked.select("userid", "score", "rank")


def user_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of users; each named by its smallest userid."""
    users, links = users_and_links(spark, data_dir)
    labels = components(users, links)
    sizes = labels.groupBy("community").agg(F.count("*").alias("size"))
    return labels.join(sizes, "community").select("userid", "community", F.col("size").cast("long"))


def reachable_users(
    spark: SparkSession, data_dir: str, user: str = DEFAULT_USER, max_hops: int = 3
) -> DataFrame:
    """Users reachable from ``user`` along directed links within ``max_hops``, with the fewest hops."""
    users, links = users_and_links(spark, data_dir)
    return reachable(users, links, user, max_hops)


def user_reach(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    """For every user, the number of outgoing links and about how many others they reach within ``max_hops``."""
    return reach(*users_and_links(spark, data_dir), max_hops)


def user_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the number of contacts and how many pairs of them are in contact with each other."""
    users, links = users_and_links(spark, data_dir)
    pairs = links.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    return triangles(users, pairs)


def coordinated_users(spark: SparkSession, data_dir: str, gap: _dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """Pairs of accounts that post the same sentence at most ``gap`` apart, as copy-and-paste campaigns do.

    ``sentences`` counts the different texts they share this way and ``closest``
    is the least distance in seconds.  Sentences without text don't count.
    """
    use_utc(spark)
    rows = current_sentences_of(read_table(spark, data_dir, "sentence_store"))
    return copied_within(rows, gap)


def copied_within(rows: DataFrame, gap: _dt.timedelta) -> DataFrame:
    """Times are cut into slots of length ``gap``, so two posts can only match in the same slot or the next.

    Joining on text and slot keeps a sentence that is posted all month from
    meeting all its copies.
    """
    width = max(int(gap / _dt.timedelta(microseconds=1)), 1)
    posted = (
        rows.where(F.col("sentence").rlike(r"\S"))
        .select("sentence", "user_id", F.unix_micros("datetime").alias("at"))
        .distinct()
        .withColumn("slot", F.floor(F.col("at") / F.lit(width)))
    )
    a = posted.select("sentence", "slot", F.col("user_id").alias("user_a"), F.col("at").alias("at_a"))
    slots = F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1))
    b = posted.select("sentence", slots.alias("slot"), F.col("user_id").alias("user_b"), F.col("at").alias("at_b"))
    apart = F.abs(F.col("at_a") - F.col("at_b"))
    near = a.join(b, ["sentence", "slot"]).where((F.col("user_a") < F.col("user_b")) & (apart <= F.lit(int(gap / _dt.timedelta(microseconds=1)))))
    texts = near.groupBy("user_a", "user_b", "sentence").agg(F.min(apart).alias("apart"))
    return texts.groupBy("user_a", "user_b").agg(
        F.count("*").alias("sentences"), F.floor(F.min("apart") / 1_000_000).cast("long").alias("closest")
    )
