"""Topics of the keyword table: keywords that are used together, and what each post is mainly about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.communities import weighted_communities
from murmur.session import stored, use_utc
from murmur.sources.tables import read_table, sized_broadcast

#: Keywords are related if at least so many posts use both, and so much more often than chance would have it.
MIN_POSTS = 3
MIN_LIFT = 1.5


def related_tags(post_tags: DataFrame, min_posts: int = MIN_POSTS, min_lift: float = MIN_LIFT) -> DataFrame:
    """Pairs of tags (a < b) that occur in the same posts, with the cosine of their posts as `weight`.

    `post_tags` holds each post's different tags (tweetid, tag).  Pairs are formed
    within a post, so a frequent tag costs no more than its posts are long.
    """
    posts = post_tags.select("tweetid").distinct().count()
    uses = post_tags.groupBy("tag").agg(F.count("*").alias("n")).where(F.col("n") >= min_posts)
    kept = post_tags.join(sized_broadcast(uses.select("tag")), "tag", "left_semi")
    lists = kept.groupBy("tweetid").agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    # Each tag travels once with all tags after it in the post, not once for every pair.
    after = F.transform("tags", lambda a, k: F.struct(a.alias("a"), F.slice("tags", k + 2, F.size("tags")).alias("after")))
    pairs = lists.select(F.inline(after)).where(F.size("after") > 0).repartition("a").select("a", F.explode("after").alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("both")).where(F.col("both") >= min_posts)
    sized = counts.join(uses.select(F.col("tag").alias("a"), F.col("n").alias("n_a")), "a").join(uses.select(F.col("tag").alias("b"), F.col("n").alias("n_b")), "b")
    lift = F.col("both") * posts / (F.col("n_a") * F.col("n_b"))
    return sized.where(lift >= min_lift).select("a", "b", (F.col("both") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("weight"))


def topics_of(post_tags: DataFrame) -> DataFrame:
    """(tag, topic) of every related tag; a topic is named by its most used tag, of equal ones the smallest."""
    found = weighted_communities(related_tags(post_tags)).withColumnRenamed("node", "tag")
    uses = post_tags.groupBy("tag").agg(F.count("*").alias("n"))
    names = found.join(uses, "tag").groupBy("community").agg(F.min(F.struct(-F.col("n"), "tag")).alias("top"))
    return found.join(names, "community").select("tag", F.col("top.tag").alias("topic"))


def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's main topic: the one that most of its different tags belong to, with their number and all tags' number.

    Of equally many the topic with the smallest name counts.  Posts of which no tag is related to another have a null topic.
    """
    use_utc(spark)
    post_tags = stored(read_table(spark, data_dir, "tag_store").select("tweetid", "tag").repartition("tweetid").distinct())
    named = post_tags.join(topics_of(post_tags), "tag", "left")
    counts = named.groupBy("tweetid", "topic").agg(F.count("*").alias("n"))
    order = F.struct(F.col("topic").isNull(), -F.col("n"), F.col("topic"), F.col("n").alias("tags"))
    return counts.groupBy("tweetid").agg(F.min(order).alias("main"), F.sum("n").alias("all_tags")).select(
        "tweetid", "main.topic", F.when(F.col("main.topic").isNull(), 0).otherwise(F.col("main.tags")).cast("long").alias("tags"), "all_tags"
    )
