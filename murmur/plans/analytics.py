"""Sentiment and activity reports over the current stored tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.graph import mention_names
from murmur.operators.ranking import top_k, top_k_per_group
from murmur.plans.dashboard import DEFAULT_NOW
from murmur.plans.stores import current_sentences_of, current_tags_of
from murmur.operators.search import to_utc
from murmur.session import use_utc
from murmur.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return current_sentences_of(read_table(spark, data_dir, "sentence_store"))


def _g(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return current_tags_of(read_table(spark, data_dir, "tag_store"))


def tag_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag and UTC day: rows, distinct authors, mean polarity, positive and negative rows."""
    g = _g(spark, data_dir)
    return g.groupBy("tag", F.to_date("datetime").alias("day")).agg(
        F.count("*").alias("hits"),
        F.countDistinct("userid").alias("users"),
        F.avg("sentiment").alias("mean"),
        F.count(F.when(F.col("sentiment") > 0, 1)).alias("positive"),
        F.count(F.when(F.col("sentiment") < 0, 1)).alias("negative"),
    )


def location_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored location: posts, sentences, mean polarity and non-neutral sentences."""
    t = _t(spark, data_dir)
    return t.groupBy("location").agg(
        F.countDistinct("tweet_id").alias("tweets"),
        F.count("*").alias("sentences"),
        F.avg("sentiment").alias("mean"),
        F.count(F.when(F.col("sentiment") != 0, 1)).alias("non_neutral"),
    )


def user_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: volume, positive/negative/neutral sentences, mean polarity, first and last seen."""
    t = _t(spark, data_dir)
    return t.groupBy("user_id").agg(
        F.countDistinct("tweet_id").alias("tweets"),
        F.count("*").alias("sentences"),
        F.count(F.when(F.col("sentiment") > 0, 1)).alias("positive"),
        F.count(F.when(F.col("sentiment") < 0, 1)).alias("negative"),
        F.count(F.when(F.col("sentiment") == 0, 1)).alias("neutral"),
        F.avg("sentiment").alias("mean"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str, min_sentences: int = 2) -> DataFrame:
    """Pairs of tags used in the same sentence in at least ``min_sentences`` sentences.

    A sentence's tags are gathered and paired where its post's rows are.  Each tag then
    travels once with all tags after it in the sentence, not once for every pair.
    """
    sent = ["tweetid", "datetime", "sentence_line"]
    # A sentence's userid and polarity are taken once for each tag.
    tags = _g(spark, data_dir).groupBy(*sent, "tag").agg(F.min("userid").alias("userid"), F.min("sentiment").alias("sentiment"))
    found = tags.groupBy(*sent).agg(F.array_sort(F.collect_list(F.struct("tag", "userid", "sentiment"))).alias("tags"))
    after = lambda i: F.transform(F.slice("tags", i + 2, F.size("tags")), lambda b: b["tag"])
    rows = F.transform("tags", lambda a, i: F.struct(a["tag"].alias("tag_a"), a["userid"].alias("userid"), a["sentiment"].alias("sentiment"), after(i).alias("after")))
    firsts = found.select(F.inline(rows)).where(F.size("after") > 0).repartition("tag_a")
    return (
        firsts.select("tag_a", F.explode("after").alias("tag_b"), "userid", "sentiment")
        .groupBy("tag_a", "tag_b")
        .agg(
            F.count("*").alias("sentences"),
            F.countDistinct("userid").alias("users"),
            F.avg("sentiment").alias("mean"),
        )
        .where(F.col("sentences") >= min_sentences)
    )


def reply_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply counts (distinct posts) and mean polarity per (author, reply target)."""
    t = _t(spark, data_dir).where(~F.col("reply_to").isin("", "null"))
    return t.groupBy("user_id", "reply_to").agg(
        F.countDistinct("tweet_id").alias("tweets"), F.avg("sentiment").alias("mean")
    )


def mention_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts in which each author mentions each name."""
    t = _t(spark, data_dir)
    pairs = t.select("user_id", "tweet_id", F.explode(mention_names(F.col("mentions"))).alias("mentioned")).where(
        ~F.col("mentioned").isin("", "null")
    )
    return pairs.groupBy("user_id", "mentioned").agg(F.countDistinct("tweet_id").alias("tweets"))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly series over the whole span of both tables, empty hours included."""
    t = _t(spark, data_dir)
    g = _g(spark, data_dir)
    s = t.groupBy(F.date_trunc("hour", "datetime").alias("hour")).agg(
        F.countDistinct("tweet_id").alias("tweets"), F.count("*").alias("sentences"), F.avg("sentiment").alias("mean")
    )
    k = g.groupBy(F.date_trunc("hour", "datetime").alias("hour")).agg(F.count("*").alias("tag_rows"))
    bounds = s.select("hour").unionByName(k.select("hour")).agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    # One row per hour of the span: bounded by the time span, not the row count.
    hours = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return (
        hours.join(s, "hour", "left")
        .join(k, "hour", "left")
        .select(
            "hour",
            F.coalesce("tweets", F.lit(0)).cast("long").alias("tweets"),
            F.coalesce("sentences", F.lit(0)).cast("long").alias("sentences"),
            F.coalesce("tag_rows", F.lit(0)).cast("long").alias("tag_rows"),
            "mean",
        )
    )


def trending_tags(
    spark: SparkSession,
    data_dir: str,
    now: _dt.datetime = DEFAULT_NOW,
    k: int = 20,
    min_hits: int = 5,
) -> DataFrame:
    """Tags rising fastest: rows in the last 24 hours against the 24 hours before."""
    use_utc(spark)
    h = to_utc(now).replace(minute=0, second=0, microsecond=0)
    lo, mid = h - _dt.timedelta(hours=48), h - _dt.timedelta(hours=24)
    store = read_table(spark, data_dir, "tag_store").where(
        (F.col("datetime") >= F.lit(lo)) & (F.col("datetime") < F.lit(h))
    )
    g = current_tags_of(store)
    counts = g.groupBy("tag").agg(
        F.count(F.when(F.col("datetime") >= F.lit(mid), 1)).alias("cur"),
        F.count(F.when(F.col("datetime") < F.lit(mid), 1)).alias("prev"),
    )
    scored = counts.where(F.col("cur") >= min_hits).withColumn(
        "growth", (F.col("cur") + 1).cast("double") / (F.col("prev") + 1)
    )
    return top_k(scored, [F.col("growth").desc(), F.col("cur").desc(), F.col("tag").asc()], k)


def user_top_tags_all(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Every user's ``k`` main tags: most distinct sentences with the tag.

    Ranking is per (user, tag) count, so a busy user's group is its number
    of distinct tags, not its number of rows.
    """
    g = _g(spark, data_dir)
    counts = g.groupBy("userid", "tag").agg(F.countDistinct("tweetid", "sentence_line").alias("n"))
    ranked = top_k_per_group(counts, ["userid"], [F.col("n").desc(), F.col("tag").asc()], k)
    return ranked.select("userid", "rank", "tag", F.col("n").cast("long"))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags only: rows, posts, authors and mean polarity per '#' tag."""
    g = _g(spark, data_dir).where(F.col("tag").startswith("#"))
    return g.groupBy("tag").agg(
        F.count("*").alias("hits"),
        F.countDistinct("tweetid").alias("tweets"),
        F.countDistinct("userid").alias("users"),
        F.avg("sentiment").alias("mean"),
    )


def polarity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences per tenth of polarity (-10..9), neutral sentences in a null bin."""
    t = _t(spark, data_dir)
    r = F.round(F.col("sentiment"), 9)
    b = F.when(F.col("sentiment") == 0, F.lit(None)).otherwise(F.least(F.floor(r * 10), F.lit(9))).cast("int")
    counts = t.groupBy(b.alias("bin")).agg(F.count("*").alias("sentences"), F.countDistinct("tweet_id").alias("tweets"))
    bins = spark.range(-10, 10).select(F.col("id").cast("int").alias("bin")).unionByName(
        spark.range(1).select(F.lit(None).cast("int").alias("bin"))
    )
    return bins.join(counts, bins["bin"].eqNullSafe(counts["bin"]), "left").select(
        bins["bin"],
        F.coalesce(counts["sentences"], F.lit(0)).cast("long").alias("sentences"),
        F.coalesce(counts["tweets"], F.lit(0)).cast("long").alias("tweets"),
    )


def tag_sentiment_shift(
    spark: SparkSession,
    data_dir: str,
    now: _dt.datetime = _dt.datetime(2026, 3, 29, 12, 30, tzinfo=_dt.timezone.utc),
    span: _dt.timedelta = _dt.timedelta(hours=24),
) -> DataFrame:
    """Per tag, how mean polarity changed from one window to the next, and whether it turned negative."""
    use_utc(spark)
    hour = now.replace(minute=0, second=0, microsecond=0)
    start, middle, end = (F.lit(t) for t in (hour - 2 * span, hour - span, hour))
    at = F.col("datetime")
    rows = current_tags_of(read_table(spark, data_dir, "tag_store").where((at >= start) & (at < end)))
    now_, before = (F.when(side, F.col("sentiment")) for side in (at >= middle, at < middle))
    found = rows.groupBy("tag").agg(
        F.count(before).alias("prev_hits"), F.count(now_).alias("cur_hits"), F.avg(before).alias("prev"), F.avg(now_).alias("cur")
    )
    return found.select(
        "tag",
        "prev_hits",
        "cur_hits",
        F.round("prev", 12).alias("prev_mean"),
        F.round("cur", 12).alias("cur_mean"),
        F.round(F.col("cur") - F.col("prev"), 12).alias("shift"),
        # Rounded, so that noise in a mean of nothing doesn't decide.
        F.coalesce((F.round("prev", 12) >= 0) & (F.round("cur", 12) < 0), F.lit(False)).alias("turned_negative"),
    )
