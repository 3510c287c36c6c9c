"""The two stored tables: current state, audits, timelines and repairs.

``sentence_store`` and ``tag_store`` are append-only: every write batch adds
rows stamped with ``written_at`` and a later write of the same primary key
supersedes the earlier one.  Reading them as their current state is one
hash aggregation on the key (:func:`current_sentences_of`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.keys import latest_in_posts
from murmur.operators.ranking import number_rows
from murmur.operators.tags import tag_rows
from murmur.schemas import SENTENCE_COLUMNS, SENTENCE_KEY, TAG_COLUMNS, TAG_KEY
from murmur.session import scratch_path, use_utc
from murmur.sources.clustered import blocks_between, blocks_of, read_clustered, write_clustered
from murmur.sources.tables import read_table, read_versioned, write_versioned

SENTENCE_VIEW = "tweets_by_sentence"
TAG_VIEW = "tag_sentiment"


def _time_filter(df: DataFrame, start, end) -> DataFrame:
    # datetime is part of both keys, so this filter runs before the
    # deduplication and reaches the Parquet scan (row-group skipping).
    # Tables partitioned by date are read only for the days in question.
    dated = "date" in df.columns
    if start is not None:
        df = df.where(F.col("datetime") >= F.lit(start))
        df = df.where(F.col("date") >= F.to_date(F.lit(start))) if dated else df
    if end is not None:
        df = df.where(F.col("datetime") <= F.lit(end))
        df = df.where(F.col("date") <= F.to_date(F.lit(end))) if dated else df
    return df


def current_sentences_of(store: DataFrame, start=None, end=None) -> DataFrame:
    """Current state of a sentence store: latest ``written_at`` per key; partitioned by post."""
    return latest_in_posts(_time_filter(store, start, end), "tweet_id", SENTENCE_KEY, ["written_at"])


def current_tags_of(store: DataFrame, start=None, end=None) -> DataFrame:
    """Current state of a tag store: latest ``written_at`` per key; partitioned by post."""
    return latest_in_posts(_time_filter(store, start, end), "tweetid", TAG_KEY, ["written_at"])


def current_sentences(
    spark: SparkSession,
    data_dir: str,
    start: _dt.datetime | None = None,
    end: _dt.datetime | None = None,
    view: str = SENTENCE_VIEW,
) -> DataFrame:
    """The sentence table as its current state, registered as SQL views
    ``tweets_by_sentence`` (or ``view``) and ``current_sentences``.

    ``start``/``end`` bound ``datetime`` (inclusive) and prune the scan.
    """
    use_utc(spark)
    df = current_sentences_of(read_table(spark, data_dir, "sentence_store"), start, end)
    df.createOrReplaceTempView(view)
    df.createOrReplaceTempView("current_sentences")
    df.createOrReplaceTempView("sentence_store")
    return df


def current_tags(
    spark: SparkSession,
    data_dir: str,
    start: _dt.datetime | None = None,
    end: _dt.datetime | None = None,
    view: str = TAG_VIEW,
) -> DataFrame:
    """The tag table as its current state, registered as SQL views
    ``tag_sentiment`` (or ``view``) and ``current_tags``."""
    use_utc(spark)
    df = current_tags_of(read_table(spark, data_dir, "tag_store"), start, end)
    df.createOrReplaceTempView(view)
    df.createOrReplaceTempView("current_tags")
    df.createOrReplaceTempView("tag_store")
    return df


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct posts landed per write batch of each store."""
    use_utc(spark)
    s = read_table(spark, data_dir, "sentence_store").groupBy("written_at").agg(
        F.count("*").alias("rows"), F.countDistinct("tweet_id").alias("tweets")
    )
    t = read_table(spark, data_dir, "tag_store").groupBy("written_at").agg(
        F.count("*").alias("rows"), F.countDistinct("tweetid").alias("tweets")
    )
    return s.select(F.lit("sentence_store").alias("table"), "*").unionByName(
        t.select(F.lit("tag_store").alias("table"), "*")
    )


def redelivered_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts stored under more than one arrival time (a second key per post)."""
    cur = current_sentences(spark, data_dir)
    return (
        cur.groupBy("tweet_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.countDistinct("datetime").alias("copies"),
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
        )
        .where(F.col("copies") > 1)
    )


def first_arrival_only(cur: DataFrame) -> DataFrame:
    """Rows whose ``datetime`` is the first arrival of their post."""
    first = cur.groupBy("tweet_id").agg(F.min("datetime").alias("datetime"))
    return cur.join(first, ["tweet_id", "datetime"], "left_semi")


def dedupe_redelivered_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence table with every post kept once, under its first arrival time."""
    cur = current_sentences(spark, data_dir)
    return first_arrival_only(cur).select(*SENTENCE_COLUMNS)


def user_timeline(spark: SparkSession, data_dir: str, user: str = "pulse_wire_daily") -> DataFrame:
    """One author's current sentences in the stored clustering order.

    Order: post id descending as text, time descending, line ascending.
    The author filter is on a key column, so it is applied before the
    deduplication and pushed into the scan.
    """
    use_utc(spark)
    store = read_table(spark, data_dir, "sentence_store").where(F.col("user_id") == user)
    cur = current_sentences_of(store)
    order = [F.col("tweet_id").desc(), F.col("datetime").desc(), F.col("sentence_line").asc()]
    cols = ["tweet_id", "datetime", "sentence_line", "sentence", "sentiment", "location", "reply_to", "mentions"]
    return number_rows(cur.select(*cols), order)


def busiest_tag(tags: DataFrame) -> DataFrame:
    """One-row frame: the tag with the most rows (ties: smallest tag)."""
    return (
        tags.groupBy("tag")
        .count()
        .orderBy(F.col("count").desc(), F.col("tag").asc())
        .limit(1)
        .select("tag")
    )


def tag_timeline(spark: SparkSession, data_dir: str, tag: str | None = None) -> DataFrame:
    """One keyword's current rows, newest first, numbered from 1."""
    use_utc(spark)
    store = read_table(spark, data_dir, "tag_store")
    if tag is None:
        cur = current_tags_of(store)
        chosen = cur.join(F.broadcast(busiest_tag(cur)), "tag", "left_semi")
    else:
        chosen = current_tags_of(store.where(F.col("tag") == tag))
    order = [
        F.col("datetime").desc(),
        F.col("userid").asc(),
        F.col("tweetid").asc(),
        F.col("sentence_line").asc(),
    ]
    cols = ["datetime", "userid", "tweetid", "sentence_line", "location", "sentiment"]
    return number_rows(chosen.select(*cols), order)


def backfill_tags_of(cur_sentences: DataFrame) -> DataFrame:
    return tag_rows(cur_sentences)


def backfill_tags_from_sentences(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the tag table from the current sentence table.

    Repairs tag rows lost to non-atomic writes.  The rebuilt table is written
    to a new version, partitioned by date, and readers switch to it only
    after the write succeeds.
    """
    spark_out = out_dir or scratch_path(spark, "backfill_tags")
    cur = current_sentences(spark, data_dir)
    tags = backfill_tags_of(cur).withColumn("date", F.to_date("datetime"))
    write_versioned({"tag_table": tags}, spark_out, {"tag_table": ["date"]})
    return read_versioned(spark, spark_out, "tag_table").select(*TAG_COLUMNS)


def reconcile_tags_of(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Keys where stored tag rows and the tags implied by sentences disagree."""
    e = expected.select(*TAG_KEY, F.col("location").alias("_el"), F.col("sentiment").alias("_es"), F.lit(True).alias("_e"))
    a = actual.select(*TAG_KEY, F.col("location").alias("_al"), F.col("sentiment").alias("_as"), F.lit(True).alias("_a"))
    both = e.join(a, TAG_KEY, "full_outer")
    status = (
        F.when(F.col("_a").isNull(), F.lit("missing"))
        .when(F.col("_e").isNull(), F.lit("orphan"))
        .when(~F.col("_el").eqNullSafe(F.col("_al")) | ~F.col("_es").eqNullSafe(F.col("_as")), F.lit("differs"))
    )
    return both.select(*TAG_KEY, status.alias("status")).where(F.col("status").isNotNull())


def reconcile_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tag rows versus the tags the current sentence table implies."""
    expected = backfill_tags_of(current_sentences(spark, data_dir))
    actual = current_tags(spark, data_dir).drop("written_at")
    return reconcile_tags_of(expected, actual)


def compact_stores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite both stores as their current state, partitioned by date.

    Both compacted tables are written to one new version; readers switch to
    it only after both writes succeed, so re-running is harmless.  Returns
    rows before and after per store.
    """
    use_utc(spark)
    root = out_dir or scratch_path(spark, "compact_stores")
    s_raw = read_table(spark, data_dir, "sentence_store")
    t_raw = read_table(spark, data_dir, "tag_store")
    s_cur = current_sentences_of(s_raw).withColumn("date", F.to_date("datetime"))
    t_cur = current_tags_of(t_raw).withColumn("date", F.to_date("datetime"))
    write_versioned(
        {"sentence_store": s_cur, "tag_store": t_cur},
        root,
        {"sentence_store": ["date"], "tag_store": ["date"]},
    )

    def report(name: str, raw: DataFrame) -> DataFrame:
        after = read_versioned(spark, root, name).select(F.count("*")).scalar()
        return raw.agg(F.count("*").alias("rows_before")).select(
            F.lit(name).alias("table"),
            "rows_before",
            after.alias("rows_after"),
            (F.col("rows_before") - after).alias("keys_dropped"),
        )

    return report("sentence_store", s_raw).unionByName(report("tag_store", t_raw))


def cluster_tag_table(
    spark: SparkSession,
    data_dir: str,
    user: str = "pulse_wire_daily",
    tag: str | None = None,
    day: _dt.date = _dt.date(2026, 3, 15),
    out_dir: str | None = None,
) -> DataFrame:
    """Store the current keyword table so that filters on author, keyword or time read few blocks, and tell how few.

    One row for each filter: an author, a keyword (default: the most used) and a day.
    """
    use_utc(spark)
    root = out_dir or scratch_path(spark, "cluster_tag_table")
    write_clustered(current_tags_of(read_table(spark, data_dir, "tag_store")), root, ["userid", "tag", "datetime"])
    if tag is None:
        busiest = busiest_tag(read_clustered(spark, root)).first()
        tag = busiest["tag"] if busiest else ""
    start = _dt.datetime.combine(day, _dt.time(), _dt.timezone.utc)
    filters = {"userid": (user, user), "tag": (tag, tag), "datetime": (start, start + _dt.timedelta(days=1, microseconds=-1))}
    blocks = blocks_of(spark, root)
    every = blocks.count()
    found = [
        (column, read_clustered(spark, root, column, *ends).count(), every, blocks_between(blocks, column, *ends).count())
        for column, ends in filters.items()
    ]
    return spark.createDataFrame(found, "filter string, rows long, blocks long, blocks_read long")


__all__ = [
    "SENTENCE_COLUMNS",
    "TAG_COLUMNS",
    "batch_counts",
    "backfill_tags_from_sentences",
    "cluster_tag_table",
    "compact_stores",
    "current_sentences",
    "current_tags",
    "dedupe_redelivered_sentences",
    "reconcile_tags",
    "redelivered_posts",
    "tag_timeline",
    "user_timeline",
]
