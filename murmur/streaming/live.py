"""Live panels and monitors over landed streams.

Each job takes ``trigger`` (default: catch up on everything landed, then
stop; pass :data:`murmur.streaming.runner.LIVE_TRIGGER` to keep running
every 10 seconds) and ``out_dir`` (results and checkpoint).  Called as a
query they catch up and return the current result.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.feed import parse_lines
from murmur.operators.keys import first_by_key, latest_by_key
from murmur.operators.posts import match_terms, normalise_terms
from murmur.schemas import FEED_LINE, SENTENCE_KEY, SENTENCE_STORE, STATUS, TAG_KEY, TAG_STORE
from murmur.session import scratch_path, use_utc
from murmur.sources.tables import read_lines_stream, read_table
from murmur.streaming.runner import exists, read_batches, run, write_batch
from murmur.streaming.windows import GROUP, LiveWindows

TEN_MINUTES = _dt.timedelta(minutes=10)
ONE_HOUR = _dt.timedelta(hours=1)


def _window_start(c: str, width: _dt.timedelta) -> Column:
    return F.window(F.col(c), f"{int(width.total_seconds())} seconds")["start"].alias("window_start")


def _live(spark: SparkSession, data_dir: str, table: str, schema, width, prepare, measure, out_dir, trigger) -> DataFrame:
    use_utc(spark)
    live = LiveWindows(out_dir or scratch_path(spark, "live"), width, prepare, measure)
    live.start(read_lines_stream(spark, data_dir, table, schema), lambda s: read_table(s, data_dir, table), trigger)
    return live.current(spark)


def live_tag_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Distinct tag rows and their mean polarity per (10-minute window, tag), kept current."""

    def prepare(rows: DataFrame) -> DataFrame:
        at = _window_start("datetime", TEN_MINUTES)
        return rows.select(*TAG_KEY, "sentiment", "written_at", at, F.col("written_at").alias("arrived"), F.col("tweetid").alias("slot_by"))

    def measure(rows: DataFrame) -> DataFrame:
        keys = latest_by_key(rows, TAG_KEY, ["written_at"])
        return keys.groupBy(*GROUP, "tag").agg(F.count("*").alias("hits"), F.sum("sentiment").alias("total"))

    found = _live(spark, data_dir, "tag_store", TAG_STORE, TEN_MINUTES, prepare, measure, out_dir, trigger)
    sums = found.groupBy("window_start", "tag").agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))
    return sums.select("window_start", "tag", "hits", (F.col("total") / F.col("hits")).alias("mean"))


def live_hits_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Distinct tag rows and distinct posts per 10-minute window, kept current."""

    def prepare(rows: DataFrame) -> DataFrame:
        return rows.select(*TAG_KEY, _window_start("datetime", TEN_MINUTES), F.col("written_at").alias("arrived"), F.col("tweetid").alias("slot_by"))

    def measure(rows: DataFrame) -> DataFrame:
        keys = rows.dropDuplicates(TAG_KEY)
        return keys.groupBy(*GROUP).agg(F.count("*").alias("hits"), F.countDistinct("tweetid").alias("tweets"))

    found = _live(spark, data_dir, "tag_store", TAG_STORE, TEN_MINUTES, prepare, measure, out_dir, trigger)
    return found.groupBy("window_start").agg(F.sum("hits").alias("hits"), F.sum("tweets").alias("tweets"))


def live_location_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Sentences and posts per (hour, author location); a key counts under its first written location."""

    def prepare(rows: DataFrame) -> DataFrame:
        at = _window_start("datetime", ONE_HOUR)
        return rows.select(*SENTENCE_KEY, "location", "written_at", at, F.col("written_at").alias("arrived"), F.col("tweet_id").alias("slot_by"))

    def measure(rows: DataFrame) -> DataFrame:
        keys = first_by_key(rows, SENTENCE_KEY, ["written_at", "location"])
        return keys.groupBy(*GROUP, "location").agg(
            F.count("*").alias("sentences"), F.countDistinct("tweet_id").alias("tweets")
        )

    found = _live(spark, data_dir, "sentence_store", SENTENCE_STORE, ONE_HOUR, prepare, measure, out_dir, trigger)
    return found.groupBy("window_start", "location").agg(F.sum("sentences").alias("sentences"), F.sum("tweets").alias("tweets"))


def live_user_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Distinct posts per (hour of writing, author handle) from the landed post stream."""

    def prepare(rows: DataFrame) -> DataFrame:
        author = F.col("user.screen_name").alias("screen_name")
        return rows.select("id", author, _window_start("created_at", ONE_HOUR), F.col("received_at").alias("arrived"), F.col("id").alias("slot_by"))

    def measure(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*GROUP, "screen_name").agg(F.countDistinct("id").alias("posts"))

    found = _live(spark, data_dir, "statuses", STATUS, ONE_HOUR, prepare, measure, out_dir, trigger)
    return found.groupBy("window_start", "screen_name").agg(F.sum("posts").alias("posts"))


def feed_arrival_lag(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Per arrival hour: valid lines, lines more than 60 s late, and the largest lag (seconds)."""

    def prepare(rows: DataFrame) -> DataFrame:
        parsed = parse_lines(rows).where(F.col("reason").isNull())
        lag = F.unix_timestamp("received_at") - F.unix_timestamp("_time")
        return parsed.select(lag.alias("lag"), _window_start("received_at", ONE_HOUR), F.col("received_at").alias("arrived"), F.col("value").alias("slot_by"))

    def measure(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*GROUP).agg(
            F.count("*").alias("lines"), F.count(F.when(F.col("lag") > 60, 1)).alias("late"), F.max("lag").cast("long").alias("max_lag")
        )

    found = _live(spark, data_dir, "feed_lines", FEED_LINE, ONE_HOUR, prepare, measure, out_dir, trigger)
    return found.groupBy(F.col("window_start").alias("hour")).agg(
        F.sum("lines").alias("lines"), F.sum("late").alias("late"), F.max("max_lag").alias("max_lag")
    )


def start_first_deliveries(
    stream: DataFrame, root: str, handle: Callable[[DataFrame, int], None], horizon: str = "7 days", trigger: dict | None = None
):
    """Call ``handle`` with the posts that each micro-batch delivers for the first time.

    Of a post's deliveries within a batch the earliest counts.  Posts of earlier
    batches are looked up among those received within ``horizon``, in folders by day, so a
    batch reads the ids of that time and no older ones.
    """
    emitted = f"{root}/emitted"

    def settle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        s = batch.sparkSession
        first = first_by_key(batch, ["id"], ["received_at"])
        if exists(s, emitted):
            low = batch.agg(F.min("received_at")).first()[0]
            since = F.lit(low) - F.expr(f"INTERVAL {horizon}")
            earlier = read_batches(s, emitted).where((F.col("batch") != batch_id) & (F.col("date") >= F.to_date(since)) & (F.col("received_at") >= since))
            first = first.join(earlier.select("id"), "id", "left_anti")
        first = first.persist()
        handle(first, batch_id)
        write_batch(first.select("id", "received_at", F.to_date("received_at").alias("date")), emitted, batch_id, ["date"])
        first.unpersist()

    return run(stream, settle, f"{root}/checkpoint", trigger)


def stream_track_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Matching posts per (hour of writing, tracked term); a post counts once, as it was first delivered."""
    use_utc(spark)
    root = (out_dir or scratch_path(spark, "stream_track_terms")).rstrip("/")
    terms = normalise_terms(read_table(spark, data_dir, "tracked_terms")).cache()

    def count(first: DataFrame, batch_id: int) -> None:
        posts = first.select("id", "text", _window_start("created_at", ONE_HOUR))
        matches = match_terms(posts, terms, keys=["id", "window_start"])
        write_batch(matches.groupBy("window_start", "term").agg(F.countDistinct("id").alias("posts")), f"{root}/counts", batch_id)

    start_first_deliveries(read_lines_stream(spark, data_dir, "statuses", STATUS), root, count, trigger=trigger)
    # Each post is in one batch only, so the batches' counts add up.
    return read_batches(spark, f"{root}/counts").groupBy("window_start", "term").agg(F.sum("posts").alias("posts"))


def stream_dedupe_statuses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: dict | None = None,
    horizon: str = "7 days",
) -> DataFrame:
    """Pass each post on once, at its first delivery, and count its deliveries.

    Deliveries are counted when the result is read, from the table itself.
    """
    use_utc(spark)
    root = (out_dir or scratch_path(spark, "stream_dedupe_statuses")).rstrip("/")
    columns = ["id", F.col("user.screen_name").alias("screen_name"), "created_at", "received_at"]

    def pass_on(first: DataFrame, batch_id: int) -> None:
        write_batch(first, f"{root}/posts", batch_id)

    stream = read_lines_stream(spark, data_dir, "statuses", STATUS).select(*columns)
    start_first_deliveries(stream, root, pass_on, horizon, trigger)
    posts = first_by_key(read_batches(spark, f"{root}/posts").drop("batch"), ["id"], ["received_at"])
    deliveries = read_table(spark, data_dir, "statuses").groupBy("id").agg(F.count("*").alias("deliveries"))
    return posts.join(deliveries, "id").select("id", "screen_name", "created_at", "received_at", "deliveries")
