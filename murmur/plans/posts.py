"""Jobs over landed post objects (``statuses``).

The batch ingest (:func:`statuses_to_tables`) keeps one delivery per post,
flattens it, cuts the cleaned text into sentences, scores each sentence
from the word lexicon, stores the sentences (lower-case ASCII, repeats
collapsed) and derives the keyword rows.  It shuffles once, on the post id;
every later step reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.text import word_tokens
from murmur.operators.feed import encode_record
from murmur.operators.posts import (
    first_delivery,
    flatten,
    in_languages,
    latest_delivery,
    match_terms,
    normalise_terms,
    stable_sample,
)
from murmur.operators.sentences import collapse_repeats, score, split_into_sentences
from murmur.operators.tags import tag_rows
from murmur.schemas import SENTENCE_COLUMNS, TAG_COLUMNS
from murmur.session import REUSE_POST_PARTITIONING, scratch_path, session_conf, use_utc
from murmur.sources.tables import fresh_name, new_version, read_table, sized_broadcast, write_partitioned

POST_FIELDS = ["tweet_id", "user_id", "datetime", "location", "reply_to", "mentions"]

# Storage order inside the written files: by author, then post; by keyword, then time.
SENTENCE_ORDER = ["user_id", "tweet_id", "datetime", "sentence_line"]
TAG_ORDER = ["tag", "datetime", "userid", "tweetid", "sentence_line"]


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "statuses")


def dedupe_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id: its latest landed delivery, all fields unchanged."""
    return latest_delivery(_statuses(spark, data_dir))


def flatten_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post fields the tables store, one row per post."""
    return flatten(dedupe_statuses(spark, data_dir)).drop("id")


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's cleaned text cut into numbered sentences (case and accents kept)."""
    posts = flatten(dedupe_statuses(spark, data_dir))
    return split_into_sentences(posts, ["tweet_id"]).select("tweet_id", F.col("sentence_line").cast("int"), "sentence")


def _lexicon(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "modifiers")


def scored_sentences(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Sentences of flattened posts with their polarity, keyed by numeric ``id``."""
    sentences = split_into_sentences(posts, ["id", *carry]).withColumn(
        "sentence_line", F.col("sentence_line").cast("int")
    )
    return score(sentences, lexicon, modifiers, ["id", "sentence_line"])


def score_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity in [-1, 1] of every sentence of every post."""
    lexicon, modifiers = _lexicon(spark, data_dir)
    posts = flatten(dedupe_statuses(spark, data_dir))
    return scored_sentences(posts, lexicon, modifiers, ["tweet_id"]).select("tweet_id", "sentence_line", "sentiment")


def filter_languages(spark: SparkSession, data_dir: str, langs: Sequence[str] = ("en",)) -> DataFrame:
    """Posts whose language code is in the allow-list (exact, case-sensitive)."""
    posts = dedupe_statuses(spark, data_dir)
    return posts.where(in_languages(F.col("lang"), langs)).select("id", "lang")


def sample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """A stable sample of posts by an md5 bucket of the id."""
    posts = _statuses(spark, data_dir).where(stable_sample(F.col("id"), fraction))
    # The sample predicate depends on the id only, so it runs before deduplication.
    return latest_delivery(posts).select("id", F.col("user.screen_name").alias("screen_name"), "created_at")


def track_terms_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post id, normalised term) for every post matching a tracked term."""
    terms = normalise_terms(read_table(spark, data_dir, "tracked_terms"))
    posts = dedupe_statuses(spark, data_dir).select("id", "text")
    return match_terms(posts, terms).select(F.col("id").alias("tweet_id"), "term")


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: posts, word tokens, tokens the lexicon scores, their share."""
    lexicon = read_table(spark, data_dir, "lexicon").select("word", F.lit(True).alias("_hit"))
    posts = dedupe_statuses(spark, data_dir).select("id", "lang", word_tokens(F.col("text")).alias("toks"))
    hits = (
        posts.select("id", F.explode("toks").alias("word"))
        .join(sized_broadcast(lexicon), "word")
        .groupBy("id")
        .agg(F.count("*").alias("matched"))
    )
    per_post = posts.join(hits, "id", "left").select(
        "lang", F.size("toks").alias("tokens"), F.coalesce("matched", F.lit(0)).alias("matched")
    )
    return per_post.groupBy("lang").agg(
        F.count("*").alias("posts"),
        F.sum("tokens").cast("long").alias("tokens"),
        F.sum("matched").cast("long").alias("matched"),
        F.when(F.sum("tokens") > 0, F.sum("matched") / F.sum("tokens")).alias("share"),
        F.count(F.when(F.col("matched") > 0, 1)).alias("scored_posts"),
    )


def sentence_rows_of(
    statuses: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
    langs: Sequence[str] | None = None,
    first: bool = False,
) -> DataFrame:
    """Sentence-table rows of landed post objects (one delivery per post).

    ``first`` keeps each post's first delivery instead of its latest.
    """
    posts = first_delivery(statuses) if first else latest_delivery(statuses)
    flat = flatten(posts).where(in_languages(F.col("lang"), langs))
    scored = scored_sentences(flat, lexicon, modifiers, POST_FIELDS)
    stored = collapse_repeats(scored, ["id"], POST_FIELDS)
    return stored.select(*[c for c in SENTENCE_COLUMNS if c != "retweet"], F.lit("").alias("retweet")).select(
        *SENTENCE_COLUMNS
    )


def quarantined_posts(statuses: DataFrame, sentences: DataFrame, langs: Sequence[str] | None = None) -> DataFrame:
    """Posts (in the allow-list) that yield no sentence, with a reason."""
    flat = flatten(latest_delivery(statuses)).where(in_languages(F.col("lang"), langs))
    return flat.join(sentences.select("tweet_id").distinct(), "tweet_id", "left_anti").select(
        "tweet_id", "user_id", "datetime", F.lit("no_sentences").alias("reason")
    )


def statuses_to_tables(
    spark: SparkSession,
    data_dir: str,
    langs: Sequence[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Batch ingest of landed post objects into the sentence and tag tables.

    Writes ``sentences`` and ``tags`` partitioned by date and ``quarantine``
    (posts without any sentence) as a new version under ``out_dir``; readers
    switch to it when all three are written, and a re-run on the same input
    yields an identical version.  Returns the sentence table as written.
    """
    use_utc(spark)
    root = out_dir or scratch_path(spark, "statuses_to_tables")
    out = new_version(root)
    # One delivery per post, kept (memory, spilling to disk) for the sentences, their scores and the quarantine.
    statuses = latest_delivery(read_table(spark, data_dir, "statuses")).persist(StorageLevel.MEMORY_AND_DISK)
    lexicon, modifiers = _lexicon(spark, data_dir)
    with session_conf(spark, REUSE_POST_PARTITIONING):
        rows = sentence_rows_of(statuses, lexicon, modifiers, langs)
        write_partitioned(
            rows.withColumn("date", F.to_date("datetime")), f"{out}/sentences", ["date"], sort_by=SENTENCE_ORDER
        )
    written = spark.read.parquet(f"{out}/sentences")
    # Sentences are read by date, so their tags need no gathering.
    tags = tag_rows(written).withColumn("date", F.to_date("datetime"))
    write_partitioned(tags, f"{out}/tags", ["date"], sort_by=TAG_ORDER, gathered=True)
    write_partitioned(quarantined_posts(statuses, written, langs), f"{out}/quarantine", None)
    statuses.unpersist()
    spark.createDataFrame([(out,)], "version string").coalesce(1).write.text(f"{root}/_versions/{fresh_name()}")
    return written.select(*SENTENCE_COLUMNS)


def status_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword rows the batch ingest derives from landed post objects."""
    use_utc(spark)
    statuses = read_table(spark, data_dir, "statuses")
    lexicon, modifiers = _lexicon(spark, data_dir)
    return tag_rows(sentence_rows_of(statuses, lexicon, modifiers)).select(*TAG_COLUMNS)


def feed_records_of(statuses: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One scored feed record per post (latest delivery), as the live feed carries it."""
    posts = latest_delivery(statuses)
    raw = posts.select(
        "id",
        "text",
        F.col("user.screen_name").alias("screen_name"),
        F.when(F.col("entities").isNull(), F.lit("")).otherwise(F.coalesce(F.col("user.location"), F.lit("none"))).alias(
            "loc"
        ),
        "created_at",
        F.when(F.col("entities").isNull(), F.lit("")).otherwise(F.coalesce("in_reply_to_screen_name", F.lit(""))).alias(
            "reply"
        ),
        F.when(F.col("entities").isNull(), F.lit(""))
        .otherwise(F.coalesce(F.array_join(F.col("entities.user_mentions.screen_name"), " "), F.lit("")))
        .alias("ment"),
    )
    scored = scored_sentences(raw, lexicon, modifiers, ["screen_name", "loc", "created_at", "reply", "ment"])
    grouped = scored.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("sentence_line", "sentence", "sentiment"))).alias("s"),
        F.first("screen_name").alias("screen_name"),
        F.first("loc").alias("loc"),
        F.first("created_at").alias("created_at"),
        F.first("reply").alias("reply"),
        F.first("ment").alias("ment"),
    )
    value = encode_record(
        F.col("id").cast("string"),
        F.col("screen_name"),
        F.col("s"),
        F.col("loc"),
        F.col("created_at"),
        F.col("reply"),
        F.col("ment"),
    )
    return grouped.select(F.col("id").alias("tweet_id"), F.lower(value).alias("value"))


def produce_feed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Producer: one delimited, scored record per post, also written as text lines."""
    use_utc(spark)
    out = new_version(out_dir or scratch_path(spark, "produce_feed_lines"))
    # One delivery per post, kept (memory, spilling to disk) for the sentences and their scores.
    statuses = latest_delivery(read_table(spark, data_dir, "statuses")).persist(StorageLevel.MEMORY_AND_DISK)
    lexicon, modifiers = _lexicon(spark, data_dir)
    with session_conf(spark, REUSE_POST_PARTITIONING):
        feed_records_of(statuses, lexicon, modifiers).write.parquet(f"{out}/records")
    statuses.unpersist()
    written = spark.read.parquet(f"{out}/records")
    written.select("value").write.text(f"{out}/lines")
    return written
