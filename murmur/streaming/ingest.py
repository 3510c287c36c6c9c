"""Live ingest into the sentence and tag tables.

Feed records (:func:`stream_feed_to_tables`) and landed post objects
(:func:`stream_statuses_to_tables`) are read as streams.  Each micro-batch
writes its sentence rows first, then its tag rows, each into a folder named
by the batch id; invalid records go to a quarantine table.  Reading the
tables settles every key to its latest version, and keeps only the tag
rows written with the winning version of their sentence, so a rewrite of a
sentence never leaves stale tags behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.feed import parse_lines, quarantined
from murmur.operators.keys import latest_in_posts
from murmur.operators.posts import first_delivery
from murmur.operators.tags import tag_rows
from murmur.plans.feed import sentence_candidates
from murmur.plans.posts import sentence_rows_of
from murmur.schemas import FEED_LINE, SENTENCE_COLUMNS, SENTENCE_KEY, SENTENCE_STORE, STATUS, TAG_COLUMNS
from murmur.session import REUSE_POST_PARTITIONING, scratch_path, session_conf, use_utc
from murmur.sources.tables import read_lines_stream, read_table
from murmur.streaming.runner import exists, read_batches, run, write_batch

SENTENCE_TAG_LINK = {"user_id": "userid", "tweet_id": "tweetid", "datetime": "datetime", "sentence_line": "sentence_line"}


class TableSet:
    """The sentence, tag and quarantine tables a live job writes under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.sentences = f"{self.root}/sentences"
        self.tags = f"{self.root}/tags"
        self.quarantine = f"{self.root}/quarantine"

    def write(self, sentences: DataFrame, batch_id: int, version: list[str]) -> None:
        """Sentence rows (with their version columns) first, then their tags."""
        dated = sentences.withColumn("date", F.to_date("datetime"))
        path = write_batch(dated, self.sentences, batch_id, ["date"])
        written = sentences.sparkSession.read.schema(dated.schema).parquet(path)
        tags = tag_rows(written)
        if not tags.isEmpty():
            # Sentences are read by date, so their tags need no gathering.
            write_batch(tags.withColumn("date", F.to_date("datetime")), self.tags, batch_id, ["date"], gathered=True)

    def current_sentences(self, spark: SparkSession, version: list[str]) -> DataFrame:
        rows = read_batches(spark, self.sentences)
        return latest_in_posts(rows, "tweet_id", SENTENCE_KEY, [*version, "batch"])

    def current(self, spark: SparkSession, version: list[str]) -> tuple[DataFrame, DataFrame]:
        tags = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in _TAG_TYPES))
        if not exists(spark, self.sentences):
            return spark.createDataFrame([], SENTENCE_STORE).select(*SENTENCE_COLUMNS), tags
        sentences = self.current_sentences(spark, version)
        if not exists(spark, self.tags):
            return sentences.select(*SENTENCE_COLUMNS), tags
        winners = sentences.select(*[F.col(s).alias(t) for s, t in SENTENCE_TAG_LINK.items()], "batch")
        tags = read_batches(spark, self.tags).join(winners, [*SENTENCE_TAG_LINK.values(), "batch"], "left_semi")
        return sentences.select(*SENTENCE_COLUMNS), tags.select(*TAG_COLUMNS)


_TAG_TYPES = [
    ("tag", "string"),
    ("datetime", "timestamp"),
    ("userid", "string"),
    ("tweetid", "string"),
    ("sentence_line", "int"),
    ("location", "string"),
    ("sentiment", "double"),
]

FEED_VERSION = ["received_at", "entry_pos"]


def store_feed_batch(tables: TableSet, batch: DataFrame, batch_id: int) -> None:
    """Write one micro-batch of feed lines: lines that can't be decoded, sentence rows, then their tags."""
    batch = batch.persist()
    write_batch(quarantined(parse_lines(batch)), tables.quarantine, batch_id)
    tables.write(latest_in_posts(sentence_candidates(batch), "tweet_id", SENTENCE_KEY, FEED_VERSION), batch_id, FEED_VERSION)
    batch.unpersist()


def start_feed_ingest(spark: SparkSession, data_dir: str, root: str, trigger: dict | None = None):
    """Start the live feed job writing under ``root``; returns the streaming query."""
    use_utc(spark)
    tables = TableSet(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            store_feed_batch(tables, batch, batch_id)

    stream = read_lines_stream(spark, data_dir, "feed_lines", FEED_LINE)
    return run(stream, handle, f"{tables.root}/checkpoint", trigger)


def stream_feed_to_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """The live job over feed records; returns the sentence table after all landed lines."""
    root = out_dir or scratch_path(spark, "stream_feed_to_tables")
    start_feed_ingest(spark, data_dir, root, trigger)
    return TableSet(root).current(spark, FEED_VERSION)[0]


STATUS_VERSION: list[str] = []


def start_status_ingest(spark: SparkSession, data_dir: str, root: str, trigger: dict | None = None):
    """Start the live post-object job writing under ``root``; returns the streaming query.

    A post is processed once, at its first delivery: a batch drops posts an
    earlier batch already stored (recorded per batch in ``seen``).
    """
    use_utc(spark)
    tables = TableSet(root)
    seen_root = f"{tables.root}/seen"
    lexicon = read_table(spark, data_dir, "lexicon").cache()
    modifiers = read_table(spark, data_dir, "modifiers").cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        s = batch.sparkSession
        first = first_delivery(batch)
        if exists(s, seen_root):
            earlier = read_batches(s, seen_root).where(F.col("batch") != batch_id).select("id")
            first = first.join(earlier, "id", "left_anti")
        first = first.persist()
        write_batch(first.select("id"), seen_root, batch_id)
        with session_conf(s, REUSE_POST_PARTITIONING):
            tables.write(sentence_rows_of(first, lexicon, modifiers), batch_id, STATUS_VERSION)
        first.unpersist()

    stream = read_lines_stream(spark, data_dir, "statuses", STATUS)
    return run(stream, handle, f"{tables.root}/checkpoint", trigger)


def stream_statuses_to_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """The batch ingest run as a stream; returns the sentence table after all landed posts."""
    root = out_dir or scratch_path(spark, "stream_statuses_to_tables")
    start_status_ingest(spark, data_dir, root, trigger)
    return TableSet(root).current(spark, STATUS_VERSION)[0]
