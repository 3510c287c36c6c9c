"""Jobs over scored feed records (``feed_lines``) and back.

The live job (:mod:`murmur.streaming.feed`) and the bulk load here share
one decoding: valid lines become one row per sentence entry, invalid ones
are set aside with a reason, and the sentence table keeps one row per key
(latest ``received_at``, then the later entry).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.feed import encode_record, entries, parse_lines, quarantined
from murmur.operators.keys import latest_in_posts
from murmur.operators.sentences import score
from murmur.operators.tags import tag_rows
from murmur.plans.stores import current_sentences
from murmur.schemas import SENTENCE_COLUMNS, SENTENCE_KEY, TAG_COLUMNS
from murmur.session import scratch_path, use_utc
from murmur.sources.tables import new_version, read_table

DECODED_COLUMNS = [
    "received_at",
    "tweet_id",
    "user_id",
    "entry_pos",
    "sentence",
    "sentiment",
    "location",
    "datetime",
    "reply_to",
    "mentions",
]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "feed_lines")


def decode_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per sentence entry of every valid line, repeats included."""
    return entries(parse_lines(_lines(spark, data_dir))).select(*DECODED_COLUMNS)


def quarantine_feed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that cannot be decoded, with the first failing check; written to their own table."""
    out = new_version(out_dir or scratch_path(spark, "quarantine_feed_lines"))
    bad = quarantined(parse_lines(_lines(spark, data_dir)))
    bad.write.parquet(out)
    return spark.read.parquet(out)


def sentence_candidates(lines: DataFrame) -> DataFrame:
    """Decoded entries as sentence-table rows plus their version (received_at, entry_pos)."""
    return entries(parse_lines(lines)).select(*SENTENCE_COLUMNS, "received_at", "entry_pos")


def settle_sentences(candidates: DataFrame) -> DataFrame:
    """One row per sentence key: latest ``received_at``, then the later entry."""
    return latest_in_posts(candidates, "tweet_id", SENTENCE_KEY, ["received_at", "entry_pos"]).select(*SENTENCE_COLUMNS)


def feed_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentence table that loading every feed line produces (bulk form of the live job)."""
    return settle_sentences(sentence_candidates(_lines(spark, data_dir)))


def feed_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword rows the live job writes beside its sentence rows."""
    return tag_rows(feed_sentences(spark, data_dir)).select(*TAG_COLUMNS)


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the local word lexicon agrees with the scores that come with the feed.

    Sentences are counted by the sign of both scores, with the mean absolute
    difference, to judge whether both kinds of score may share one table.
    """
    sentences = feed_sentences(spark, data_dir).select(*SENTENCE_KEY, "sentence", F.col("sentiment").alias("feed"))
    scored = score(sentences, read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "modifiers"), SENTENCE_KEY)
    sign = lambda column: F.signum(column).cast("int")
    return scored.groupBy(sign("feed").alias("feed_sign"), sign("sentiment").alias("local_sign")).agg(
        F.count("*").alias("sentences"), F.avg(F.abs(F.col("feed") - F.col("sentiment"))).alias("mean_abs_diff")
    )


def export_records_of(cur: DataFrame) -> DataFrame:
    """One feed record per (post, arrival time) of a current sentence table."""
    grouped = cur.groupBy("tweet_id", "datetime").agg(
        F.sort_array(F.collect_list(F.struct("sentence_line", "sentence", "sentiment"))).alias("s"),
        F.min_by(
            F.struct("user_id", "location", "reply_to", "mentions"),
            F.struct("sentence_line", "user_id", "location", "reply_to", "mentions"),
        ).alias("p"),
    )
    value = encode_record(
        F.col("tweet_id"),
        F.col("p.user_id"),
        F.col("s"),
        F.col("p.location"),
        F.col("datetime"),
        F.col("p.reply_to"),
        F.col("p.mentions"),
    )
    return grouped.select("tweet_id", "datetime", value.alias("value"))


def export_feed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the current sentence table as feed records, also written as text lines."""
    out = new_version(out_dir or scratch_path(spark, "export_feed_lines"))
    records = export_records_of(current_sentences(spark, data_dir))
    records.write.parquet(f"{out}/records")
    written = spark.read.parquet(f"{out}/records")
    written.select("value").write.text(f"{out}/lines")
    return written
