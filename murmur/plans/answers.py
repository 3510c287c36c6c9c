"""From the live feed's records to the ranked questions, in one job.

The feed is loaded into a sentence and a tag table, the graph is loaded from
those tables, and the questions are asked of what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.feed import parse_lines, quarantined
from murmur.operators.search import Window
from murmur.operators.tags import tag_rows
from murmur.plans.dashboard import DEFAULT_NOW, tag_cloud_of
from murmur.plans.feed import sentence_candidates, settle_sentences
from murmur.plans.graph import active_users_of, graph_of, tag_users_of, user_tags_of, write_graph_version
from murmur.plans.stores import busiest_tag
from murmur.schemas import TAG_COLUMNS
from murmur.session import scratch_path, use_utc
from murmur.sources.tables import current_version, read_table, write_versioned


def load_feed(lines: DataFrame, root: str) -> str:
    """Write the tables and the graph that ``lines`` give under ``root``; returns the graph's folder.

    Tables: ``sentence_store``, ``tag_store`` and ``quarantine`` (lines that can't
    be decoded, with the reason).  The graph is built from the written tables.
    """
    spark = lines.sparkSession
    sentences = settle_sentences(sentence_candidates(lines))
    sentences = sentences.persist(StorageLevel.MEMORY_AND_DISK)
    tables = write_versioned(
        {"sentence_store": sentences, "tag_store": tag_rows(sentences).select(*TAG_COLUMNS), "quarantine": quarantined(parse_lines(lines))},
        f"{root}/tables",
    )
    sentences.unpersist()
    vertices, edges = graph_of(*(spark.read.parquet(f"{tables}/{name}").repartition(post) for name, post in (("sentence_store", "tweet_id"), ("tag_store", "tweetid"))))
    return write_graph_version(vertices, edges, f"{root}/graph")


def feed_to_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None, dataset: str = "feed") -> DataFrame:
    """Load the feed into the data set ``dataset`` of ``out_dir`` and rank its users and tags.

    One row per question and rank: ``active_users`` (posts), ``user_tags`` (the
    busiest author's tags), ``tag_users`` (users of the busiest tag) and
    ``tag_cloud`` (tags in the dashboard's default window).  Each data set has its own
    folder, so loading one leaves the others as they are.
    """
    use_utc(spark)
    root = f"{(out_dir or scratch_path(spark, 'feed_to_answers')).rstrip('/')}/{dataset}"
    graph = load_feed(read_table(spark, data_dir, "feed_lines"), root)
    vertices, edges = (spark.read.parquet(f"{graph}/{name}") for name in ("vertices", "edges"))
    tags = spark.read.parquet(f"{current_version(spark, f'{root}/tables')}/tag_store")
    recent = tags.where(Window.around(DEFAULT_NOW).contains(F.col("datetime")))
    ranked = {
        "active_users": active_users_of(vertices, edges),
        "user_tags": user_tags_of(vertices, edges),
        "tag_users": tag_users_of(vertices, edges, busiest_tag(tags)),
        "tag_cloud": tag_cloud_of(recent),
    }
    # Each ranking has the columns rank, name and count, in this order.
    parts = [df.toDF("rank", "name", "n").select(F.lit(q).alias("question"), "rank", "name", F.col("n").cast("long")) for q, df in ranked.items()]
    return reduce(DataFrame.unionByName, parts)
