"""Nightly maintenance of the stored tables and the graph.

The written version is a data folder of its own: every job that reads the stores
can be given its root in place of the folder they landed in, and follows the newest version.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.text import keyword_pieces
from murmur.operators.keys import latest_by_key
from murmur.operators.ranking import top_k
from murmur.operators.search import Window
from murmur.plans.dashboard import DEFAULT_NOW
from murmur.plans.graph import DEFAULT_USER, graph_of, tags_for_user_of, tweet_counts_of, users_for_tag_of
from murmur.plans.stores import busiest_tag, current_sentences_of, current_tags_of
from murmur.schemas import TAG_COLUMNS, TAG_KEY
from murmur.session import scratch_path, stored, use_utc
from murmur.sources.tables import new_version, read_table, switch_to, write_partitioned

TOP = {"active_users": 10, "user_tags": 10, "tag_users": 10, "tag_cloud": 20}


def repaired_tags(sentences: DataFrame, tags: DataFrame) -> DataFrame:
    """All rows of ``tags``, and those that ``sentences`` imply; where both have a key, the sentence decides."""
    columns = [*TAG_COLUMNS, "written_at"]
    # Sentences travel to their posts' tags whole; the tags they imply are cut out there.
    names = {"user_id": "userid", "tweet_id": "tweetid"}
    rows = sentences.where("sentiment != 0").withColumnsRenamed(names).select(*[c for c in columns if c != "tag"], "sentence")
    every = rows.unionByName(tags.select(*columns), allowMissingColumns=True).repartition("tweetid")
    implied = F.col("sentence").isNotNull()
    pieces = F.when(implied, keyword_pieces(F.col("sentence"))).otherwise(F.array("tag"))
    cut = every.select(*[F.explode(pieces).alias("tag") if c == "tag" else c for c in columns], implied.cast("int").alias("implied"))
    key = ["tweetid", *[c for c in TAG_KEY if c != "tweetid"]]
    return latest_by_key(cut, key, ["implied", "written_at"]).select(*columns)


def question_counts(vertices: DataFrame, edges: DataFrame, tags: DataFrame, tag: DataFrame) -> dict[str, DataFrame]:
    """(name, n) of everyone and everything that each ranked question counts; ``tag`` is a one-row frame."""
    recent = tags.where(Window.around(DEFAULT_NOW).contains(F.col("datetime")))
    counts = {
        "active_users": tweet_counts_of(vertices, edges),
        "user_tags": tags_for_user_of(vertices, edges, DEFAULT_USER),
        "tag_users": users_for_tag_of(vertices, edges, tag),
        "tag_cloud": recent.groupBy("tag").agg(F.count("*")),
    }
    return {question: df.toDF("name", "n").withColumn("n", F.col("n").cast("long")) for question, df in counts.items()}


def maintain(spark: SparkSession, data_dir: str, root: str) -> str:
    """Write the current, repaired tables and their graph as one version under ``root``, then switch readers; returns its folder.

    Rows written to ``data_dir`` meanwhile stay there and are taken in by the next run.
    """
    version = new_version(root)
    sentences = current_sentences_of(read_table(spark, data_dir, "sentence_store"))
    write_partitioned(sentences.withColumn("date", F.to_date("datetime")), f"{version}/sentence_store", ["date"])
    sentences = spark.read.parquet(f"{version}/sentence_store").drop("date")
    tags = repaired_tags(sentences, read_table(spark, data_dir, "tag_store"))
    write_partitioned(tags.withColumn("date", F.to_date("datetime")), f"{version}/tag_store", ["date"])
    tags = spark.read.parquet(f"{version}/tag_store").drop("date")
    # Kept (memory, spilling to disk), as vertices and edges both need them by post.
    by_post = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in (sentences.repartition("tweet_id"), tags.repartition("tweetid"))]
    vertices, edges = graph_of(*by_post)
    write_partitioned(vertices, f"{version}/vertices", ["label"], gathered=True)
    write_partitioned(edges, f"{version}/edges", ["label"], gathered=True)
    for df in by_post:
        df.unpersist()
    switch_to(spark, root, version)
    return version


def maintain_stores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain both stores and the graph, and show how the ranked questions' answers change.

    One row per question and rank: the ``name``, its count ``n`` in the new version and
    ``n_before``, its count in the stores as they were.
    """
    use_utc(spark)
    version = maintain(spark, data_dir, out_dir or scratch_path(spark, "maintain_stores"))
    tables = [spark.read.parquet(f"{version}/{name}") for name in ("vertices", "edges", "tag_store")]
    tag = stored(busiest_tag(tables[2]))
    current = current_sentences_of(read_table(spark, data_dir, "sentence_store")), current_tags_of(read_table(spark, data_dir, "tag_store"))
    by_post = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in current]
    old = [stored(df) for df in graph_of(*by_post)]
    before_tags = stored(by_post[1])
    for df in by_post:
        df.unpersist()
    after, before = question_counts(*tables, tag), question_counts(*old, before_tags, tag)
    parts = []
    for question, k in TOP.items():
        top = top_k(after[question], [F.col("n").desc(), F.col("name")], k)
        both = top.join(before[question].withColumnRenamed("n", "n_before"), "name", "left")
        parts.append(both.select(F.lit(question).alias("question"), "rank", "name", "n", F.coalesce("n_before", F.lit(0)).cast("long").alias("n_before")))
    return reduce(DataFrame.unionByName, parts)
