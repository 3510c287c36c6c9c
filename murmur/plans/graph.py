"""Graph load and traversals over the two stored tables.

T is the current sentence table and G the current tag table.  The load
builds four vertex labels and five edge labels
(:mod:`murmur.operators.graph`); traversals are join-and-aggregate plans
over them, summing path counts per reached vertex after every hop.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.graph import (
    build_edges,
    build_vertices,
    edges_between_vertices,
    hop,
    out_degree,
    paths_through_neighbours,
    user_names,
    user_vertices_of,
    vertex_id,
)
from murmur.operators.ranking import top_k
from murmur.plans.stores import busiest_tag, current_sentences_of, current_tags_of
from murmur.schemas import EDGE_COLUMNS, VERTEX_COLUMNS
from murmur.session import scratch_path, use_utc
from murmur.sources.tables import read_table, read_versioned, write_versioned

DEFAULT_USER = "pulse_wire_daily"


def _stores(spark: SparkSession, data_dir: str):
    use_utc(spark)
    t = current_sentences_of(read_table(spark, data_dir, "sentence_store"))
    g = current_tags_of(read_table(spark, data_dir, "tag_store"))
    return t, g


def graph_of(t: DataFrame, g: DataFrame) -> tuple[DataFrame, DataFrame]:
    return build_vertices(t, g), build_edges(t, g)


def load_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges) of the current stores, which are kept (memory, spilling to disk).

    Vertices and edges are built from them where they are used, with only the
    properties that are asked for.
    """
    t, g = _stores(spark, data_dir)
    return graph_of(t.persist(StorageLevel.MEMORY_AND_DISK), g.persist(StorageLevel.MEMORY_AND_DISK))


def build_graph_vertices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Graph load: user, tweet, sentence and tag vertices, written partitioned by label.

    Vertices and edges are written to one new graph version (vertices first)
    and readers switch to it only when both succeed; re-running writes an
    identical version.
    """
    root = write_graph(spark, data_dir, out_dir)
    return read_versioned(spark, root, "vertices").select(*VERTEX_COLUMNS)


def build_graph_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Graph load: the five labelled edge sets, written partitioned by label."""
    root = write_graph(spark, data_dir, out_dir)
    return read_versioned(spark, root, "edges").select(*EDGE_COLUMNS)


def write_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    root = out_dir or scratch_path(spark, "graph")
    t, g = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in _stores(spark, data_dir))
    write_graph_version(*graph_of(t, g), root)
    t.unpersist()
    g.unpersist()
    return root


def write_graph_version(vertices: DataFrame, edges: DataFrame, root: str) -> str:
    """Write vertices, then edges, by label as a new version under ``root``; returns its folder."""
    # Each label is built by tasks of its own.
    return write_versioned({"vertices": vertices, "edges": edges}, root, {"vertices": ["label"], "edges": ["label"]}, gathered=True)


def user_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user per author, mentioned user or reply target, with one settled location."""
    t, _ = _stores(spark, data_dir)
    return user_vertices_of(t)


def tweet_counts_of(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    return out_degree(vertices, edges, "user", "tweeted").select("userid", F.col("n").alias("tweets"))


def user_tweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets of every user vertex, zero included."""
    return tweet_counts_of(*graph_of(*_stores(spark, data_dir)))


def most_active_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` users by tweets, counting users with none; ties by userid."""
    return active_users_of(*graph_of(*_stores(spark, data_dir)), k)


def active_users_of(vertices: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    return top_k(tweet_counts_of(vertices, edges), [F.col("tweets").desc(), F.col("userid").asc()], k)


def _graph_around(spark: SparkSession, data_dir: str, tweets: DataFrame, tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The part of the graph that hangs on the posts `tweets` (tweet_id) and their rows in `tags`."""
    sentences = read_table(spark, data_dir, "sentence_store").join(tweets, "tweet_id", "left_semi")
    return graph_of(current_sentences_of(sentences), current_tags_of(tags))


def tags_for_user_of(vertices: DataFrame, edges: DataFrame, user: str) -> DataFrame:
    """Paths user -> tweet -> sentence -> tag, counted per tag."""
    e = edges_between_vertices(edges, vertices)
    start = vertices.where((F.col("label") == "user") & (F.col("userid") == user)).select(
        F.col("id").alias("vertex"), F.lit(1).cast("long").alias("n")
    )
    reached = hop(hop(hop(start, e, "tweeted"), e, "containssentence"), e, "containstag")
    tags = vertices.where(F.col("label") == "tag").select(F.col("id").alias("vertex"), "tagword")
    return reached.join(tags, "vertex").select("tagword", F.col("n").cast("long").alias("n"))


def top_tags_for_user(spark: SparkSession, data_dir: str, user: str = DEFAULT_USER, k: int = 10) -> DataFrame:
    """The ``k`` tags a user uses most along user-tweet-sentence-tag paths.

    Only the user's own posts are read into a graph: the user filter reaches the scan.
    """
    use_utc(spark)
    own = read_table(spark, data_dir, "sentence_store").where(F.col("user_id") == user).select("tweet_id").distinct()
    tags = read_table(spark, data_dir, "tag_store").join(own.withColumnRenamed("tweet_id", "tweetid"), "tweetid", "left_semi")
    return user_tags_of(*_graph_around(spark, data_dir, own, tags), user, k)


def user_tags_of(vertices: DataFrame, edges: DataFrame, user: str = DEFAULT_USER, k: int = 10) -> DataFrame:
    return top_k(tags_for_user_of(vertices, edges, user), [F.col("n").desc(), F.col("tagword").asc()], k)


def users_for_tag_of(vertices: DataFrame, edges: DataFrame, tag: DataFrame) -> DataFrame:
    """Paths tag <- sentence <- tweet <- user, counted per user; ``tag`` is a one-row frame."""
    e = edges_between_vertices(edges, vertices)
    start = (
        vertices.where(F.col("label") == "tag")
        .join(F.broadcast(tag.select(vertex_id("tag", F.col("tag")).alias("id"))), "id", "left_semi")
        .select(F.col("id").alias("vertex"), F.lit(1).cast("long").alias("n"))
    )
    reached = hop(hop(hop(start, e, "containstag", "in"), e, "containssentence", "in"), e, "tweeted", "in")
    users = vertices.where(F.col("label") == "user").select(F.col("id").alias("vertex"), "userid")
    return reached.join(users, "vertex").select("userid", F.col("n").cast("long").alias("n"))


def top_users_for_tag(spark: SparkSession, data_dir: str, tag: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` users whose sentences use a tag most (default: the busiest tag).

    Only posts with that tag are read into a graph.
    """
    use_utc(spark)
    store = read_table(spark, data_dir, "tag_store")
    if tag is None:
        busiest = busiest_tag(current_tags_of(store)).first()
        tag = busiest and busiest["tag"]
    rows = store.where(F.col("tag") == F.lit(tag))
    tweets = rows.select(F.col("tweetid").alias("tweet_id")).distinct()
    return tag_users_of(*_graph_around(spark, data_dir, tweets, rows), spark.createDataFrame([(tag,)], "tag string"), k)


def tag_users_of(vertices: DataFrame, edges: DataFrame, tag: DataFrame, k: int = 10) -> DataFrame:
    """``tag`` is a one-row frame."""
    return top_k(users_for_tag_of(vertices, edges, tag), [F.col("n").desc(), F.col("userid").asc()], k)


def tweet_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge touching a neighbour of a tweet, with the number of paths reaching it."""
    vertices, edges = load_graph(spark, data_dir)
    kept = edges_between_vertices(edges.drop("sentiment"), vertices).persist(StorageLevel.MEMORY_AND_DISK)
    return paths_through_neighbours(kept)


def key_of_label(label: str):
    """The key column of a vertex label (sentences: post id and line)."""
    if label == "sentence":
        return F.concat_ws(":", F.col("tweetid"), F.col("sentenceline").cast("string"))
    return F.col({"user": "userid", "tweet": "tweetid", "tag": "tagword"}[label])


def find_vertices_of(vertices: DataFrame, label: str = "tag", value: str | None = None) -> DataFrame:
    out = vertices.where(F.col("label") == label)
    if value is not None:
        out = out.where(key_of_label(label) == F.lit(value))
    return out


def find_vertices(spark: SparkSession, data_dir: str, label: str = "tag", value: str | None = None) -> DataFrame:
    """Vertices of a label, optionally the one whose key equals ``value``."""
    vertices, _ = graph_of(*_stores(spark, data_dir))
    return find_vertices_of(vertices, label, value)


DEFAULT_CUTOFF = _dt.datetime(2026, 3, 16, tzinfo=_dt.timezone.utc)


def _drop_ids(df: DataFrame, col: str, ids: DataFrame) -> DataFrame:
    return df.join(ids.select(F.col("id").alias(col)), col, "left_anti")


def merge_graph(
    old_vertices: DataFrame,
    old_edges: DataFrame,
    t_all: DataFrame,
    g_all: DataFrame,
    t_touched: DataFrame,
    g_touched: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Merge a new load into an existing graph, rebuilding only what it touches.

    ``t_touched``/``g_touched`` hold the old and new versions of every store
    key the load rewrote or added.  Posts, sentences, users and tags they
    mention are rebuilt from the current tables (``t_all``, ``g_all``) and
    replace their old vertices and edges; everything else is kept as is.
    A vertex whose last supporting row changed away disappears.
    """
    tweets = t_touched.select("tweet_id").distinct()
    t_rows = t_all.join(tweets, "tweet_id", "left_semi")
    sentences = g_touched.select("tweetid", "sentence_line").distinct()
    g_rows = g_all.join(sentences, ["tweetid", "sentence_line"], "left_semi")
    tags = g_touched.select("tag").distinct()
    users = user_names(t_touched)

    new_users = build_vertices(t_all, g_all.limit(0)).where(F.col("label") == "user").join(
        users.select(vertex_id("user", F.col("userid")).alias("id")), "id", "left_semi"
    )
    new_t_vertices = build_vertices(t_rows, g_all.limit(0)).where(F.col("label").isin("tweet", "sentence"))
    new_tags = build_vertices(t_all.limit(0), g_all.join(tags, "tag", "left_semi")).where(F.col("label") == "tag")

    tweet_ids = tweets.select(vertex_id("tweet", F.col("tweet_id")).alias("id"))
    user_ids = users.select(vertex_id("user", F.col("userid")).alias("id"))
    tag_ids = tags.select(vertex_id("tag", F.col("tag")).alias("id"))
    # Sentence vertices of touched posts are rebuilt with their post.
    of_posts = F.col("label").isin("tweet", "sentence")
    kept_posts = _drop_ids(old_vertices.where(of_posts), "tweetid", tweets.withColumnRenamed("tweet_id", "id"))
    kept_v = _drop_ids(old_vertices.where(~of_posts), "id", user_ids.unionByName(tag_ids)).unionByName(kept_posts.select(*old_vertices.columns))
    vertices = (
        kept_v.select(*VERTEX_COLUMNS)
        .unionByName(new_users.select(*VERTEX_COLUMNS))
        .unionByName(new_t_vertices.select(*VERTEX_COLUMNS))
        .unionByName(new_tags.select(*VERTEX_COLUMNS))
    )

    t_labels = ["tweeted", "repliedto", "mentions"]
    g_labels = ["containssentence", "containstag"]
    sentence_ids_g = sentences.select(vertex_id("sentence", F.col("tweetid"), F.col("sentence_line")).alias("id"))
    old_t_edges = old_edges.where(F.col("label").isin(t_labels))
    kept_t = _drop_ids(old_t_edges.where(F.col("label") == "tweeted"), "dst", tweet_ids).unionByName(
        _drop_ids(old_t_edges.where(F.col("label") != "tweeted"), "src", tweet_ids)
    )
    old_g_edges = old_edges.where(F.col("label").isin(g_labels))
    kept_g = _drop_ids(old_g_edges.where(F.col("label") == "containssentence"), "dst", sentence_ids_g).unionByName(
        _drop_ids(old_g_edges.where(F.col("label") == "containstag"), "src", sentence_ids_g)
    )
    new_t_edges = build_edges(t_rows, g_all.limit(0))
    new_g_edges = build_edges(t_all.limit(0), g_rows)
    edges = kept_t.unionByName(kept_g).unionByName(new_t_edges).unionByName(new_g_edges)
    return vertices, edges.select(*EDGE_COLUMNS)


def upsert_graph(
    spark: SparkSession,
    data_dir: str,
    cutoff: _dt.datetime = DEFAULT_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the load written at or after ``cutoff`` into the graph of everything before it.

    The existing graph is built from store rows written before ``cutoff`` and
    stored as a version; the merged graph is written as a new version
    (vertices first, then edges) and readers switch to it only when both
    writes succeed.  Merging the same load again changes nothing.
    """
    use_utc(spark)
    root = out_dir or scratch_path(spark, "upsert_graph")
    s_raw = read_table(spark, data_dir, "sentence_store")
    t_raw = read_table(spark, data_dir, "tag_store")
    before, after = F.col("written_at") < F.lit(cutoff), F.col("written_at") >= F.lit(cutoff)
    t_old = current_sentences_of(s_raw.where(before))
    g_old = current_tags_of(t_raw.where(before))
    old_v, old_e = graph_of(t_old, g_old)
    write_graph_version(old_v, old_e, root)
    old_v, old_e = read_versioned(spark, root, "vertices"), read_versioned(spark, root, "edges")

    t_all = current_sentences_of(s_raw).persist(StorageLevel.MEMORY_AND_DISK)
    g_all = current_tags_of(t_raw).persist(StorageLevel.MEMORY_AND_DISK)
    t_new = current_sentences_of(s_raw.where(after))
    g_new = current_tags_of(t_raw.where(after))
    s_key = ["user_id", "tweet_id", "datetime", "sentence_line"]
    g_key = ["tag", "datetime", "userid", "tweetid", "sentence_line"]
    t_touched = t_new.unionByName(t_old.join(t_new.select(*s_key), s_key, "left_semi"))
    g_touched = g_new.unionByName(g_old.join(g_new.select(*g_key), g_key, "left_semi"))
    vertices, edges = merge_graph(old_v.select(*VERTEX_COLUMNS), old_e.select(*EDGE_COLUMNS), t_all, g_all, t_touched, g_touched)
    write_graph_version(vertices, edges, root)
    return read_versioned(spark, root, "vertices").select(*VERTEX_COLUMNS)
