"""Property graph of users, posts, sentences and keywords as two DataFrames.

``vertices(id, label, ...)`` and ``edges(src, dst, label, sentiment)``.  A
vertex id is its label and key parts joined by ':' (``user:NAME``,
``tweet:ID``, ``sentence:ID:LINE``, ``tag:WORD``); the numeric parts make
composite ids collision-free.  Traversals are equi-joins on ids; hops keep
duplicates, so every distinct edge path counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.schemas import EDGE_COLUMNS, VERTEX_COLUMNS

NO_NAME = ["", "null"]


def vertex_id(label: str, *keys: Column) -> Column:
    return F.concat_ws(":", F.lit(label), *keys)


def mention_names(mentions: Column) -> Column:
    return F.split(mentions, " ", -1)


def user_names(t: DataFrame) -> DataFrame:
    """Distinct names among authors, mentioned users and reply targets ('' and 'null' excluded)."""
    names = (
        t.select(F.col("user_id").alias("userid"))
        .unionByName(t.select(F.explode(mention_names(F.col("mentions"))).alias("userid")))
        .unionByName(t.select(F.col("reply_to").alias("userid")))
    )
    return names.where(~F.col("userid").isin(NO_NAME)).distinct()


def user_vertices_of(t: DataFrame) -> DataFrame:
    """One row per user with one settled location.

    The location of the user's authored row with the greatest time (ties: the
    greatest location), ignoring '' locations; '' when the user authored none.
    """
    located = (
        t.where(F.col("location") != "")
        .groupBy(F.col("user_id").alias("userid"))
        .agg(F.max(F.struct("datetime", "location"))["location"].alias("location"))
    )
    return user_names(t).join(located, "userid", "left").select(
        "userid", F.coalesce("location", F.lit("")).alias("location")
    )


def build_vertices(t: DataFrame, g: DataFrame) -> DataFrame:
    """All four vertex labels; properties a label lacks are null."""
    users = user_vertices_of(t).select(
        vertex_id("user", F.col("userid")).alias("id"), F.lit("user").alias("label"), "userid", "location"
    )
    tweets = t.groupBy("tweet_id").agg(F.max("datetime").alias("createdtime")).select(
        vertex_id("tweet", F.col("tweet_id")).alias("id"),
        F.lit("tweet").alias("label"),
        F.col("tweet_id").alias("tweetid"),
        "createdtime",
    )
    sentences = (
        t.groupBy("tweet_id", "sentence_line")
        .agg(F.max(F.struct("datetime", "sentence", "sentiment")).alias("_r"))
        .select(
            vertex_id("sentence", F.col("tweet_id"), F.col("sentence_line")).alias("id"),
            F.lit("sentence").alias("label"),
            F.col("tweet_id").alias("tweetid"),
            F.col("sentence_line").alias("sentenceline"),
            F.col("_r.sentence").alias("sentence"),
            F.col("_r.sentiment").cast("double").alias("sentiment"),
        )
    )
    tags = g.select("tag").distinct().select(
        vertex_id("tag", F.col("tag")).alias("id"), F.lit("tag").alias("label"), F.col("tag").alias("tagword")
    )
    out = users.unionByName(tweets, allowMissingColumns=True)
    out = out.unionByName(sentences, allowMissingColumns=True).unionByName(tags, allowMissingColumns=True)
    return out.select(
        "id",
        "label",
        "userid",
        "location",
        "tweetid",
        F.col("createdtime").cast("timestamp"),
        F.col("sentenceline").cast("int"),
        "sentence",
        F.col("sentiment").cast("double"),
        "tagword",
    ).select(*VERTEX_COLUMNS)


def _edges(df: DataFrame, label: str, src: Column, dst: Column, key: list[str], with_sentiment: bool = False) -> DataFrame:
    """One edge for each value of ``key``, whose columns name both ends.

    Ids are formed last: tables partitioned by post are grouped by ``key`` without a shuffle.
    """
    if with_sentiment:
        # Fixed-width buffer (time, polarity): planned as a hash aggregate.
        df = df.groupBy(*key).agg(F.max_by("sentiment", "datetime").alias("sentiment"))
    else:
        df = df.select(*key).distinct().withColumn("sentiment", F.lit(None).cast("double"))
    return df.select(src.alias("src"), dst.alias("dst"), F.lit(label).alias("label"), F.col("sentiment").cast("double"))


def build_edges(t: DataFrame, g: DataFrame) -> DataFrame:
    """The five labelled edge sets; one row per (src, dst, label)."""
    named = lambda name: ~F.col(name).isin(NO_NAME)
    user = lambda name: vertex_id("user", F.col(name))
    tweet = vertex_id("tweet", F.col("tweet_id"))
    mentioned = t.select("tweet_id", F.explode(F.array_distinct(mention_names(F.col("mentions")))).alias("mentioned"))
    sentence = vertex_id("sentence", F.col("tweetid"), F.col("sentence_line"))
    in_tweet = vertex_id("tweet", F.col("tweetid"))
    tag = vertex_id("tag", F.col("tag"))
    out = (
        _edges(t, "tweeted", user("user_id"), tweet, ["tweet_id", "user_id"])
        .unionByName(_edges(t.where(named("reply_to")), "repliedto", tweet, user("reply_to"), ["tweet_id", "reply_to"]))
        .unionByName(_edges(mentioned.where(named("mentioned")), "mentions", tweet, user("mentioned"), ["tweet_id", "mentioned"]))
        .unionByName(_edges(g, "containssentence", in_tweet, sentence, ["tweetid", "sentence_line"], True))
        .unionByName(_edges(g, "containstag", sentence, tag, ["tweetid", "sentence_line", "tag"], True))
    )
    return out.select(*EDGE_COLUMNS)


def edges_between_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose both ends are vertices, with ``near``: the end that is a user or a sentence.

    Every edge has one such end; the other is a post or a tag.  It is looked up
    last, so that the edges stay partitioned by ``near``.
    """
    leaving = F.col("label").isin("tweeted", "containstag")
    others = [c for c in edges.columns if c not in ("src", "dst")]
    ends = edges.select(
        F.when(leaving, F.col("src")).otherwise(F.col("dst")).alias("near"),
        F.when(leaving, F.col("dst")).otherwise(F.col("src")).alias("far"),
        *others,
    )
    # A semi join would be made for each kind of edge, and shuffle the vertices for each.
    ids = vertices.select("id").distinct()
    kept = ends.join(ids.withColumnRenamed("id", "far"), "far").join(ids.withColumnRenamed("id", "near"), "near")
    return kept.select(
        F.when(leaving, F.col("near")).otherwise(F.col("far")).alias("src"),
        F.when(leaving, F.col("far")).otherwise(F.col("near")).alias("dst"),
        *others,
        "near",
    )


def out_degree(vertices: DataFrame, edges: DataFrame, vertex_label: str, edge_label: str) -> DataFrame:
    """Outgoing ``edge_label`` edges per ``vertex_label`` vertex, zero included."""
    counts = edges.where(F.col("label") == edge_label).groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n"))
    return (
        vertices.where(F.col("label") == vertex_label)
        .join(counts, "id", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    )


def hop(frontier: DataFrame, edges: DataFrame, label: str, direction: str = "out") -> DataFrame:
    """Follow ``label`` edges from ``frontier(vertex, n)``; ``n`` counts the paths reaching it.

    Paths are summed per reached vertex after every hop, so a hub with many
    paths stays one row instead of one row per path.
    """
    e = edges.where(F.col("label") == label)
    near, far = ("src", "dst") if direction == "out" else ("dst", "src")
    stepped = frontier.join(e.select(F.col(near).alias("vertex"), F.col(far).alias("_next")), "vertex")
    return stepped.groupBy(F.col("_next").alias("vertex")).agg(F.sum("n").alias("n"))


def hop_both(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Neighbours over any label in either direction, with path counts.

    A union of the outgoing and incoming joins (an OR condition would force
    a nested-loop join).
    """
    out = frontier.join(edges.select(F.col("src").alias("vertex"), F.col("dst").alias("_next")), "vertex")
    inc = frontier.join(edges.select(F.col("dst").alias("vertex"), F.col("src").alias("_next")), "vertex")
    both = out.unionByName(inc)
    return both.groupBy(F.col("_next").alias("vertex")).agg(F.sum("n").alias("n"))


def incident_edges(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges touching each frontier vertex, once per touching end, with path counts."""
    by_src = edges.join(frontier.withColumnRenamed("vertex", "src"), "src")
    by_dst = edges.join(frontier.withColumnRenamed("vertex", "dst"), "dst")
    return by_src.unionByName(by_dst).groupBy("src", "dst", "label").agg(F.sum("n").alias("paths"))


def paths_through_neighbours(edges: DataFrame) -> DataFrame:
    """For every edge e2, the paths (tweet t, edge e1 from t to v, e2 touching v); ``edges`` are those between vertices.

    Only users and sentences are joined to tweets, so v is the end ``near`` of
    both edges.  Counts the tweets at every v, then gives each of its edges that
    count: linear in the edges, however many paths a hub vertex carries.
    """
    to_tweet = F.col("label") != "containstag"
    per_vertex = edges.where(to_tweet).groupBy("near").agg(F.count("*").alias("paths"))
    return edges.join(per_vertex, "near").select("src", "dst", "label", "paths")
