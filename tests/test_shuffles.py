"""How often rows are shuffled: what belongs to one post is brought together once."""

import pytest

from murmur.operators.graph import build_edges, edges_between_vertices, paths_through_neighbours
from murmur.plans import analytics
from murmur.plans.maintenance import repaired_tags
from murmur.plans.stores import current_sentences_of, current_tags_of
from murmur.schemas import SENTENCE_STORE, TAG_STORE


@pytest.fixture(autouse=True)
def nothing_kept(spark):
    """Plans also print how tables that other jobs keep in memory were made."""
    spark.catalog.clearCache()


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def stores(spark):
    return spark.createDataFrame([], SENTENCE_STORE).repartition(2), spark.createDataFrame([], TAG_STORE).repartition(2)


def test_tag_pairs_take_two_shuffles(spark, small_dir):
    assert shuffles(analytics.tag_cooccurrence(spark, small_dir)) == 2


def test_each_kind_of_edge_takes_one_shuffle(spark):
    sentences, tags = stores(spark)
    assert shuffles(build_edges(current_sentences_of(sentences), current_tags_of(tags))) == 5


def test_tags_are_repaired_in_one_shuffle(spark):
    assert shuffles(repaired_tags(*stores(spark))) == 1


def test_posts_are_counted_without_a_shuffle(spark):
    sentences, _ = stores(spark)
    assert shuffles(current_sentences_of(sentences).groupBy("tweet_id", "sentence_line").count()) == 1


def test_edges_are_shuffled_once_for_each_end(spark):
    edges = spark.createDataFrame([], "src string, dst string, label string").repartition(2)
    kept = edges_between_vertices(edges, spark.createDataFrame([], "id string").repartition(2))
    # Each end meets the vertices; neighbours are then counted where their edges are.
    assert shuffles(kept) == shuffles(kept.groupBy("near").count()) == 4


def test_paths_equal_those_followed_one_by_one(spark):
    ids = ["user:a", "user:b", "tweet:1", "tweet:2", "sentence:1:1", "sentence:2:1", "tag:x"]
    rows = [
        ("user:a", "tweet:1", "tweeted"),
        ("user:a", "tweet:2", "tweeted"),
        ("tweet:1", "user:a", "repliedto"),
        ("tweet:1", "user:b", "mentions"),
        ("tweet:1", "sentence:1:1", "containssentence"),
        ("sentence:1:1", "tag:x", "containstag"),
        # Not reached from a post, and not between vertices.
        ("sentence:2:1", "tag:x", "containstag"),
        ("user:", "tweet:1", "tweeted"),
        ("tweet:3", "user:a", "mentions"),
        ("tweet:2", "sentence:2:2", "containssentence"),
    ]
    kept = [r for r in rows if r[0] in ids and r[1] in ids]
    first = [v for a, b, _ in kept for t, v in ((a, b), (b, a)) if t.startswith("tweet:")]
    paths = {e: sum((v == e[0]) + (v == e[1]) for v in first) for e in kept}
    vertices = spark.createDataFrame([(i,) for i in ids], "id string")
    found = paths_through_neighbours(edges_between_vertices(spark.createDataFrame(rows, "src string, dst string, label string"), vertices))
    assert sorted(map(tuple, found.collect())) == sorted((*e, n) for e, n in paths.items() if n)
