"""Live results over many batches: late rows count, and a batch reads no earlier one."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from murmur.streaming import live, windows
from tests.conftest import rows_of_spark, same_rows


@pytest.fixture(scope="module")
def in_parts(spark, mid_dir, tmp_path_factory):
    """The tag table as it lands, in files by time of writing."""
    folder = tmp_path_factory.mktemp("parts")
    tags = spark.read.parquet(f"{mid_dir}/tag_store.parquet").where("written_at < '2026-03-08'")
    cuts = tags.agg(F.percentile_approx("written_at", [k / 6 for k in range(1, 6)])).first()[0]
    # Made up for the test: posts of the first hours that are written only now.
    late = tags.orderBy("datetime").limit(30).withColumns({"tweetid": F.concat("tweetid", F.lit("9")), "written_at": F.lit(cuts[-1]) + F.expr("interval 1 hour")})
    tags = tags.unionByName(late)
    edges = [dt.datetime(2000, 1, 1), *cuts, dt.datetime(2100, 1, 1)]
    return folder, [tags.where((F.col("written_at") > lo) & (F.col("written_at") <= hi)).coalesce(1) for lo, hi in zip(edges, edges[1:])]


def test_result_is_the_same_however_rows_arrive(spark, in_parts, monkeypatch):
    folder, parts = in_parts
    listed = []
    read = windows.read_batches
    monkeypatch.setattr(windows, "read_batches", lambda s, root: listed.append(root) or read(s, root))
    for part in parts:
        part.write.mode("append").parquet(str(folder / "tag_store.parquet"))
        step = live.live_tag_counts(spark, str(folder), str(folder / "live"))
    # Results are read to answer, twice a call at most; batches themselves read none.
    assert len(listed) <= 2 * len(parts)
    at_once = live.live_tag_counts(spark, str(folder), str(folder / "whole"))
    assert same_rows(rows_of_spark(step), rows_of_spark(at_once))
    kept = spark.read.parquet(str(folder / "live" / "recounts")).count()
    assert kept > 0, "the table has late rows"


def test_posts_count_as_first_delivered(spark, small_dir, tmp_path):
    """Made-up posts: the second delivery has another text and time."""
    posts = spark.read.parquet(f"{small_dir}/statuses.parquet")
    term = "rain"
    spark.createDataFrame([(term, None)], "term string, added_at timestamp").write.parquet(str(tmp_path / "tracked_terms.parquet"))
    one = posts.limit(1).withColumn("text", F.lit("Rain today."))
    later = one.select(*[F.col(c) + F.expr("interval 3 hours") if c in ("created_at", "received_at") else F.col(c) for c in one.columns]).toDF(*one.columns)
    for part in (one, later.withColumn("text", F.lit("Rain again."))):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "statuses.parquet"))
        found = live.stream_track_terms(spark, str(tmp_path), str(tmp_path / "out")).collect()
        assert [(r.term, r.posts) for r in found] == [(term, 1)]
    both = live.stream_track_terms(spark, str(tmp_path), str(tmp_path / "again")).collect()
    assert both == found
