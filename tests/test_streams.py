"""Streams over a table that is a folder: several batches, files that arrive later, and batches that yield no rows."""

import shutil

from pyspark.sql import functions as F

from murmur.operators.components import connected_components
from murmur.plans import dashboard, feed
from murmur.streaming import ingest


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_feed_arrives_in_files(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    folder, out = str(tmp_path / "feed_lines.parquet"), str(tmp_path / "out")
    # The first file holds only lines that can't be decoded; made up for the test.
    spark.createDataFrame([("no record", None)], lines.schema).coalesce(1).write.parquet(folder)
    assert ingest.stream_feed_to_tables(spark, str(tmp_path), out).count() == 0
    middle = lines.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    for part in (lines.where(F.col("received_at") <= middle), lines.where(F.col("received_at") > middle)):
        part.coalesce(1).write.mode("append").parquet(folder)
        found = ingest.stream_feed_to_tables(spark, str(tmp_path), out)
    key = ["user_id", "tweet_id", "datetime", "sentence_line", "sentence", "sentiment"]
    assert rows(found, *key) == rows(feed.feed_sentences(spark, small_dir), *key)


def test_posts_delivered_again_yield_no_rows(spark, small_dir, tmp_path):
    for name in ("lexicon", "modifiers"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    posts = spark.read.parquet(f"{small_dir}/statuses.parquet").limit(50).coalesce(1)
    folder, out = str(tmp_path / "statuses.parquet"), str(tmp_path / "out")
    counts = []
    for _ in range(2):
        posts.write.mode("append").parquet(folder)
        counts.append(ingest.stream_statuses_to_tables(spark, str(tmp_path), out).count())
    assert counts[0] == counts[1] > 0


def test_long_chain_is_one_component(spark):
    n = 4000
    chain = spark.range(n).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain)
    assert found.where("component = 0").count() == found.count() == n


def test_location_export_is_complete(spark, mid_dir):
    found = dashboard.export_locations(spark, mid_dir)
    assert found.agg(F.sum("hits")).first()[0] == dashboard.panel_total_hits(spark, mid_dir).first()[0]
    left_out = dashboard.export_locations(spark, mid_dir, exclude=[found.where("location != ''").first()["location"]])
    assert left_out.count() == found.count() - 1


def test_day_of_all_spans_is_the_panel(spark, mid_dir):
    found = dashboard.histogram_all_spans(spark, mid_dir).where("span = '24h'")
    assert rows(found, "bucket_start", "hits") == rows(dashboard.panel_time_histogram(spark, mid_dir), "bucket_start", "hits")
