"""Brute-force checks for jobs that have no reference SQL."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from murmur.plans import approx, dashboard, learning, posts, stores
from murmur.plans.learning import boundary_candidates, split_sentences_learned


def test_dedupe_statuses_keeps_latest_delivery(spark, small_dir):
    table = pq.read_table(f"{small_dir}/statuses.parquet").to_pandas()
    latest = table.sort_values("received_at").groupby("id").tail(1)
    expected = {(int(r.id), r.received_at.to_pydatetime().replace(tzinfo=None), r.text) for r in latest.itertuples()}
    got = {(r.id, r.received_at, r.text) for r in posts.dedupe_statuses(spark, small_dir).collect()}
    assert got == expected


def test_dashboard_refresh_counts_every_panel(spark, mid_dir):
    got = {r.panel: r.rows for r in dashboard.dashboard_refresh(spark, mid_dir, out_dir=tempfile.mkdtemp()).collect()}
    expected = {
        "hits": dashboard.panel_total_hits(spark, mid_dir).count(),
        "histogram": dashboard.panel_time_histogram(spark, mid_dir).count(),
        "locations": dashboard.panel_location_facet(spark, mid_dir).count(),
        "points": dashboard.panel_sentiment_points(spark, mid_dir).count(),
        "mean_by_tag": dashboard.panel_tag_mean_sentiment(spark, mid_dir).count(),
        "cloud": dashboard.panel_tag_cloud(spark, mid_dir).count(),
        "table": dashboard.panel_recent_rows(spark, mid_dir).count(),
    }
    assert got == expected


def test_hourly_users_within_five_percent(spark, mid_dir):
    cur = stores.current_sentences(spark, mid_dir)
    exact = defaultdict(set)
    for r in cur.select(F.date_trunc("hour", "datetime").alias("h"), "user_id").collect():
        exact[r.h].add(r.user_id)
    rows = approx.approx_hourly_users(spark, mid_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r.users - len(exact[r.hour])) <= 0.05 * len(exact[r.hour])


def test_learned_abbreviations_keep_sentences_whole(spark):
    # Made-up posts for the test.
    texts = [
        ("1", "We met dr. smith today. It was fine."),
        ("2", "Ask dr. jones about it. Then go home."),
        ("3", "The dr. said no. Fine."),
        ("4", "Nothing here. Really."),
    ]
    posts_df = spark.createDataFrame(texts, "tweet_id string, text string")
    cands = boundary_candidates(posts_df).groupBy("word").agg(F.avg(F.col("next").rlike("^[a-z]").cast("double")).alias("s"))
    shares = {r.word: r.s for r in cands.collect()}
    assert shares["dr."] == 1.0 and shares["today."] == 0.0
    abbreviations = spark.createDataFrame([("dr.", True)], "abbreviation string, abbreviation_like boolean")
    got = {(r.tweet_id, r.sentence_line): r.sentence for r in split_sentences_learned(posts_df, abbreviations).collect()}
    assert got[("1", 0)] == "We met dr. smith today."
    assert got[("1", 1)] == "It was fine."
    assert got[("3", 0)] == "The dr. said no."
    assert len(got) == 8


def test_posts_scored_with_learned_table(spark, mid_dir):
    out = tempfile.mkdtemp(prefix="murmur-learned-")
    scored = learning.score_posts_learned(spark, mid_dir, out_dir=out)
    split = posts.split_sentences(spark, mid_dir)
    assert scored.count() == split.count()
    assert scored.where((F.col("sentiment") < -1) | (F.col("sentiment") > 1)).count() == 0
    assert scored.where(F.col("sentiment") != 0).count() > 0
