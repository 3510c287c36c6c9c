"""Stored summaries, clustered and maintained tables, topics and sketches, against exact counts."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from murmur.functions.records import strip_separators
from murmur.operators.linkanalysis import reach, reachable, triangles
from murmur.plans import analytics, dashboard, graph, history, maintenance, network, stores, topics
from murmur.schemas import TAG_STORE
from murmur.session import scratch_path
from murmur.sources.clustered import read_clustered
from murmur.sources.tables import read_table
from tests.conftest import rows_of_spark, same_rows


def test_history_follows_new_writes(spark, small_dir, tmp_path):
    tags = spark.read.parquet(f"{small_dir}/tag_store.parquet")
    middle = tags.agg(F.percentile_approx("written_at", 0.7)).first()[0]
    for part in (tags.where(F.col("written_at") <= middle), tags.where(F.col("written_at") > middle), tags.limit(5)):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "tag_store.parquet"))
        found = history.rollup_tag_history(spark, str(tmp_path), str(tmp_path / "out"))
    assert same_rows(rows_of_spark(found), rows_of_spark(history.rollup_tag_history(spark, small_dir)))
    expected = dashboard.histogram_all_spans(spark, small_dir).where("span = '5y'").drop("span")
    assert rows_of_spark(history.long_histogram(found)) == rows_of_spark(expected)
    hits = dict(found.where("tag is null").groupBy("grain").agg(F.sum("hits")).collect())
    assert len(set(hits.values())) == 1


def test_spans_agree_with_the_panels(spark, mid_dir):
    found = history.panels_all_spans(spark, mid_dir).where("span = '7d'")
    total = found.where("panel = 'hits'").first().hits
    assert total == dashboard.panel_total_hits(spark, mid_dir, span="7d").first().hits
    assert total >= dashboard.panel_total_hits(spark, mid_dir).first().hits
    cloud = dashboard.panel_tag_cloud(spark, mid_dir, span="7d").select("rank", "tag", "hits")
    assert rows_of_spark(found.where("panel = 'tags'").select("rank", "value", "hits")) == rows_of_spark(cloud)
    assert dashboard.panel_time_histogram(spark, mid_dir, span="7d").agg(F.sum("hits")).first()[0] <= total


def test_audiences_are_close_to_exact(spark, mid_dir):
    first, last = dt.date(2026, 3, 5), dt.date(2026, 3, 20)
    tags = stores.current_tags(spark, mid_dir).where(F.to_date("datetime").between(F.lit(first), F.lit(last)))
    authors = {r.tag: set(r.who) for r in tags.groupBy("tag").agg(F.collect_set("userid").alias("who")).collect()}
    listed = [*sorted(authors, key=lambda t: -len(authors[t]))[:8], "no such tag", "no such tag"]
    found = {(r.tag_a, r.tag_b): r for r in history.shared_audiences(spark, mid_dir, first, last, listed).collect()}
    assert found.keys() == set(itertools.combinations(sorted(set(listed)), 2))
    for (a, b), r in found.items():
        one, other = authors.get(a, set()), authors.get(b, set())
        assert r.either == pytest.approx(len(one | other), abs=0.05 * len(one | other))
        assert r.common == pytest.approx(len(one & other), abs=0.05 * len(one | other))


def test_reach_is_close_to_exact(spark, mid_dir):
    users, links = network.users_and_links(spark, mid_dir)
    found = {r.userid: r for r in reach(users, links, 3).collect()}
    assert len(found) == users.count()
    for user in sorted(found)[::40]:
        exact = reachable(users, links, user, 3).count()
        assert found[user].reach == pytest.approx(exact, abs=max(2, 0.05 * exact))
        assert found[user].links == links.where(F.col("src") == user).count()


def test_triangles_of_a_hub(spark):
    """Made-up contacts: a hub with 60 contacts, of whom neighbours know each other."""
    edges = [("hub", f"u{i:02}") for i in range(60)] + [(f"u{i:02}", f"u{i + 1:02}") for i in range(59)]
    users = spark.createDataFrame([(u,) for u in ["hub", "alone", *(f"u{i:02}" for i in range(60))]], "userid string")
    found = {r.userid: r for r in triangles(users, spark.createDataFrame([tuple(sorted(e)) for e in edges], "a string, b string")).collect()}
    assert (found["hub"].contacts, found["hub"].triangles) == (60, 59)
    assert (found["u00"].triangles, found["u05"].triangles, found["u05"].closeness) == (1, 2, pytest.approx(2 / 3))
    assert (found["alone"].contacts, found["alone"].closeness) == (0, None)


def test_planted_topics_are_found(spark):
    """Made-up posts on three subjects, which also share everyday words."""
    subjects = {s: [f"{s}{i}" for i in range(8)] for s in ("sea", "sky", "wood")}
    posts, rnd = [], random.Random(2)
    for n in range(600):
        own = subjects[("sea", "sky", "wood")[n % 3]]
        posts += [(f"p{n}", tag) for tag in [*rnd.sample(own, 3), f"everyday{rnd.randrange(5)}"]]
    found = topics.topics_of(spark.createDataFrame(posts, "tweetid string, tag string").distinct()).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.topic, set()).add(r.tag)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, subjects.values()))


def test_every_post_has_a_row(spark, small_dir):
    found = topics.tag_topics(spark, small_dir)
    assert found.count() == stores.current_tags(spark, small_dir).select("tweetid").distinct().count()
    assert found.where("tags > all_tags or (topic is null) != (tags = 0)").count() == 0


def test_clustered_table_is_whole_and_reads_little(spark, mid_dir):
    root = scratch_path(spark, "clustered")
    for r in stores.cluster_tag_table(spark, mid_dir, out_dir=root).collect():
        assert 0 < 3 * r.blocks_read < r.blocks
    tags = stores.current_tags(spark, mid_dir)
    assert rows_of_spark(read_clustered(spark, root).select(*tags.columns)) == rows_of_spark(tags)
    one = read_clustered(spark, root, "userid", "pulse_wire_daily", "pulse_wire_daily")
    assert one.count() == tags.where("userid = 'pulse_wire_daily'").count()


def test_jobs_follow_the_maintained_version(spark, small_dir):
    root, again = scratch_path(spark, "maintained"), scratch_path(spark, "again")
    answers = maintenance.maintain_stores(spark, small_dir, root)
    assert answers.where("n < n_before").count() == 0
    tags = read_table(spark, root, "tag_store")
    lost = stores.reconcile_tags(spark, root).where("status != 'orphan'")
    assert lost.count() == 0 < stores.reconcile_tags(spark, small_dir).where("status = 'missing'").count()
    # A panel and a graph question on the new version, in place of the landed tables.
    assert dashboard.panel_total_hits(spark, root).first().hits >= dashboard.panel_total_hits(spark, small_dir).first().hits
    top = graph.most_active_users(spark, root).select("rank", F.col("userid").alias("name"), F.col("tweets").alias("n"))
    assert rows_of_spark(top) == rows_of_spark(answers.where("question = 'active_users'").select("rank", "name", "n"))
    unchanged = maintenance.maintain_stores(spark, root, again)
    assert unchanged.where("n != n_before").count() == 0
    assert read_table(spark, again, "tag_store").count() == tags.count()


def test_no_separator_is_left(spark):
    """Made-up fields in which removing a separator joins the parts of another."""
    fields = ["~|~|,~,~", "@@@@^%^%x", "a~|,~b", "~|~|~|,~,~,~", "", "plain", "@@^\n%"]
    rows = spark.createDataFrame([(f,) for f in fields], "f string").select(strip_separators(F.col("f")).alias("f")).collect()
    assert [r.f for r in rows] == ["", "x", "ab", "", "", "plain", ""]


def test_noise_around_zero_is_not_negative(spark, tmp_path):
    """Made-up rows whose first mean is nothing but rounding noise."""
    day = dt.datetime(2026, 3, 27, 13, tzinfo=dt.timezone.utc)
    rows = [("t", day, "u", str(i), 0, "", s, day) for i, s in enumerate((-0.1, -0.2, 0.3))]
    rows.append(("t", day + dt.timedelta(days=1), "u", "9", 0, "", -0.5, day))
    spark.createDataFrame(rows, TAG_STORE).coalesce(1).write.parquet(str(tmp_path / "tag_store.parquet"))
    assert analytics.tag_sentiment_shift(spark, str(tmp_path)).first().turned_negative
