"""Laws the jobs must keep: round trips, stream equals batch, incremental equals full, sketch bounds."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from murmur.functions.records import strip_separators
from murmur.functions.text import ascii_only
from murmur.operators.feed import entries, parse_lines
from murmur.operators.graph import user_vertices_of
from murmur.operators.linkanalysis import components, pagerank, reachable, user_links
from murmur.plans import approx, feed, graph, learning, posts, stores
from murmur.plans.feed import settle_sentences
from murmur.plans.posts import sentence_rows_of
from murmur.schemas import SENTENCE_COLUMNS
from murmur.sources.tables import read_table, read_versioned
from murmur.streaming import ingest, live
from tests.conftest import rows_of_spark, same_rows


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"murmur-{prefix}-")


def test_produced_records_decode_to_split_and_score(spark, small_dir):
    records = posts.produce_feed_lines(spark, small_dir, out_dir=fresh("produce"))
    lines = records.select("value", F.current_timestamp().alias("received_at"))
    decoded = entries(parse_lines(lines)).select(
        "tweet_id", F.col("entry_pos").alias("sentence_line"), "sentence", "sentiment"
    )
    split = posts.split_sentences(spark, small_dir)
    scored = posts.score_sentences(spark, small_dir)
    expected = split.join(scored, ["tweet_id", "sentence_line"]).select(
        "tweet_id",
        "sentence_line",
        ascii_only(F.lower(strip_separators(F.col("sentence")))).alias("sentence"),
        "sentiment",
    )
    assert same_rows(rows_of_spark(decoded), rows_of_spark(expected))


def test_export_decodes_back_to_current_sentences(spark, small_dir):
    exported = feed.export_feed_lines(spark, small_dir, out_dir=fresh("export"))
    lines = exported.select("value", F.current_timestamp().alias("received_at"))
    back = settle_sentences(feed.sentence_candidates(lines))
    cur = stores.current_sentences(spark, small_dir)
    # Gaps in sentence_line close up on the way back: compare the ordered sentences.
    key = ["tweet_id", "datetime"]
    a = back.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("sentence_line", "sentence", "sentiment"))).alias("s"))
    b = cur.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("sentence_line", "sentence", "sentiment"))).alias("s"))

    def texts(df):
        return df.select(*key, F.transform("s", lambda x: F.struct(x["sentence"], x["sentiment"])).alias("s"))

    assert texts(a).exceptAll(texts(b)).count() == 0
    assert texts(b).exceptAll(texts(a)).count() == 0


def test_feed_stream_equals_bulk_load_and_restart_adds_nothing(spark, small_dir):
    root = fresh("feed-stream")
    first = ingest.stream_feed_to_tables(spark, small_dir, out_dir=root)
    bulk = feed.feed_sentences(spark, small_dir)
    assert rows_of_spark(first) == rows_of_spark(bulk)
    again = ingest.stream_feed_to_tables(spark, small_dir, out_dir=root)
    assert rows_of_spark(again) == rows_of_spark(bulk)
    tags = ingest.TableSet(root).current(spark, ingest.FEED_VERSION)[1]
    assert rows_of_spark(tags) == rows_of_spark(feed.feed_tag_rows(spark, small_dir))


def test_status_stream_equals_batch_on_first_delivery(spark, small_dir):
    streamed = ingest.stream_statuses_to_tables(spark, small_dir, out_dir=fresh("status-stream"))
    statuses = read_table(spark, small_dir, "statuses")
    batch = sentence_rows_of(statuses, read_table(spark, small_dir, "lexicon"), read_table(spark, small_dir, "modifiers"), first=True)
    assert same_rows(rows_of_spark(streamed), rows_of_spark(batch.select(*SENTENCE_COLUMNS)))


def test_batch_ingest_is_idempotent(spark, small_dir):
    out = fresh("ingest")
    a = rows_of_spark(posts.statuses_to_tables(spark, small_dir, out_dir=out))
    b = rows_of_spark(posts.statuses_to_tables(spark, small_dir, out_dir=out))
    assert a == b


def test_upsert_equals_full_build(spark, small_dir):
    out = fresh("upsert")
    merged = graph.upsert_graph(spark, small_dir, dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc), out_dir=out)
    vertices, edges = graph.load_graph(spark, small_dir)
    assert rows_of_spark(merged) == rows_of_spark(vertices)
    assert rows_of_spark(read_versioned(spark, out, "edges").select(*edges.columns)) == rows_of_spark(edges)


def test_live_tag_counts_equal_batch(spark, small_dir):
    got = live.live_tag_counts(spark, small_dir, out_dir=fresh("live-tags"))
    cur = stores.current_tags(spark, small_dir)
    expected = cur.groupBy(F.window("datetime", "10 minutes")["start"].alias("window_start"), "tag").agg(
        F.count("*").alias("hits"), F.avg("sentiment").alias("mean")
    )
    assert same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_approximations_stay_in_bounds(spark, mid_dir):
    cur = stores.current_tags(spark, mid_dir)
    exact = {r.tag: r.u for r in cur.groupBy("tag").agg(F.countDistinct("userid").alias("u")).collect()}
    for r in approx.approx_tag_authors(spark, mid_dir).collect():
        assert abs(r.users - exact[r.tag]) <= 0.05 * exact[r.tag]
    counts = Counter({r.tag: r.n for r in cur.groupBy("tag").agg(F.count("*").alias("n")).collect()})
    n = sum(counts.values())
    top = approx.approx_top_tags(spark, mid_dir).collect()
    assert len(top) == 20
    kth = sorted(counts.values(), reverse=True)[19]
    for r in top:
        assert abs(r.hits - counts[r.tag]) <= 0.001 * n
    returned = {r.tag for r in top}
    assert all(t in returned for t, c in counts.items() if c > kth + 2 * 0.001 * n)
    values = defaultdict(list)
    for r in cur.select("tag", "sentiment").collect():
        values[r.tag].append(r.sentiment)
    for r in approx.approx_sentiment_quantiles(spark, mid_dir).collect():
        v = sorted(values[r.tag])
        assert r.n == len(v) and r.p10 <= r.p50 <= r.p90
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            target = math.ceil(q * len(v))
            assert min(abs(p - target) for p in positions) <= 0.01 * len(v) + 1


def _network(spark, data_dir):
    t = stores.current_sentences(spark, data_dir)
    users = user_vertices_of(t).select("userid")
    return users, user_links(t, users)


def test_link_analysis_matches_brute_force(spark, small_dir):
    users, links = _network(spark, small_dir)
    names = sorted(r.userid for r in users.collect())
    pairs = [(r.src, r.dst) for r in links.collect()]
    n = len(names)
    out = Counter(s for s, _ in pairs)
    x = {u: 1.0 / n for u in names}
    for _ in range(500):
        dangling = sum(x[u] for u in names if out[u] == 0)
        nxt = {u: 0.15 / n + 0.85 * dangling / n for u in names}
        for s, d in pairs:
            nxt[d] += 0.85 * x[s] / out[s]
        x = nxt
    got = {r.userid: r.score for r in pagerank(users, links).collect()}
    assert all(abs(got[u] - x[u]) < 1e-9 for u in names)

    parent = {u: u for u in names}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    for s, d in pairs:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for u in names:
        members[find(u)].append(u)
    expected = {u: min(members[find(u)]) for u in names}
    assert {r.userid: r.community for r in components(users, links).collect()} == expected

    start = Counter(s for s, _ in pairs).most_common(1)[0][0]
    adj = defaultdict(list)
    for s, d in pairs:
        adj[s].append(d)
    hops, queue = {start: 0}, deque([start])
    while queue:
        u = queue.popleft()
        if hops[u] == 3:
            continue
        for v in adj[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    hops.pop(start)
    assert {r.userid: r.hops for r in reachable(users, links, start, 3).collect()} == hops


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_learned_polarity_beats_the_mean(spark, size):
    out = fresh("learn")
    learning.learn_word_polarity(spark, os.path.join(os.environ["TEST_DATA_DIR"], size), out_dir=out)
    report = spark.read.json(f"{out}/v=*/report").first()
    assert report.mae <= 0.7 * report.baseline_mae


def test_a_few_neutral_sentences_keep_a_scoring_word(spark):
    # Sentences made up for the test: "good" scores 0.5, and "bad" cancels it in two of them.
    texts = [("good day", 0.5)] * 20 + [("very good", 0.75)] * 5 + [("good bad", 0.0)] * 2 + [("bad day", -0.5)] * 20
    texts += [("a day", 0.0)] * 40
    rows = [(str(i), 0, text, label, False) for i, (text, label) in enumerate(texts)]
    examples = spark.createDataFrame(rows, "tweet_id string, entry_pos int, sentence string, label double, held_out boolean")
    modifiers = spark.createDataFrame([("very", 1.5)], "word string, factor double")
    found = {r.word: r.polarity for r in learning.learn_table(examples, modifiers).collect()}
    assert (found["good"], found["bad"]) == (0.5, -0.5)
    assert not {"a", "day"} & set(found)
    assert learning.learn_table(examples.limit(0), modifiers).count() == 0


def test_data_root_is_set():
    assert os.environ["TEST_DATA_DIR"]
