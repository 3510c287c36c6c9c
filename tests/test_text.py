"""Golden cases for the column expressions, on small rows built here (odd ones included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from murmur.functions.numbers import shortest_decimal
from murmur.functions.text import ascii_only, clean_text, keyword_pieces, sentence_pieces, word_tokens
from murmur.operators.feed import entries, parse_lines
from murmur.operators.posts import stable_sample, wildcard_to_like


def one(spark, col, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first()["out"]


def test_clean_and_split(spark):
    text = 'Hello there!  How are you?\nFine.|Really "fine"...   ok. . !'
    got = one(spark, sentence_pieces(clean_text(F.col("s"))), text)
    assert got == ["Hello there!", "How are you?.", "Fine.Really fine...", "ok."]


def test_split_keeps_abbreviation_cut_and_blank_text(spark):
    assert one(spark, sentence_pieces(clean_text(F.col("s"))), "a.b. c") == ["a.b.", "c"]
    assert one(spark, sentence_pieces(clean_text(F.col("s"))), "   ") == []
    assert one(spark, sentence_pieces(clean_text(F.col("s"))), "") == []


def test_word_tokens(spark):
    assert one(spark, word_tokens(F.col("s")), "Don't #Rain, café-42 @bob") == ["don't", "rain", "café", "42", "bob"]


def test_keyword_pieces(spark):
    got = one(spark, keyword_pieces(F.col("s")), "this #rain from @alice http://x.y/z is bad! great great, day!")
    assert got == ["#rain", "@alice", "great"]
    assert one(spark, keyword_pieces(F.col("s")), "  two  spaces  ") == ["spaces"]


def test_ascii_only(spark):
    assert one(spark, ascii_only(F.col("s")), "café 😀 ok") == "caf  ok"


def test_shortest_decimal(spark):
    values = [0.0, -0.5, 0.13333333333333333, 1e-05, 0.0001, 1.0, -1.0, 1e16, 0.1 + 0.2, 2 / 3]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_decimal(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]


def test_feed_reasons(spark):
    # Made-up feed records, one per failure kind plus a valid one.
    ok = "1~|,~bob~|,~hi there@@^^0.5@@^%hi there@@^^0.5@@^%bye@@^^-1e-05~|,~uk~|,~2026-03-02 10:00:00+0000~|,~~|,~al~|,~"
    rows = [
        (ok, "valid"),
        ("junk", "field_count"),
        (ok.replace("1~|,~", "x~|,~", 1), "bad_id"),
        (ok.replace("2026-03-02 10:00:00", "2026-02-30 10:00:00"), "bad_time"),
        ("2~|,~bob~|,~~|,~uk~|,~2026-03-02 10:00:00+0000~|,~~|,~~|,~", "no_sentences"),
        (ok.replace("@@^^0.5@@^%bye", "@@^^abc@@^%bye"), "bad_score"),
        (ok + "extra", "field_count"),
    ]
    now = dt.datetime(2026, 3, 2, 10, 0, 10)
    df = spark.createDataFrame([(v, now, why) for v, why in rows], "value string, received_at timestamp, why string")
    parsed = parse_lines(df)
    got = {r.why: r.reason for r in parsed.select("why", "reason").collect()}
    assert got == {why: (None if why == "valid" else why) for _, why in rows}
    decoded = entries(parsed).orderBy("entry_pos").collect()
    assert [(r.entry_pos, r.sentence_line, r.sentence, r.sentiment) for r in decoded] == [
        (0, 0, "hi there", 0.5),
        (1, 0, "hi there", 0.5),
        (2, 2, "bye", -1e-05),
    ]


def test_wildcard():
    assert wildcard_to_like("*rain*") == "%rain%"
    assert wildcard_to_like("a?b%_") == "a_b\\%\\_"


def test_stable_sample_grows_with_fraction(spark):
    ids = spark.range(2000).select(F.col("id"))
    small = {r.id for r in ids.where(stable_sample(F.col("id"), 0.1)).collect()}
    large = {r.id for r in ids.where(stable_sample(F.col("id"), 0.3)).collect()}
    assert small <= large
    assert 100 < len(small) < 300


def test_bucket_width_presets():
    import datetime as dt

    from murmur.operators.search import Window, bucket_width

    w = Window.around(dt.datetime(2026, 3, 29, 12, 30))
    assert bucket_width(w) == dt.timedelta(minutes=10)
    assert bucket_width(Window.around(dt.datetime(2026, 3, 29), back=dt.timedelta(days=365))) == dt.timedelta(days=1)


def test_hops_both_ways_and_incident_edges(spark):
    from murmur.operators.graph import hop_both, incident_edges

    edges = spark.createDataFrame(
        [("a", "b", "x"), ("c", "a", "y"), ("b", "c", "x")], "src string, dst string, label string"
    )
    start = spark.createDataFrame([("a", 1)], "vertex string, n long")
    assert {(r.vertex, r.n) for r in hop_both(start, edges).collect()} == {("b", 1), ("c", 1)}
    touched = {(r.src, r.dst, r.paths) for r in incident_edges(start, edges).collect()}
    assert touched == {("a", "b", 1), ("c", "a", 1)}


def test_number_rows_matches_a_global_row_number(spark):
    from pyspark.sql import Window

    from murmur.operators.ranking import number_rows

    df = spark.range(0, 20000, 1, 12).select(
        (F.col("id") * 7919 % 20011).alias("k"), (F.col("id") % 13).alias("g")
    )
    order = [F.col("g").desc(), F.col("k").asc()]
    got = {(r.position, r.k) for r in number_rows(df, order).collect()}
    w = Window.orderBy(*order)
    expected = {(r.p, r.k) for r in df.select(F.row_number().over(w).alias("p"), "k").collect()}
    assert got == expected
