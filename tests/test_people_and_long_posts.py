"""Sentences of long posts against a plain version, and periods of an author on made-up rows."""

import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from murmur.plans import long_posts, people
from murmur.sources.tables import read_versioned


def plain_sentences(texts):
    """The same rule, text by text, in plain Python."""
    cleaned = {i: re.sub('[\r|"]', "", t.replace("\n", ". ")) for i, t in texts.items()}
    cuts, lower = Counter(), Counter()

    def word_before(text, at):
        word = text[:at].split(" ")[-1]
        return word[:-1].lower() if word[-1:] == "." and word[:-1] and word[-2] not in ".!?" else None

    def starts(text, at, kind):
        return kind(text[at : at + 1])

    for text in cleaned.values():
        for cut in re.finditer("(?<=[.!?]) +", text):
            if word := word_before(text, cut.start()):
                cuts[word] += 1
                lower[word] += starts(text, cut.end(), str.islower)
    short = {w for w, n in cuts.items() if n >= 5 and 2 * lower[w] > n}
    found = set()
    for i, text in cleaned.items():
        pieces, start = [], 0
        for cut in re.finditer("(?<=[.!?]) +", text):
            if word_before(text, cut.start()) not in short or starts(text, cut.end(), str.isupper):
                pieces.append(text[start : cut.start()])
                start = cut.end()
        pieces = [p.strip(" ") for p in [*pieces, text[start:]]]
        found |= {(i, n, p) for n, p in enumerate(p for p in pieces if p.strip(".!? "))}
    return short, found


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir"])
def test_long_posts_are_cut_like_a_plain_version(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    posts = spark.read.parquet(f"{folder}/long_posts.parquet")
    latest = posts.groupBy("id").agg(F.max_by("text", "received_at").alias("text"))
    short, expected = plain_sentences({r.id: r.text for r in latest.collect()})
    found = long_posts.long_post_sentiment(spark, folder, str(tmp_path))
    assert {tuple(r) for r in found.drop("sentiment").collect()} == expected
    assert {r.word for r in read_versioned(spark, str(tmp_path), "shortened_words").collect()} == short
    assert short


def test_shortened_word_before_a_capital_ends_a_sentence(spark):
    # Posts made up for the test.
    texts = ["see fig.  two. Then fig. Three", "Fig. a", "FIG. b", "fig. c", "fig. d fig.. e", "...", "", None, "fig. ", "ends fig."]
    pieces = long_posts.text_pieces(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
    found = long_posts.joined_sentences(pieces, long_posts.shortened_words(pieces)).where("id in (0, 4, 5, 6, 7, 8, 9)")
    assert sorted(map(tuple, found.collect())) == [
        (0, 0, "see fig.  two."), (0, 1, "Then fig."), (0, 2, "Three"),
        (4, 0, "fig. d fig.."), (4, 1, "e"), (8, 0, "fig."), (9, 0, "ends fig."),
    ]


def test_a_location_that_returns_gets_its_own_period(spark):
    start = datetime(2026, 3, 2, 23)
    # Deliveries made up for the test: (hours after the start, author, location).
    seen = [(0, "Ann", "Rome"), (0, "Ann", "Bonn"), (1, "ann", "ROME"), (30, "ann", None), (80, "ann", "rome"), (81, "ann", "rome")]
    seen += [(5, "bob", "Oslo"), (6, None, "Oslo")]
    rows = [((name, place), start + timedelta(hours=h)) for h, name, place in seen]
    statuses = spark.createDataFrame(rows, "user struct<screen_name: string, location: string>, received_at timestamp")
    found = people.author_locations_of(statuses).orderBy("user_id", "valid_from").collect()
    hours = [None if t is None else (t - start) // timedelta(hours=1) for r in found for t in (r.valid_from, r.valid_to)]
    assert [(r.user_id, r.location) for r in found] == [("ann", "rome"), ("ann", "none"), ("ann", "rome"), ("bob", "oslo")]
    assert hours == [0, 30, 30, 80, 80, None, 5, None]
