"""Operators over whole corpora against brute force and exact round trips.  All texts are made up for the tests."""

import hashlib
import random
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.llm import jaccard_join, suffix_dedup
from murmur.llm.mixture import mix_sources
from murmur.llm.queries import tokens_and_topics
from murmur.llm.warc import read_archives, write_archives
from murmur.session import scratch_path


def corpus(seed: int = 1) -> list[tuple[int, str | None]]:
    """Copies, copies with edits, shared passages, and odd rows."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice("abcdefgh") + rnd.choice("aeiou") + str(rnd.randrange(90))
    base = [[word() for _ in range(rnd.choice((3, 40, 120)))] for _ in range(25)]
    passage = [word() for _ in range(40)]
    rows: list[str | None] = [None, "", " \n", "one two", "One two", "aaaa" * 80]
    for _ in range(160):
        text = list(rnd.choice(base))
        for _ in range(rnd.choice((0, 0, 1, 2, 6))):
            text[rnd.randrange(len(text))] = word()
        rows.append(" ".join(text + passage if rnd.random() < 0.3 else text))
    return list(enumerate(rows, 10))


def groups_by_brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("size", "percent", "long_list"), [(4, 85, 50), (5, 80, 2)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, size, percent, long_list):
    monkeypatch.setattr(jaccard_join, "LONG_LIST", long_list)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.near_duplicates(docs, run_words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(rows, size, percent)


def test_suffixes_are_in_order():
    rng = np.random.default_rng(0)
    for text in (b"banana", b"a" * 40, b"abc" * 30, b"\0\0a\0\0\0", bytes(rng.integers(97, 99, 400).astype(np.uint8))):
        order = sorted(range(len(text)), key=lambda i: text[i:])
        found = suffix_dedup.suffix_array(np.frombuffer(text, np.uint8))
        assert found.tolist() == order
        shared = [0]
        for a, b in zip(order, order[1:], strict=False):
            shared.append(next((k for k, (x, y) in enumerate(zip(text[a:], text[b:], strict=False)) if x != y), min(len(text) - a, len(text) - b)))
        assert suffix_dedup.common_prefixes(np.frombuffer(text, np.uint8), found).tolist() == shared


@pytest.mark.parametrize("regions", [20_000, 40])
def test_repeats_match_brute_force(spark, monkeypatch, regions):
    monkeypatch.setattr(suffix_dedup, "SHARD_REGIONS", regions)
    rows = corpus(2)
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        expected[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = suffix_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected


def test_archives_round_trip(spark):
    long = "é\r\n\r\n" * 700
    pages = [(1, "http://a/", long), (2, None, long), (3, "http://b/\r\nx", ""), (4, "http://c/", None), (5, "http://d/", "<p>\r\n"), (6, "http://e/", "z" * 5000)]
    path = scratch_path(spark, f"test-{uuid.uuid4().hex}")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, segment_bytes=777)
    chunks = read_archives(spark, path, chunk_bytes=100).orderBy("record_id", "chunk").collect()
    stored = {}
    for c in chunks:
        stored.setdefault(int(c.record_id.rpartition(":")[2]), []).append(c)
    for page, _, html in pages:
        last, data = stored[page][-1], (html or "").encode()
        assert last.last and last.intact
        assert (last.bytes_so_far, last.digest_so_far) == (len(data), hashlib.sha1(data).hexdigest())
        assert b"".join(c.payload for c in stored[page]) == (b"" if page == 1 else data)
        assert [c.chunk for c in stored[page]] == list(range(len(stored[page])))
    assert (stored[1][0].record_type, stored[1][0].refers_to) == ("revisit", "urn:page:2")


def test_mixture_meets_its_targets(spark):
    rows = [(i, "big" if i % 10 else None, "en" if i % 3 else "fr", 5 + i % 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    goal = spark.createDataFrame([("en", 0.5), ("fr", 0.5)], "lang string, target double")
    found = mix_sources(docs, ["source", "lang"], {"lang": goal}).join(docs.select("doc_id", "lang"), "doc_id")
    expected = dict(found.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("weight"))).collect())
    assert expected["en"] == pytest.approx(expected["fr"], rel=0.01)
    taken = dict(found.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("copies"))).collect())
    assert taken["en"] == pytest.approx(taken["fr"], rel=0.15)
    assert mix_sources(docs.limit(0), ["source", "lang"]).count() == 0


def test_a_rare_source_does_not_shrink_the_sample(spark):
    rows = [(i, f"s{i % 4}", 50) for i in range(4000)] + [(4000, "rare", 50)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, tokens long"), ["source"])
    taken = {r.doc_id: r.copies for r in found.collect()}
    assert sum(taken.values()) == pytest.approx(len(rows), rel=0.05)
    assert sum(n > 0 for n in taken.values()) > 0.9 * len(rows)
    assert taken[4000] > 1


def test_sources_of_one_language_each_can_be_mixed(spark):
    rows = [(1, "A", "en", 10), (2, "B", "fr", 10), (3, "B", "de", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    found = mix_sources(docs, ["source", "lang"]).collect()
    assert [r.weight for r in found] == pytest.approx([1, 1, 1], abs=0.01)
    assert max(found[0].deviation) < 0.001


def test_contradictory_targets_give_the_closest_fit(spark):
    rows = [(1, "A", "en", 10), (2, "B", "fr", 30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    targets = {
        "source": spark.createDataFrame([("A", 0.5), ("B", 0.5)], "source string, target double"),
        "lang": spark.createDataFrame([("en", 0.8), ("fr", 0.2)], "lang string, target double"),
    }
    found = {r.doc_id: r for r in mix_sources(docs, ["source", "lang"], targets).collect()}
    # Each share is the geometric mean of its two targets, scaled to sum to 1.
    assert found[1].weight * 10 / 40 == pytest.approx(2 / 3, abs=0.01)
    assert found[1].deviation.source == pytest.approx(1 / 6, abs=0.01)
    assert found[1].deviation.lang == pytest.approx(2 / 15, abs=0.01)


def test_every_document_has_a_topic_of_its_own_text(spark):
    rnd = random.Random(3)
    words = [["river", "boat", "fish", "net", "tide", "harbour"], ["oven", "flour", "salt", "dough", "yeast", "crust"]]
    rows = [(i * 1000, " ".join(rnd.choices(words[i % 2], k=30)), "s", "en") for i in range(200)] + [(1, None, "s", "en"), (2, " ", "s", "en")]
    found = {r.doc_id: r for r in tokens_and_topics(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")).collect()}
    topics = [{found[i * 1000].topic for i in range(k, 200, 2)} for k in (0, 1)]
    assert None not in topics[0] | topics[1] and not topics[0] & topics[1]
    assert found[0].tokens == 30 and found[1].topic is None and found[2].topic is None
