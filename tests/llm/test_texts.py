"""Per-document operators against plain Python, the sentencepiece library and held-out labels.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from murmur.llm import fingerprints, host_rules, html_text, pieces, topics
from murmur.llm.flat import text_slices
from murmur.llm.language import identify_languages, learn_languages
from murmur.llm.toxicity import learn_toxicity, score_toxicity

ODD = [None, "", " ", "\n", "a", "one two", "a b\na b\n a b\na b", "x y " * 60, "é 🙂\t#$%", "▁a  b", "w" * 3000, "A b c d e f g h " * 9]


def texts(n: int, seed: int = 3) -> list[str | None]:
    rnd = random.Random(seed)
    letters = "ab er thein\n▁é試.,10 #"
    return ODD + ["".join(rnd.choice(letters) for _ in range(rnd.randrange(300))) for _ in range(n)]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_measures_match_plain_python():
    def plain(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, again = set(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in seen
                seen.add(line)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        return [len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), again, len(covered)]

    rows = texts(400)
    found = host_rules.measure_texts(pa.array(rows, pa.string()))
    assert [[int(found[m][i]) for m in host_rules.MEASURES] for i in range(len(rows))] == [plain(t) for t in rows]


def test_host_with_mostly_failing_documents_goes(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, "bad" if i < 40 else "good" if i < 80 else None, "short" if i < 36 else good) for i in range(90)]
    docs = frame(spark, [(i, t, h) for i, h, t in rows], "doc_id long, text string, source string")
    kept = {r.doc_id for r in host_rules.apply_host_rules(docs).where("kept").collect()}
    assert kept == set(range(40, 90))
    assert host_rules.apply_host_rules(docs.limit(0)).count() == 0


def test_ids_and_texts_are_those_of_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = list(enumerate(texts(500)))
    for row in pieces.encode_documents(frame(spark, rows), path).collect():
        expected = model.encode(rows[row.doc_id][1] or "", add_eos=True)
        assert row.ids == expected
        assert row.decoded == model.decode(expected)


def test_fingerprints_estimate_similarity():
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    one = [[rnd.choice(words) for _ in range(400)] for _ in range(60)]
    other = [[rnd.choice(words) if i % (k + 2) == 0 and i > 40 * k else w for i, w in enumerate(t)] for k, t in enumerate(one)]

    def jaccard(a, b):
        a, b = ({tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (a, b))
        return len(a & b) / len(a | b)

    prints = [fingerprints.fingerprints(pa.array([" ".join(t) for t in side])) for side in (one, other)]
    off = fingerprints.likeness(*prints) - np.array([jaccard(a, b) for a, b in zip(one, other, strict=True)])
    assert np.sqrt((off**2).mean()) < 0.04
    assert abs(off.mean()) < 0.02


def test_edits_take_the_next_document(spark):
    rows = [(3, "abcd"), (9, "xyz12"), (5, None), (7, "éééééé")]
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(frame(spark, rows), rows_per_run=2).collect()}
    edited = {9: "xyzéé", 7: "ééé", 5: "", 3: "abxy"}
    assert {i: r.edited_sha256 for i, r in found.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in edited.items()}
    assert fingerprints.compare_with_edits(frame(spark, [])).count() == 0


@pytest.fixture(scope="module")
def tables(spark, mid_dir):
    return spark.read.parquet(f"{mid_dir}/documents.parquet"), spark.read.parquet(f"{mid_dir}/labels.parquet")


def test_languages_of_held_out_documents(spark, tables):
    docs = tables[0]
    model = learn_languages(docs.where("doc_id % 4 > 0"))
    found = identify_languages(docs.where("doc_id % 4 = 0"), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    none = identify_languages(frame(spark, [(1, None), (2, ""), (3, "12 🙂")]), model).collect()
    assert {(r.lang_pred, r.score) for r in none} == {("und", 0.0)}


def test_toxicity_of_held_out_documents(spark, tables):
    docs, labels = tables
    model = learn_toxicity(docs.where("doc_id % 4 > 0"), labels.where("doc_id % 4 > 0"))
    scores = score_toxicity(docs.where("doc_id % 4 = 0"), model).join(labels, "doc_id").groupBy("toxic").agg(F.avg("score")).collect()
    by_label = dict(map(tuple, scores))
    assert by_label[1] > by_label[0] + 0.2
    assert score_toxicity(frame(spark, [(1, None), (1, "")]), model).where("score between 0 and 1").count() == 2


def test_article_without_its_surroundings():
    rows, marks = [], []
    page = (
        "<html><body><nav><ul><li><a href=/x>Home</a></ul></nav><article><h1>Title</h1><p><b>First&nbsp;line,\n of text.<br><p>A &lt; b &amp c</p>"
        "</article><div class='comments'><p>I liked this.</div><script>var t='</p>';</script><footer>Imprint</footer></body></html>"
    )
    nodes, blocks = html_text.read_page(page)
    marks = html_text.marked_parts(nodes)
    rows = html_text.node_features(nodes)[marks >= 0]
    model = html_text.fit_trees(np.repeat(rows, 20, axis=0), np.repeat(marks[marks >= 0], 20).astype(float))
    taken = html_text.choose_nodes(nodes, model.log_odds(html_text.node_features(nodes)))
    assert [t for k, t in blocks if taken[k]] == ["Title", "First line, of text.", "A < b & c"]
    assert all(taken[n.parent] for n, t in zip(nodes[1:], taken[1:], strict=True) if t)


def test_slices_cover_all_rows():
    column = pa.array(texts(50), pa.string()).slice(3)
    joined = b"".join(data.tobytes() for _, _, data, _ in text_slices(column, 64))
    assert joined == "".join(t or "" for t in column.to_pylist()).encode()


def test_empty_bins_are_filled_like_one_by_one():
    """Each empty bin goes through its own sequence of bins until one holds a hash."""
    bins = 64
    rng = np.random.default_rng(1)
    rows = np.full((40, bins), fingerprints._EMPTY)
    for k, row in enumerate(rows):
        row[rng.choice(bins, min(k * 2, bins), replace=False)] = rng.integers(0, 1 << 60, min(k * 2, bins))
    expected = rows.copy()
    tries = fingerprints._detours(bins, 16 * bins)
    for row, out in zip(rows, expected, strict=True):
        for at in np.flatnonzero(row == fingerprints._EMPTY) if (row != fingerprints._EMPTY).any() else []:
            later = (row[t[at]] for t in tries)
            out[at] = next(v for v in later if v != fingerprints._EMPTY)
    assert (fingerprints.densify(rows) == expected).all()
    assert (fingerprints.densify(rows[:1]) == rows[:1]).all() and (fingerprints.densify(rows[-1:]) == rows[-1:]).all()


def test_fingerprints_of_wordless_and_very_long_texts(spark):
    rows = [(1, None), (2, " \n"), (3, ""), (4, " ".join(f"w{i}" for i in range(20_000))), (5, "one")]
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(frame(spark, rows)).collect()}
    assert found[1] == found[2] == found[3] == fingerprints.NO_WORDS
    assert len({found[i] for i in (3, 4, 5)}) == 3
    assert fingerprints.compare_with_edits(frame(spark, rows[:3])).count() == 3


@pytest.mark.parametrize("cuts", [[], [5], [1, 4, 9, 12, 20, 21, 30]])
def test_place_among_cuts(spark, cuts):
    rows = spark.range(0, 35).select("id", fingerprints._cuts_below(cuts, F.col("id")).alias("n")).collect()
    assert [r.n for r in rows] == [sum(c < r.id for c in cuts) for r in rows]


def test_without_labels_no_language_is_known(spark):
    docs = frame(spark, [(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    for part in (docs, docs.limit(0)):
        found = identify_languages(docs, learn_languages(part)).collect()
        assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 2


def test_without_toxic_examples_every_score_is_low(spark):
    docs, labels = frame(spark, [(1, "some words"), (2, None)]), frame(spark, [(1, 0)], "doc_id long, toxic int")
    for part in (docs, docs.limit(0)):
        assert score_toxicity(docs, learn_toxicity(part, labels)).where("score < 0.1").count() == 2


def test_pages_that_name_nothing_give_the_same_text(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/pages.parquet").select("page_id", "html", F.lit("x").alias("text"))
    model = html_text.learn_main_text(pages)
    plain = F.regexp_replace("html", r"""\s(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", "")
    plain = F.regexp_replace(plain, r"<(/?)(article|main|nav|header|footer|aside|form)\b", "<$1div")
    named, unnamed = (
        {r.page_id: r.text for r in html_text.extract_text(p, model).collect()} for p in (pages, pages.withColumn("html", plain))
    )
    assert sum(map(len, named.values())) > 0
    assert np.mean([unnamed[k] == text for k, text in named.items()]) > 0.95


def test_odd_pages(spark):
    """Null, empty and repeated pages, and long ones whose tags never end; all made up for the test."""
    rows = [(1, None), (2, ""), (3, "plain words"), (3, "plain words"), (4, "<a " * 300_000), (5, "<p><table>" + "<div>" * 100_000), (6, "<p title='x>y")]
    pages = frame(spark, rows, "page_id long, html string")
    for known in (pages, pages.limit(0)):
        found = html_text.extract_text(pages, html_text.learn_main_text(known)).collect()
        assert len(found) == len(rows)
        assert {r.text for r in found if r.page_id in (1, 2, 4, 5, 6)} == {""}


def test_topics_are_learned_from_every_document(spark):
    n, kinds = 6000, ["river boat water fish", "engine wheel motor road", "flour oven bread salt"]
    docs = spark.range(n, numPartitions=4).select(
        F.col("id").alias("doc_id"),
        F.concat_ws(" ", F.lit("always"), F.get(F.array(*map(F.lit, kinds)), (F.col("id") % 3).cast("int")), F.when(F.col("id") % 1000 == 7, "seldom")).alias("text"),
    )
    docs = docs.unionByName(spark.createDataFrame([(n, "always"), (n + 1, "always always")], docs.schema))
    model = topics.learn_topics(docs)
    weight = lambda word: model.rarity[next(topics.word_counts(pa.array([word])))[2][0]]
    assert weight("always") == 0
    assert weight("seldom") == pytest.approx(np.log((n + 3) / (n // 1000 + 1)))
    found = topics.assign_topics(docs.where(F.col("doc_id") < n), model).groupBy((F.col("doc_id") % 3).alias("kind"), "topic").count().collect()
    main = {max((r["count"], r.topic) for r in found if r.kind == kind)[1] for kind in range(3)}
    assert len(main) == 3
    assert len(topics.learn_topics(docs.limit(0)).centres) == len(topics.learn_topics(docs.limit(1)).centres) == 1


@pytest.mark.parametrize("name", ["near duplicates", "token ids"])
def test_stages_hand_long_texts_to_python_in_small_batches(spark, name):
    session = spark.newSession()
    docs = session.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"), *(F.lit("a").alias(c) for c in ("lang", "source")), F.lit(10_000).alias("n_chars"))
    dict(corpus_pipeline.STAGES)[name](session, docs, "")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    found = [r.size for r in docs.select("text").mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 30_000_000 and max(found) < 8_000_000
