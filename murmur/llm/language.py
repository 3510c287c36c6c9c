"""Language identification by known words, with shorter and shorter letter groups for unknown ones.

A model holds, for each language, log frequencies of its most common words and
of letter groups of one to five letters.  A word that the model knows is scored
by its own frequencies.  Any other word is scored by its groups of five
letters; if none is known, by those of four, and so on down to single letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.flat import Words, hash_ranges, mapped, text_slices, words_of

LONGEST_GROUP = 5
NO_LANGUAGE = "und"
#: Words are runs of letters: ASCII characters other than letters and the apostrophe part them.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() or b == 39 else 32 for b in range(256))


def _words(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    for lo, hi, data, bounds in text_slices(pc.utf8_lower(texts)):
        yield lo, hi, words_of(mapped(data, _LETTERS), bounds)


def _groups(words: Words, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all groups of `size` letters in the chosen words, and the word (by its place in `chosen`) of each.

    A word's end counts as a letter, so endings are groups of their own.
    """
    start, end = words.start[chosen], words.end[chosen]
    length = end - start
    owner = np.repeat(np.arange(len(chosen)), length)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length - start, length)
    letter = (words.data[at] & 0xC0) != 0x80
    at, owner = at[letter], owner[letter]
    # A group ends where the letter after its last one starts, or one past the word's end.
    begins = np.append(at, np.zeros(size, np.int64))
    same = np.append(owner, np.full(size, -1))
    inside = same[size - 1 : size - 1 + len(at)] == owner if size > 1 else np.ones(len(at), bool)
    full = same[size : size + len(at)] == owner
    stop = np.where(full, begins[size : size + len(at)], end[owner])
    last = inside & ~full
    hashes = hash_ranges(words.data, at, stop) + last.astype(np.uint64)
    short = ~inside & (np.concatenate(([True], owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, bool))
    use = inside | (short & (size == LONGEST_GROUP))
    return hashes[use], owner[use]


@dataclass
class LanguageModel:
    """Languages, and for each group length (0: whole words) known hashes, ascending, with log frequencies."""

    languages: list[str]
    hashes: list[np.ndarray]
    scores: list[np.ndarray]

    def look_up(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the scores of those."""
        known = self.hashes[size]
        if not len(known):
            return np.zeros(len(hashes), bool), np.zeros((0, len(self.languages)))
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[at] == hashes
        return hit, self.scores[size][at[hit]]

    def score_texts(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and confidence of every text; texts without a letter are `NO_LANGUAGE` with confidence 0."""
        n_languages = len(self.languages)
        if not n_languages:
            return [NO_LANGUAGE] * len(texts), np.zeros(len(texts))
        best, sure = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, _, words in _words(texts):
            n = len(words.word_bounds) - 1
            total, counted = np.zeros((n, n_languages)), np.zeros(n)
            text = np.repeat(np.arange(n), np.diff(words.word_bounds))

            def add(which: np.ndarray, scores: np.ndarray) -> None:
                for k in range(n_languages):
                    total[:, k] += np.bincount(which, scores[:, k], n)
                counted[:] += np.bincount(which, minlength=n)

            hit, scores = self.look_up(0, words.hashes)
            add(text[hit], scores)
            rest = np.flatnonzero(~hit)
            for size in range(LONGEST_GROUP, 0, -1):
                if not len(rest):
                    break
                groups, owner = _groups(words, rest, size)
                hit, scores = self.look_up(size, groups)
                found = np.bincount(owner[hit], minlength=len(rest))
                means = np.stack([np.bincount(owner[hit], scores[:, k], len(rest)) for k in range(n_languages)], axis=1)
                got = found > 0
                add(text[rest[got]], means[got] / found[got, None])
                rest = rest[~got]
            # Words of a text aren't independent: beyond twenty they add no more certainty.
            total *= (np.minimum(counted, 20) / np.maximum(counted, 1))[:, None]
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            best.append(odds.argmax(axis=1))
            sure.append(odds.max(axis=1) / odds.sum(axis=1))
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names = np.array(self.languages, object)[np.concatenate(best)]
        return np.where(lettered, names, NO_LANGUAGE).tolist(), np.where(lettered, np.concatenate(sure), 0.0)


def learn_languages(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    id_col: str = "doc_id",
    sample_docs: int = 20_000,
    most_words: int = 50_000,
) -> LanguageModel:
    """Fit a model to the labelled rows of `docs`.

    Rows with a null text or language are left out.  Of each language at most
    about `sample_docs` rows are read, chosen by a hash of the id, and at
    most `most_words` words and groups of each length are kept.  Without any
    labelled text the model knows no language, and every text is ``und``.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"), F.xxhash64(id_col).alias("draw"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        nothing = [np.zeros(0, np.uint64)] * (LONGEST_GROUP + 1)
        return LanguageModel([], nothing, [np.zeros((0, 0))] * (LONGEST_GROUP + 1))
    share = F.lit(1.0)
    for lang, n in sizes.items():
        if n > sample_docs:
            share = F.when(F.col("lang") == lang, sample_docs / n).otherwise(share)
    chosen = rows.where(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lo, hi, words in _words(batch.column(1)):
                lang_of_text = langs[lo:hi]
                for lang in set(lang_of_text):
                    mine = np.flatnonzero(np.repeat(lang_of_text == lang, np.diff(words.word_bounds)))
                    for size in range(LONGEST_GROUP + 1):
                        found = words.hashes[mine] if size == 0 else _groups(words, mine, size)[0]
                        ordered = np.sort(found).view(np.int64)
                        cuts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))[: len(ordered)]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([lang] * len(cuts), pa.string()),
                                pa.array(np.full(len(cuts), size, np.int32)),
                                pa.array(ordered[cuts]),
                                pa.array(np.diff(np.append(cuts, len(ordered)))),
                            ],
                            ["lang", "size", "hash", "n"],
                        )

    counts = chosen.mapInArrow(count, "lang string, size int, hash long, n long").groupBy("lang", "size", "hash").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "hash")
    top = counts.where("n > 1 or size > 0").withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= most_words)
    found = top.select("lang", "size", "hash", "n").toArrow()
    languages = sorted(sizes)
    lang = np.searchsorted(languages, found["lang"].to_numpy()) if found.num_rows else np.zeros(0, np.int64)
    size, hashes, n = (found[c].to_numpy() for c in ("size", "hash", "n"))
    all_hashes, all_scores = [], []
    for k in range(LONGEST_GROUP + 1):
        mine = size == k
        keys, which = np.unique(hashes[mine].view(np.uint64), return_inverse=True)
        table = np.full((len(keys), len(languages)), 0.5)
        table[which, lang[mine]] += n[mine]
        all_hashes.append(keys)
        all_scores.append(np.log(table / table.sum(axis=0, keepdims=True)).astype(np.float32) if len(keys) else table)
    return LanguageModel(languages, all_hashes, all_scores)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Document id, `lang_pred` and `score` (0 to 1) for every row.

    Null texts and texts without a letter are ``und`` with score 0.  Whole
    texts are read, whatever their length; repeated rows are scored alike.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sure = model.score_texts(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(sure)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def id_remainder(id_col: str, folds: int) -> Column:
    """The CRC-32 of an id, written as text, modulo `folds`: a stable way to hold rows out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
