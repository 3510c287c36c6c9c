"""Toxicity scores from confirmed toxic examples and unlabelled text.

Labels say which texts are toxic; a text without that label may still be.  A
linear classifier over words and word beginnings is trained with the
non-negative positive-unlabelled risk: the loss of unlabelled texts as clean
ones, less the share that toxic texts among them must have caused, given how
common toxic texts are, and never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.flat import distinct, hash_ranges, keyed, mapped, text_slices, words_of
from murmur.session import stored

FEATURE_BITS = 20
PREFIX_BYTES = (4, 5, 6, 7)
_LETTERS = bytes(b + 32 if 65 <= b < 91 else b if b > 127 or 97 <= b < 123 else 32 for b in range(256))


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each word and each word beginning, and the text that it is in."""
    words = words_of(mapped(data, _LETTERS), bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(words.word_bounds))
    found, owner = [words.hashes], [text]
    for k in PREFIX_BYTES:
        long = np.flatnonzero(words.end - words.start > k)
        start = words.start[long]
        found.append(hash_ranges(words.data, start, start + k) + np.uint64(1))
        owner.append(text[long])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owner)


@dataclass
class ToxicityModel:
    """Weight of every feature and the bias of a linear classifier."""

    weights: np.ndarray
    bias: float

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; each feature counts once a text."""
        scores = [np.zeros(0)]
        for _, _, data, bounds in text_slices(texts):
            found, owner = features(data, bounds)
            weighed = np.flatnonzero(self.weights[found])
            found, owner = found[weighed], owner[weighed]
            once = distinct(keyed(found.astype(np.uint64), owner))[0]
            total = np.bincount(owner[once], self.weights[found[once]], len(bounds) - 1)
            scores.append(1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30))))
        return np.concatenate(scores)


def fit_nonnegative(
    toxic: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    steps: int = 1000,
    rate: float = 0.05,
    decay: float = 1e-4,
    least_share: float = 0.5,
) -> ToxicityModel:
    """Minimise the non-negative risk over texts given as arrays of different features.

    Only features that more often than not mean a toxic text get a weight.  How
    often they do follows from their shares of toxic and of unlabelled texts and
    the prior; the count of toxic texts is taken a standard error lower.
    """
    size = 1 << FEATURE_BITS
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(size, np.float32), -5.0)
    toxic_counts, other_counts = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for counts, texts in ((toxic_counts, toxic), (other_counts, unlabelled)):
        for text in texts:
            counts[text] += 1
    surely = (toxic_counts - np.sqrt(toxic_counts)) / len(toxic)
    used = np.flatnonzero(prior * surely >= least_share * (other_counts + 1) / len(unlabelled))
    column = np.full(size, -1)
    column[used] = np.arange(len(used))
    # Few features are used, so the texts shrink before they are joined.
    texts = [c[c >= 0] for c in (column[text] for text in (*toxic, *unlabelled))]
    row, col = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
    n_toxic = len(toxic)
    weights, bias = np.zeros(len(used)), -1.0
    mean, spread = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        z = np.clip(np.bincount(row, weights[col], len(texts)) + bias, -30, 30)
        p = 1 / (1 + np.exp(-z))
        clean_loss = np.logaddexp(0, z)
        clean_risk = clean_loss[n_toxic:].mean() - prior * clean_loss[:n_toxic].mean()
        pull = np.empty(len(texts))
        if clean_risk >= 0:
            pull[:n_toxic] = prior * ((p[:n_toxic] - 1) - p[:n_toxic]) / n_toxic
            pull[n_toxic:] = p[n_toxic:] / (len(texts) - n_toxic)
        else:  # the estimate is overfitted: step back until it is a risk again
            pull[:n_toxic] = prior * p[:n_toxic] / n_toxic
            pull[n_toxic:] = -p[n_toxic:] / (len(texts) - n_toxic)
        slope = np.append(np.bincount(col, pull[row], len(used)) + decay * weights, pull.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    full = np.zeros(size, np.float32)
    full[used] = weights
    return ToxicityModel(full, float(bias))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "toxic",
    text_col: str = "text",
    sample_docs: int = 8_000,
) -> ToxicityModel:
    """Fit a classifier to the texts of `docs` whose label in `labels` is 1, and to others as unlabelled text.

    At most about `sample_docs` toxic and as many unlabelled texts are read,
    chosen by a hash of the id.  Unlabelled texts are drawn from all rows, toxic
    ones included, as the risk takes their share off again.  How common toxic
    texts are is the labels' own share of ones.  Rows without text or id are left
    out; without toxic texts, as in an empty table, every score is low.
    """
    flags = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("flag"))
    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    n, n_flagged, n_toxic = rows.select("id").join(flags, "id", "left").agg(
        F.count("*"), F.count("flag"), F.coalesce(F.sum("flag"), F.lit(0))
    ).first()
    prior = min(max(n_toxic / n_flagged, 0.001), 0.5) if n_flagged else 0.001
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    # About `sample_docs` ids: small enough for every task, so no text is moved to find them.
    toxic = stored(flags.where((F.col("flag") == 1) & (draw < sample_docs / max(n_toxic, 1))).select("id"))
    marked = rows.join(F.broadcast(toxic.withColumn("toxic", F.lit(True))), "id", "left")
    chosen = marked.select(F.coalesce("toxic", F.lit(False)).alias("toxic"), (draw < sample_docs / max(n, 1)).alias("drawn"), "text").where("toxic or drawn")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column(2)):
                found, owner = features(data, bounds)
                once = np.sort(owner << FEATURE_BITS | found)
                once = once[np.concatenate((np.ones(min(len(once), 1), bool), once[1:] != once[:-1]))]
                cuts = np.searchsorted(once, np.arange(hi - lo + 1) << FEATURE_BITS)
                ids = pa.array((once & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
                texts = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), ids)
                flags = [batch.column(k).slice(lo, hi - lo) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*flags, texts], ["toxic", "drawn", "found"])

    found = chosen.mapInArrow(read, "toxic boolean, drawn boolean, found array<int>").toArrow()
    texts = [t.values.to_numpy() for t in found["found"]] if found.num_rows else []
    toxic_texts, unlabelled = ([t for t, f in zip(texts, found[flag].to_pylist(), strict=True) if f] for flag in ("toxic", "drawn"))
    return fit_nonnegative(toxic_texts, unlabelled, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Document id and toxicity `score` (0 to 1) for every row.

    Null and empty texts are scored as texts without words.  Whole texts are
    read, whatever their length; repeated rows are scored alike.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score_texts(batch.column(1)))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, score double").withColumnRenamed("id", id_col)
