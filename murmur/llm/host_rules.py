"""Quality rules for documents, and a verdict on whole hosts.

Every text is measured and judged by fixed rules.  The share of failing
documents of a host is then shrunk towards that of all hosts: a beta prior is
fitted to the hosts' rates by their mean and variance, so a host with three
documents is hardly judged by them and one with thousands is.  Documents of a
host whose shrunk rate is too high go, whatever their own measures.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.flat import distinct, keyed, lines_of, mapped, repeated, shingles, text_slices, words_of
from murmur.session import stored
from murmur.sources import sized_broadcast

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = bytes(b in SYMBOLS for b in range(256))
_STARTS_WORD_CHARACTER = bytes(b not in b" \t\n\v\f\r" and b & 0xC0 != 0x80 for b in range(256))


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of flags set within each text's bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text, null counting as empty."""
    parts: dict[str, list[np.ndarray]] = {name: [np.zeros(0, np.int64)] for name in MEASURES}
    for _, _, data, bounds in text_slices(texts):
        words = words_of(data, bounds)
        n_words = np.diff(words.word_bounds)
        whole = {
            "n_words": n_words,
            "word_chars": _per_text(mapped(data, _STARTS_WORD_CHARACTER, bool), bounds),
            "n_symbols": _per_text(mapped(data, _IS_SYMBOL, bool), bounds),
        }
        start, line_ends, hashes = lines_of(data, bounds)
        text_of_line = np.searchsorted(bounds, start, side="right") - 1
        with_word = np.searchsorted(words.start, line_ends) > np.searchsorted(words.start, start)
        lines, text_of_line = hashes[with_word], text_of_line[with_word]
        first = np.zeros(len(lines), bool)
        first[distinct(keyed(lines, text_of_line))[0]] = True
        whole["n_dup_lines"] = np.bincount(text_of_line[~first], minlength=len(n_words))
        runs, run_bounds = shingles(words, WINDOW_WORDS)
        text_of_run = np.repeat(np.arange(len(n_words)), np.diff(run_bounds))
        again = np.flatnonzero(repeated(keyed(runs, text_of_run)))
        word = again - run_bounds[text_of_run[again]] + words.word_bounds[text_of_run[again]]
        change = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(change, word, 1)
        np.add.at(change, word + WINDOW_WORDS, -1)
        whole["n_repeat_words"] = _per_text(np.cumsum(change)[:-1] > 0, words.word_bounds)
        for name, values in whole.items():
            parts[name].append(values.astype(np.int64))
    return {name: np.concatenate(values) for name, values in parts.items()}


def measure(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """Document id, host and measures of every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure_texts(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(found[m]) for m in MEASURES)], ["id", "host", *MEASURES]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), F.col(text_col).cast("string"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def host_rates(judged: DataFrame) -> DataFrame:
    """For each host: documents, failures, and the failure rate shrunk by a beta prior fitted to all hosts.

    The prior has the mean and the variance of the hosts' own rates (method of
    moments, the binomial part of the variance taken off).  When the hosts
    don't differ by more than chance, the prior is as strong as all documents together.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    mean, variance, inverse, total = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n")), F.sum("n")
    ).first()
    if mean is None:
        mean, strength = 0.0, 1.0
    else:
        chance = mean * (1 - mean)
        between = variance - chance * inverse
        strength = min(max(chance / between - 1, 1.0), float(total)) if between > 0 and chance > 0 else float(total)
    shrunk = (F.col("failures") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))
    return hosts.withColumn("failure_rate", shrunk)


def apply_host_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Measures and verdicts for every document.

    A document fails by itself with fewer than `min_words` words or with more
    than `max_repeat_percent` % of them in repeated windows of eight words.  It
    is kept if it passes and its host's shrunk failure rate is at most
    `max_host_rate`.

    Null and empty texts have no words and fail.  Documents without a host are
    judged by themselves alone.  Rows with the same id are judged one by one.
    An empty table gives an empty result; other columns are ignored.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = stored(measure(docs, id_col, host_col, text_col).withColumn("failed", failed))
    bad = host_rates(judged.where(F.col("host").isNotNull())).where(F.col("failure_rate") > max_host_rate)
    hosts = sized_broadcast(bad.select("host", F.lit(True).alias("bad_host")), 100_000)
    return judged.join(hosts, "host", "left").select(
        F.col("id").alias(id_col),
        *MEASURES,
        F.col("failed").alias("base_failed"),
        (~F.col("failed") & F.col("bad_host").isNull()).alias("kept"),
    )
