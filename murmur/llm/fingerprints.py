"""Document fingerprints by one-permutation MinHash.

Each run of five words is hashed once.  The top bits of a hash choose a bin,
and a bin keeps its smallest hash.  Empty bins copy a bin that a fixed sequence
of hashes leads them to (optimal densification), so fingerprints of texts with
few words stay comparable.  Of each bin only the low-order bits are stored;
`likeness` takes off the share of bins that agree by chance.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.flat import mix, shingles, text_slices, words_of

SHINGLE_WORDS = 5
BINS = 512
BITS = 4
#: More runs than tasks of a large cluster; beyond it runs get longer.
MOST_RUNS = 100_000
#: Stored for a text without words; equal to itself and unlike all others.
NO_WORDS = ""

_EMPTY = np.uint64(2**64 - 1)


def _detours(bins: int, attempts: int) -> np.ndarray:
    """The bin that each empty bin tries at each attempt."""
    return (mix(np.arange(bins, bins * (attempts + 1), dtype=np.uint64)) % np.uint64(bins)).astype(np.int64).reshape(attempts, bins)


@cache
def _order_of_tries(bins: int) -> np.ndarray:
    """For each empty bin (row), the attempt at which it first tries each other bin."""
    attempts = 16 * bins
    tries = _detours(bins, attempts)
    first = np.full((bins, bins), attempts, np.int32) + np.arange(bins, dtype=np.int32)
    for attempt in range(attempts - 1, -1, -1):
        first[np.arange(bins), tries[attempt]] = attempt
    return first


def densify(smallest: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row from that row's own; rows without any hash stay empty."""
    bins = smallest.shape[1]
    filled = smallest.copy()
    empty = smallest == _EMPTY
    open_row, open_bin = np.nonzero(empty & ~empty.all(axis=1)[:, None])
    for tried in _detours(bins, 8):
        found = smallest[open_row, tried[open_bin]]
        hit = found != _EMPTY
        filled[open_row[hit], open_bin[hit]] = found[hit]
        open_row, open_bin = open_row[~hit], open_bin[~hit]
    # Rows with few hashes would need many attempts; look up which of their bins comes first.
    for row in np.unique(open_row):
        at = open_bin[slice(*np.searchsorted(open_row, (row, row + 1)))]
        full = np.flatnonzero(~empty[row])
        filled[row, at] = smallest[row, full[_order_of_tries(bins)[np.ix_(at, full)].argmin(axis=1)]]
    return filled


def fingerprints(texts: pa.Array, bins: int = BINS, bits: int = BITS, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of packed bits for each text, after a first byte that is 0 for texts without words."""
    shift = np.uint64(64 - int(np.log2(bins)))
    rows = [np.zeros((0, 1 + bins * bits // 8), np.uint8)]
    for _, _, data, bounds in text_slices(texts):
        hashes, run_bounds = shingles(words_of(data, bounds, lower=True), size)
        n = len(bounds) - 1
        smallest = np.full(n * bins, _EMPTY)
        owner = np.repeat(np.arange(n), np.diff(run_bounds))
        np.minimum.at(smallest, owner * bins + (hashes >> shift).astype(np.int64), mix(hashes) >> np.uint64(1))
        low = densify(smallest.reshape(n, bins))
        planes = [((low >> np.uint64(k)) & np.uint64(1)).astype(bool) for k in range(bits)]
        packed = np.packbits(np.stack(planes, axis=2).reshape(n, bins * bits), axis=1)
        rows.append(np.concatenate(((np.diff(run_bounds) > 0)[:, None].astype(np.uint8), packed), axis=1))
    return np.concatenate(rows)


_NIBBLE_ANY = np.array([((b >> 4) != 0) + ((b & 15) != 0) for b in range(256)], np.int64)


def likeness(a: np.ndarray, b: np.ndarray, bins: int = BINS, bits: int = BITS) -> np.ndarray:
    """Estimated Jaccard similarity of the texts behind two arrays of fingerprints, row by row, from 0 to 1."""
    differ = a[:, 1:] ^ b[:, 1:]
    if bits == 4:
        unequal = _NIBBLE_ANY[differ].sum(axis=1)
    else:
        unequal = np.unpackbits(differ, axis=1).reshape(len(a), bins, bits).any(axis=2).sum(axis=1)
    chance = 1 / 2**bits
    estimate = np.clip((1 - unequal / bins - chance) / (1 - chance), 0, 1)
    return np.where(a[:, 0] & b[:, 0], estimate, (a[:, 0] == b[:, 0]).astype(float))


def as_text(prints: np.ndarray) -> list[str]:
    return [row[1:].tobytes().hex() if row[0] else NO_WORDS for row in prints]


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Document id and fingerprint, hexadecimal, of every row.

    Null texts and texts without words have the fingerprint ``""``.  Equal
    texts have equal fingerprints.  Letters A-Z count as a-z.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = as_text(fingerprints(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, fingerprint string").withColumnRenamed("id", id_col)


def _cuts_below(cuts: list[int], value: Column) -> Column:
    """How many of the ascending `cuts` are smaller than `value`: first the block, then the place in it."""
    if not cuts:
        return F.lit(0)
    size = round(len(cuts) ** 0.5)
    blocks = [cuts[k : k + size] for k in range(0, len(cuts), size)]
    every = F.from_json(F.lit(json.dumps(blocks)), "array<array<bigint>>")
    smaller = lambda cut: cut < value
    block = F.size(F.filter(F.transform(every, lambda b: F.element_at(b, -1)), smaller))
    return F.least(block * size, F.lit(len(cuts))) + F.coalesce(F.size(F.filter(F.get(every, block), smaller)), F.lit(0))


def _with_next(docs: DataFrame, rows_per_run: int) -> DataFrame:
    """Rows (run, id, text, own), sorted by run and descending id; each run ends with the next run's first row.

    The last run ends with the first row of all.  Runs are cut at ids of the
    table, about `rows_per_run` rows apart; there are at most `MOST_RUNS`,
    which tasks stream through, so longer runs need no more memory.
    """
    n = docs.count()
    runs = min(max(1, -(-n // rows_per_run)), MOST_RUNS)
    cuts = []
    if n:
        shares = [k / runs for k in range(1, runs + 1)]
        cuts = sorted(set(docs.agg(F.percentile_approx("id", shares, 100 * runs)).first()[0]) | {docs.agg(F.max("id")).first()[0]})
    # Runs are numbered by ascending id.  A cut is its run's largest id, which follows the smallest of the run above.
    position = _cuts_below(cuts, F.col("id"))
    own = docs.select(position.alias("run"), "id", "text", F.lit(True).alias("own"))
    ahead = own.where(F.col("id").isin(cuts)).select(
        F.when(F.col("run") == len(cuts) - 1, 0).otherwise(F.col("run") + 1).alias("run"), "id", "text", F.lit(False).alias("own")
    )
    return own.unionByName(ahead).repartition(max(runs, 1), "run").sortWithinPartitions("run", F.desc("own"), F.desc("id"))


def _edit(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows_per_run: int = 5000) -> DataFrame:
    """Show how the fingerprint follows a text's changes.

    Each text's second half is replaced by as many characters from the start of
    the next document (by descending id; the first follows the last).  Returned
    are both fingerprints and the estimated likeness to the edited text
    (`near_edited`) and to the next document (`near_next`).

    Null texts count as empty.  Ids must be unique integers.  A single row is
    its own next document; an empty table gives an empty result.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            held = rows.slice(rows.num_rows - 1)
            out = _compare(rows)
            if out.num_rows:
                yield out

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    schema = (
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
    return _with_next(rows, rows_per_run).mapInArrow(work, schema).withColumnRenamed("id", id_col)


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """Results for the rows that have their next document behind them."""
    own = np.array(rows["own"].to_pylist(), bool)
    at = np.flatnonzero(own[:-1])
    texts = rows["text"].to_pylist()
    prints = fingerprints(rows["text"])
    edited = [_edit(texts[i], texts[i + 1]) for i in at]
    edited_prints = fingerprints(pa.array(edited, pa.string()))
    return pa.RecordBatch.from_arrays(
        [
            rows["id"].combine_chunks().take(pa.array(at)),
            pa.array([len(texts[i]) for i in at], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(as_text(prints[at]), pa.string()),
            pa.array(as_text(edited_prints), pa.string()),
            pa.array(likeness(prints[at], edited_prints)),
            pa.array(likeness(prints[at], prints[at + 1])),
        ],
        ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )
