"""Texts of an Arrow batch as flat numpy arrays: bytes, words and word hashes.

The operators of this package work on whole batches at once.  A batch's texts
lie one after another in a single byte array; words are runs of bytes outside
space, tab, line feed, vertical tab, form feed and carriage return.  Word
hashes depend on the word's bytes alone, so every task computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_SPACES = bytes([9, 10, 11, 12, 13, 32])
_INSIDE = bytes(b not in _SPACES for b in range(256))
_LOWER = bytes(range(256)).lower()
_KEPT_BITS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mapped(data: np.ndarray, table: bytes, kind: type = np.uint8) -> np.ndarray:
    """Each byte replaced by its entry in a table of 256."""
    return np.frombuffer(data.tobytes().translate(table), kind)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, each to one other number."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each range of bytes, eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    length = end - start
    hashes = mix((eight[start] & _KEPT_BITS[np.minimum(length, 8)]) + length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    longer = np.flatnonzero(length > 8)
    if len(longer):
        blocks = (length[longer] - 1) // 8
        first = np.cumsum(blocks) - blocks
        block = np.arange(1, blocks.sum() + 1) - np.repeat(first, blocks)
        at = 8 * block
        left = np.repeat(length[longer], blocks) - at
        parts = eight[np.repeat(start[longer], blocks) + at] & _KEPT_BITS[np.minimum(left, 8)]
        hashes[longer] = mix(hashes[longer] + np.add.reduceat(mix(parts + mix(block.astype(np.uint64))), first))
    return hashes


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice) == 0:
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def keyed(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within the same group."""
    return mix(hashes + groups.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class Words:
    """Words of several texts: their byte ranges, hashes, and each text's range of words."""

    data: np.ndarray
    text_bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word_bounds: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.word_bounds) - 1), np.diff(self.word_bounds))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of about `slice_bytes`: first row, row after the last, bytes, bounds.  Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    n = len(texts)
    if n == 0:
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + slice_bytes, side="right")) - 1)
        hi = min(hi, n)
        yield lo, hi, data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]
        lo = hi


def words_of(data: np.ndarray, text_bounds: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of the texts; `lower` turns A-Z into a-z first."""
    if lower:
        data = mapped(data, _LOWER)
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = mapped(data, _INSIDE, bool)
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = text_bounds[(text_bounds > 0) & (text_bounds < n)]
    first[cuts] = inside[cuts + 1]
    last[cuts - 1] = inside[cuts]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, text_bounds, start, end, np.searchsorted(start, text_bounds), hash_ranges(data, start, end))


def lines_of(data: np.ndarray, text_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and hash of every line; texts are cut at line feeds.  Texts without bytes have no line."""
    feeds = np.flatnonzero(data == 10)
    start = np.union1d(text_bounds[:-1], feeds + 1)
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = end - (data[end - 1] == 10)
    return start, end, hash_ranges(data, start, end)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and each text's bounds among them.

    A text of fewer words gives its whole sequence as one run; one without words gives none.
    """
    counts = np.diff(words.word_bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(factors):
        total[: max(n - k, 0)] += words.hashes[k:] * factor
    short = np.flatnonzero((counts > 0) & (counts < size))
    for text in short:
        lo, hi = words.word_bounds[text], words.word_bounds[text + 1]
        total[lo] = (words.hashes[lo:hi] * factors[: hi - lo]).sum()
    begins = np.ones(n, bool)
    for k in range(1, size):
        at = words.word_bounds[1:] - k
        begins[at[(counts >= k) & ((counts >= size) | (k < counts))]] = False
    return mix(total[begins]), bounds


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different hash occurs once, and for all hashes which of these they equal."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(hashes), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which
