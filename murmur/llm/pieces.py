"""Encoding to and decoding from SentencePiece BPE vocabularies, whole batches at a time.

The symbols of all distinct words of a batch lie in one flat array.  In each
round every word finds its best-ranked pair of neighbours and merges it
wherever it stands, from the left; finished words leave the array.  The ids are
those of the sentencepiece library.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.flat import distinct, hash_ranges, text_slices

SPACE = "▁"
_SPACE_BYTES = SPACE.encode()
_NO_PAIR = np.int64(2**62)
_SLICE_BYTES = 1 << 20


@dataclass
class Vocabulary:
    """What merging needs of a model.  Symbols below `size` are pieces; others are characters without a piece."""

    size: int
    end_id: int
    char_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    repeatable: np.ndarray
    byte_ids: np.ndarray
    piece_bytes: np.ndarray
    piece_bounds: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Read a BPE model whose normaliser only marks spaces and puts one in front."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        if model.normalize(" Ａ  b\t") != f"{SPACE * 2}Ａ{SPACE * 2}b\t":
            raise ValueError("only models that leave text as it is are supported")
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if any(SPACE in pieces[i].lstrip(SPACE) or "\n" in pieces[i] for i in plain):
            raise ValueError("pieces that reach over a word's start are not supported")
        ids = {pieces[i]: i for i in plain}
        chars = np.arange(0x110000, dtype=np.int64) + size
        for piece, i in ids.items():
            if len(piece) == 1:
                chars[ord(piece)] = i
        symbol = lambda part: ids.get(part, int(chars[ord(part)]) if len(part) == 1 else -1)
        pairs = []
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left >= 0 and right >= 0:
                    pairs.append((left << 32 | right, -model.get_score(i), i))
        keys, scores, merged = (np.array(x) for x in zip(*sorted(pairs), strict=True))
        ranks = np.unique(scores, return_inverse=True)[1]
        # A piece is merged everywhere at once only if no pair that it then forms would come before it.
        own = np.full(size, _NO_PAIR)
        own[merged] = ranks
        next_best = np.full(size + 0x110000, _NO_PAIR)
        np.minimum.at(next_best, keys >> 32, ranks)
        np.minimum.at(next_best, keys & 0xFFFFFFFF, ranks)
        texts = [b""] * size
        byte_ids = np.zeros(256, np.int64)
        for i in plain:
            texts[i] = pieces[i].replace(SPACE, " ").encode()
        for i in filter(model.is_byte, range(size)):
            byte_ids[int(pieces[i][1:-1], 16)] = i
            texts[i] = bytes([int(pieces[i][1:-1], 16)])
        return cls(
            size, model.eos_id(), chars, keys, ranks, merged, next_best[:size] > own, byte_ids,
            np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts]))),
        )

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair of symbols."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NO_PAIR), self.merged[at]


def _gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The given ranges of `values`, one after another."""
    before = np.cumsum(length) - length
    return values[np.repeat(start - before, length) + np.arange(length.sum())]


def merge_words(vocabulary: Vocabulary, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of each word until no pair has a piece; `word` numbers the word of each symbol, ascending."""
    done_symbols, done_places = [], []
    place = np.arange(len(symbols))
    word_of_place = word
    rank, piece = np.full(len(symbols), _NO_PAIR), np.zeros(len(symbols), np.int64)
    same = np.flatnonzero(word[1:] == word[:-1])
    rank[same], piece[same] = vocabulary.pairs(symbols[same], symbols[same + 1])
    while len(symbols):
        starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        sizes = np.diff(np.append(starts, len(word)))
        best = np.minimum.reduceat(rank, starts)
        alive = best < _NO_PAIR
        if not alive.all():
            over = ~np.repeat(alive, sizes)
            done_symbols.append(symbols[over])
            done_places.append(place[over])
            symbols, word, place, rank, piece = (x[~over] for x in (symbols, word, place, rank, piece))
            if not len(symbols):
                break
            sizes, best = sizes[alive], best[alive]
        hits = np.flatnonzero(rank == np.repeat(best, sizes))
        new_word = np.concatenate(([True], word[hits[1:]] != word[hits[:-1]]))
        # Of pairs that overlap, as in a row of equal symbols, every other one is merged.
        row_start = np.concatenate(([True], hits[1:] != hits[:-1] + 1)) | new_word
        order = np.arange(len(hits))
        in_row = order - np.maximum.accumulate(np.where(row_start, order, 0))
        hits = hits[(in_row % 2 == 0) & (new_word | vocabulary.repeatable[piece[hits]])]
        symbols[hits] = piece[hits]
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        now = hits - np.arange(len(hits))
        symbols, word, place, rank, piece = (x[keep] for x in (symbols, word, place, rank, piece))
        touched = np.concatenate((now, now[now > 0] - 1))
        rank[touched] = _NO_PAIR
        touched = touched[touched + 1 < len(word)]
        touched = touched[word[touched] == word[touched + 1]]
        rank[touched], piece[touched] = vocabulary.pairs(symbols[touched], symbols[touched + 1])
    if not done_symbols:
        return symbols, word
    places = np.concatenate(done_places)
    order = np.argsort(places)
    return np.concatenate(done_symbols)[order], word_of_place[places[order]]


def _with_bytes(vocabulary: Vocabulary, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spell characters that have no piece as their UTF-8 bytes."""
    odd = np.flatnonzero(symbols >= vocabulary.size)
    if not len(odd):
        return symbols, word
    codes = symbols[odd] - vocabulary.size
    lengths = np.ones(len(symbols), np.int64)
    lengths[odd] = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    spelled = np.frombuffer(codes.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
    out = np.repeat(symbols, lengths)
    out[np.repeat(symbols >= vocabulary.size, lengths)] = vocabulary.byte_ids[spelled]
    return out, np.repeat(word, lengths)


def encode(vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after another, each closed by the end id, and the texts' bounds among them."""
    n = len(bounds) - 1
    filled = np.diff(bounds) > 0
    # Spaces become the three bytes of their mark, and each text that isn't empty gets one in front.
    joined = b"".join((b" " if f else b"") + data[a:b].tobytes() for a, b, f in zip(bounds[:-1], bounds[1:], filled, strict=True))
    marked = np.frombuffer(joined.replace(_SPACE_BYTES, b" "), np.uint8)
    if len(marked) == len(joined):
        text_start = bounds[:-1] + np.cumsum(filled) - filled
    else:
        lengths = [len(data[a:b].tobytes().replace(_SPACE_BYTES, b" ")) + int(f) for a, b, f in zip(bounds[:-1], bounds[1:], filled, strict=True)]
        text_start = np.cumsum(lengths) - lengths
    if not len(marked):
        return np.full(n, vocabulary.end_id), np.arange(n + 1)
    space, line = marked == 32, marked == 10
    first = space.copy()
    first[1:] &= ~space[:-1]
    first |= line
    first[1:] |= line[:-1]
    first[text_start[filled]] = True
    start = np.flatnonzero(first)
    end = np.append(start[1:], len(marked))
    length = end - start
    example, which = distinct(hash_ranges(marked, start, end))
    letters = _gather(marked, start[example], length[example])
    codes = np.frombuffer(letters.tobytes().decode(errors="replace").encode("utf-32-le"), "<u4")
    word = np.repeat(np.arange(len(example)), length[example])[(letters & 0xC0) != 0x80]
    symbols = vocabulary.char_ids[np.where(codes == 32, ord(SPACE), codes)]
    ids, word = _with_bytes(vocabulary, *merge_words(vocabulary, symbols, word))
    word_start = np.searchsorted(word, np.arange(len(example) + 1))
    sizes = np.diff(word_start)[which]
    flat = _gather(ids, word_start[:-1][which], sizes)
    ids_before = np.concatenate(([0], np.cumsum(sizes)))
    ends = ids_before[np.searchsorted(start, np.append(text_start[1:], len(marked)))]
    return np.insert(flat, ends, vocabulary.end_id), np.concatenate(([0], ends + np.arange(1, n + 1)))


def decode(vocabulary: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """Texts of the given ids.  The space put in front is taken off; bytes that are not UTF-8 become U+FFFD."""
    start = vocabulary.piece_bounds[ids]
    length = vocabulary.piece_bounds[ids + 1] - start
    blob = _gather(vocabulary.piece_bytes, start, length).tobytes()
    cuts = np.concatenate(([0], np.cumsum(length)))[bounds]
    return [blob[a + (blob[a : a + 1] == b" " and b > a) : b].decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every text, closed by the end id (`ids`), and the text that they decode to (`decoded`).

    Null and empty texts have the end id alone and decode to an empty text.
    Texts are encoded whole, whatever their length; repeated rows alike; other columns are ignored.
    """
    vocabulary = Vocabulary.load(model_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column(1), _SLICE_BYTES):
                ids, id_bounds = encode(vocabulary, data, bounds)
                lists = pa.ListArray.from_arrays(pa.array(id_bounds, pa.int32()), pa.array(ids, pa.int32()))
                texts = pa.array(decode(vocabulary, ids, id_bounds), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), lists, texts], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
