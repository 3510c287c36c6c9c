"""Removal of passages that occurred before, byte for byte, anywhere in a corpus.

A byte goes if it lies in a string of `LENGTH` bytes that also starts earlier.

1. Every such string contains an anchor: a short run of bytes with the smallest
   hash around.  Anchors are few, and equal strings have equal ones.  If the
   whole surroundings of an anchor occurred before, all of it goes.
2. What remains are the edges of passages, where surroundings are equal in part.
   Their bytes are dealt into shards by anchor.  Each shard sorts its suffixes
   by Larsson and Sadakane's refinement, and common prefixes of neighbours
   (Kasai's rule) show which strings are equal.
3. A crowded anchor is spread over several shards.  Each hands on its different
   strings in order, and binary search finds those that another shard has earlier.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.flat import hash_ranges, keyed, mix, repeated, text_slices
from murmur.session import stored

LENGTH = 100
ANCHOR = 20
_BEFORE = LENGTH - ANCHOR  # an anchor starts at most so many bytes behind its string's start
_STEP = 20
#: Surroundings of anchors are dealt into buckets of about so many, small enough for a processor's cache.
BUCKET_REGIONS = 2_000
#: A bucket with more, because of a crowded anchor, is spread over several shards; one needs about 100 MB.
SHARD_REGIONS = 5_000
#: Bytes of a long text that are searched for anchors at a time.
PIECE_BYTES = 1 << 19


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of each `width` neighbouring values."""
    n = len(values)
    if n < width:
        return values[:0]
    fill = np.uint64(2**64 - 1) if pick is np.minimum else np.uint64(0)
    blocks = np.concatenate((values, np.full(-n % width, fill))).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[: n - width + 1], ahead[width - 1 : n])


def _anchors_of_piece(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    eight = np.ndarray((n - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    m = n - ANCHOR + 1
    grams = mix(eight[:m] + mix(eight[8 : 8 + m] + mix(eight[12 : 12 + m]))) | np.uint64(1)
    least = _sliding(grams, _BEFORE + 1, np.minimum)
    # Strings that reach over a text's end don't count.
    for end in bounds:
        least[max(end - LENGTH + 1, 0) : end] = 0
    padded = np.concatenate((np.zeros(_BEFORE, np.uint64), least, np.zeros(_BEFORE, np.uint64)))
    at = np.flatnonzero(_sliding(padded, _BEFORE + 1, np.maximum) == grams)
    return at, grams[at]


def find_anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all anchors of the texts.

    Long data are searched piece by piece; pieces overlap, so that every string lies in one of them.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for lo in range(0, len(data) - LENGTH + 1, PIECE_BYTES):
        piece = data[lo : lo + PIECE_BYTES + LENGTH - 1]
        ends = bounds[1:-1] - lo
        at, anchors = _anchors_of_piece(piece, ends[(ends > 0) & (ends < len(piece))])
        found.append((at + lo, anchors))
    at, anchors = map(np.concatenate, zip(*found, strict=True))
    at, once = np.unique(at, return_index=True)
    return at, anchors[once]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order.

    Suffixes are sorted by their first eight bytes, then groups of equal ones
    by the rank of what follows, twice as far each time (Larsson and Sadakane).
    """
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    key = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(key)
    new = np.concatenate((np.ones(min(n, 1), bool), key[order][1:] != key[order][:-1]))
    rank = np.zeros(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    reach = 8
    slots = np.flatnonzero(~new | ~np.append(new[1:], True))
    while len(slots):
        suffixes = order[slots]
        # Nothing follows the last suffixes, so of equal ones the shorter comes first.
        follows = np.where(suffixes + reach < n, rank[np.minimum(suffixes + reach, n - 1)], -suffixes)
        group = rank[suffixes]
        sorted_ = np.argsort(group * (2 * n + 1) + follows + n)
        suffixes, follows, group = suffixes[sorted_], follows[sorted_], group[sorted_]
        order[slots] = suffixes
        first_of_group = np.concatenate(([True], group[1:] != group[:-1]))
        new = first_of_group | np.concatenate(([True], follows[1:] != follows[:-1]))
        rank[suffixes] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))] + 1
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        reach *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix in `order` and the one before it.

    By Kasai's rule the length at the next byte is at least one less.  It is
    exactly that unless the bytes before both suffixes differ; only there are bytes compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (before <= 0) | (at == 0) | (text[at - 1] != text[before - 1])
    start = np.flatnonzero(fresh & (before >= 0))
    other = before[start]
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    eight = np.ndarray((n + 1,), "<u8", padded, strides=(1,))
    length = np.zeros(n, np.int64)
    todo = np.arange(len(start))
    run = 0
    while len(todo):
        a, b = start[todo] + run, other[todo] + run
        inside = np.maximum(a, b) < n
        todo, a, b = todo[inside], a[inside], b[inside]
        differ = eight[a] ^ eight[b]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        length[start[todo]] += np.minimum(equal, n - np.maximum(a, b))
        todo = todo[differ == 0]
        run += 8
    last = np.maximum.accumulate(np.where(fresh, at, 0))
    return np.maximum(length[last] - (at - last), 0)[order]


def _runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join strings that start next to one another: text, first start and last start of each run."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.concatenate((np.ones(min(len(doc), 1), bool), (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)))
    ends = np.append(np.flatnonzero(new)[1:], len(doc)) - 1 if len(doc) else np.zeros(0, np.int64)
    return doc[new], start[new], start[ends]


_FOUND = "id long, first long, last long, bucket long, part long, keys array<long>, ids array<long>, starts array<long>"


def _found(doc: np.ndarray, first: np.ndarray, last: np.ndarray, parts: list[tuple] = ()) -> pa.Table:
    """Rows of removed runs, then rows of strings that other shards have to look at."""
    none = [None] * len(doc)
    columns = [[*doc.tolist()], [*first.tolist()], [*last.tolist()], *([*none] for _ in range(5))]
    for part in parts:
        for column, value in zip(columns, (None, None, None, *part), strict=True):
            column.append(value)
    kinds = [pa.int64()] * 5 + [pa.list_(pa.int64())] * 3
    names = [c.split()[0] for c in _FOUND.split(", ")]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _parts_with_partner(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Bytes of all regions, and those that can hold an equal string: which, first byte and end of the part that can, its start in the text.

    Two equal strings have the same anchor, and agree in eighty bytes before and
    behind it taken together.  A region reaches on either side only as far as
    another one with the same anchor agrees with it, give or take a step.
    """
    regions = table["bytes"].combine_chunks()
    data = np.frombuffer(regions.buffers()[2], np.uint8)
    bounds = np.frombuffer(regions.buffers()[1], np.int32)[regions.offset : regions.offset + len(regions) + 1].astype(np.int64)
    start, end = bounds[:-1].copy(), bounds[1:].copy()
    if table["shards"][0].as_py() > 1:  # the partner may be in another shard
        return data, np.arange(len(start)), start, end, table["start"].to_numpy()
    at = start + table["offset"].to_numpy()
    anchor = table["anchor"].to_numpy().view(np.uint64)
    before, behind = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for length in range(_STEP, _BEFORE + 1, _STEP):
        for reach, first in ((before, at - length), (behind, at + ANCHOR)):
            inside = np.flatnonzero((first >= start) & (first + length <= end))
            agree = repeated(keyed(hash_ranges(data, first[inside], first[inside] + length), anchor[inside]))
            reach[inside[agree]] = length
    start = np.maximum(start, at - before - _STEP + 1)
    end = np.minimum(end, at + ANCHOR + behind + _STEP - 1)
    kept = np.flatnonzero(end - start >= LENGTH)
    return data, kept, start[kept], end[kept], (table["start"].to_numpy() + start - bounds[:-1])[kept]


def _search_shard(table: pa.Table) -> pa.Table:
    """Strings of one shard that start earlier in the same shard."""
    data, kept, first, end, start = _parts_with_partner(table)
    if not len(kept):
        return _found(*(np.zeros(0, np.int64) for _ in range(3)))
    size = end - first
    region = np.repeat(np.arange(len(size)), size)
    offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    text = data[first[region] + offset]
    order = suffix_array(text)
    equal = common_prefixes(text, order) >= LENGTH
    whole = offset[order] + LENGTH <= size[region[order]]
    string = np.cumsum(~equal)[whole]
    place = order[whole]

    # Ids and starts as one number each, so that the earliest string is the smallest.
    ids, doc = np.unique(table["id"].to_numpy()[kept], return_inverse=True)
    width = int((start + size).max())
    age = (doc * width + start)[region[place]] + offset[place]
    new = np.flatnonzero(np.concatenate(([True], string[1:] != string[:-1])))
    earliest = np.minimum.reduceat(age, new)
    later = age[age > np.repeat(earliest, np.diff(np.append(new, len(age))))]
    parts = []
    shards = table["shards"][0].as_py()
    if shards > 1:
        keys = hash_ranges(text, place[new], place[new] + LENGTH).view(np.int64)
        by_key = np.argsort(keys)
        keys, docs, starts = keys[by_key], ids[earliest[by_key] // width], earliest[by_key] % width
        cuts = np.searchsorted(keys, [-(2**63) + k * (2**64 // shards) for k in range(shards)])
        for k, (lo, hi) in enumerate(zip(cuts, np.append(cuts[1:], len(keys)), strict=True)):
            parts.append((table["bucket"][0].as_py(), k, keys[lo:hi].tolist(), docs[lo:hi].tolist(), starts[lo:hi].tolist()))
    return _found(*_runs(ids[later // width], later % width), parts)


def _merge_two(one: tuple, other: tuple, later: list[tuple]) -> tuple:
    """Join two shards' strings, ordered by key; of equal ones the earliest stays and the rest are added to `later`."""
    (keys, doc, start), (more, more_doc, more_start) = one, other
    at = np.searchsorted(keys, more)
    inside = np.minimum(at, max(len(keys) - 1, 0))
    equal = np.flatnonzero(keys[inside] == more) if len(keys) else np.zeros(0, np.int64)
    mine = at[equal]
    first = (doc[mine] < more_doc[equal]) | ((doc[mine] == more_doc[equal]) & (start[mine] < more_start[equal]))
    # Both shards may hold the very same place, as regions overlap.
    apart = (doc[mine] != more_doc[equal]) | (start[mine] != more_start[equal])
    later.append((np.where(first, more_doc[equal], doc[mine])[apart], np.where(first, more_start[equal], start[mine])[apart]))
    doc, start = doc.copy(), start.copy()
    doc[mine[~first]], start[mine[~first]] = more_doc[equal[~first]], more_start[equal[~first]]
    new = np.ones(len(more), bool)
    new[equal] = False
    return tuple(np.insert(a, at[new], b[new]) for a, b in ((keys, more), (doc, more_doc), (start, more_start)))


def _merge_shards(table: pa.Table) -> pa.Table:
    """Strings of each shard that another shard has earlier: shards are merged in pairs, by binary search in ordered strings."""
    shards = [tuple(np.array(table[c][k].as_py(), np.int64) for c in ("keys", "ids", "starts")) for k in range(table.num_rows)]
    later = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while len(shards) > 1:
        shards = [_merge_two(*shards[k : k + 2], later) if k + 1 < len(shards) else shards[k] for k in range(0, len(shards), 2)]
    return _found(*_runs(*map(np.concatenate, zip(*later, strict=True))))


def _later_copies(anchors: np.ndarray, around: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which anchors have the same surroundings as an earlier one among these."""
    later = np.zeros(len(anchors), bool)
    some = np.flatnonzero(repeated(keyed(around, anchors)))
    some = some[np.lexsort((at[some], ids[some], around[some], anchors[some]))]
    later[some[1:]] = (anchors[some[1:]] == anchors[some[:-1]]) & (around[some[1:]] == around[some[:-1]])
    return later


def _anchor_rows(rows: DataFrame) -> DataFrame:
    """(anchor, around, id, at, settled) of every anchor; `around` is a hash of its surroundings.

    An anchor is settled if the same batch of texts already holds an earlier
    copy of it.  Settled ones get a value of their own as `anchor`, so that a
    passage that occurs everywhere doesn't bring all its copies to one task.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = []
            for lo, hi, data, bounds in text_slices(batch.column(1)):
                at, anchors = find_anchors(data, bounds)
                text = np.searchsorted(bounds, at, side="right") - 1
                first = np.maximum(at - _BEFORE, bounds[text])
                last = np.minimum(at + LENGTH, bounds[text + 1])
                parts = [slice(k, k + PIECE_BYTES // LENGTH) for k in range(0, max(len(at), 1), PIECE_BYTES // LENGTH)]
                around = np.concatenate([hash_ranges(data, first[p], last[p]) for p in parts]) + (at - first).astype(np.uint64)
                found.append((anchors, around, ids[lo:hi][text], (at - bounds[text]).astype(np.int32)))
            if not found:
                continue
            anchors, around, docs, at = map(np.concatenate, zip(*found, strict=True))
            settled = _later_copies(anchors, around, docs, at)
            anchors = np.where(settled, keyed(at.astype(np.uint64), docs), anchors)
            columns = [anchors.view(np.int64), around.view(np.int64), docs, at, settled]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "around", "id", "at", "settled"])

    return rows.mapInArrow(work, "anchor long, around long, id long, at int, settled boolean")


def _edge_regions(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """(anchor, id, start, offset, bytes): the surroundings of the given anchors, which start at `offset` in them."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, anchors in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                data = text.as_buffer().to_pybytes()
                at = anchors.values.field("at").to_numpy()
                starts = np.maximum(at - _BEFORE, 0)
                parts = [data[a:b] for a, b in zip(starts.tolist(), (at + LENGTH).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [anchors.values.field("anchor"), pa.array([doc.as_py()] * len(at), pa.int64()), pa.array(starts, pa.int64()), pa.array(at - starts, pa.int64()), pa.array(parts, pa.binary())],
                    ["anchor", "id", "start", "offset", "bytes"],
                )

    wanted = edges.groupBy("id").agg(F.collect_list(F.struct("anchor", "at")).alias("anchors"))
    return rows.join(wanted, "id").select("id", "text", "anchors").mapInArrow(work, "anchor long, id long, start long, offset long, bytes binary")


def repeated_runs(rows: DataFrame) -> DataFrame:
    """(id, first, last): first and last start of runs of repeated strings in the texts of `rows` (id, text)."""
    anchors = _anchor_rows(rows)
    same = "partition by anchor, settled"
    judged = anchors.select(
        "*",
        F.expr(f"row_number() over ({same}, around order by id, at)").alias("place"),
        F.expr(f"min(around) over ({same})").alias("low"),
        F.expr(f"max(around) over ({same})").alias("high"),
    ).where("settled or place > 1 or low != high")
    judged = stored(judged.select("anchor", "id", "at", F.expr("settled or place > 1").alias("repeated")))
    whole = judged.where("repeated").select("id", (F.col("at") - _BEFORE).cast("long").alias("first"), F.col("at").cast("long").alias("last"))

    edges = judged.where("not repeated")
    buckets = max(1, edges.count() // BUCKET_REGIONS)
    regions = stored(_edge_regions(rows, edges).withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets))))
    shards = regions.groupBy("bucket").agg(F.ceil(F.count("*") / SHARD_REGIONS).alias("shards"))
    dealt = regions.join(F.broadcast(shards) if buckets < 100_000 else shards, "bucket")
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("id", "start"), F.col("shards")))
    found = stored(dealt.groupBy("bucket", "shard").applyInArrow(_search_shard, _FOUND))
    merged = found.where("bucket is not null").groupBy("bucket", "part").applyInArrow(_merge_shards, _FOUND)
    runs = found.where("bucket is null").unionByName(merged).select("id", "first", "last")
    return whole.unionByName(runs)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carried: Sequence[str] = ()) -> DataFrame:
    """For every row: `n_bytes`, the removed `spans` (start, end; in bytes, in order, apart) and the `kept` bytes.

    Texts are UTF-8.  A string counts as earlier in a text with a smaller id or
    further up in the same text, and strings are judged on the texts as given.
    Null texts are empty; texts under 100 bytes stay whole.  Ids must be unique integers.
    The columns named in `carried` are returned as they are, in a struct `row`.
    """
    row = F.struct(*map(F.col, carried)) if carried else F.lit(None).cast("boolean")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    runs = repeated_runs(rows).groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(lo, 500) for whole in batches for lo in range(0, whole.num_rows, 500)):
            sizes, spans, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_buffer().to_pybytes()
                sizes.append(len(data))
                own = []
                if found.is_valid:
                    first, last = (found.values.field(c).to_numpy() for c in ("first", "last"))
                    order = np.argsort(first)
                    start = np.maximum(first[order], 0)
                    end = np.maximum.accumulate(np.minimum(last[order] + LENGTH, len(data)))
                    new = np.concatenate(([True], start[1:] > end[:-1]))
                    ends = end[np.append(np.flatnonzero(new)[1:], len(end)) - 1]
                    own = list(zip(start[new].tolist(), ends.tolist(), strict=True))
                spans.append([{"start": a, "end": b} for a, b in own])
                edges = [0, *(x for span in own for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()), batch.column(3),
                ],
                ["id", "n_bytes", "spans", "kept", "row"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), row.alias("row"))
    joined = texts.join(runs, "id", "left").select("id", "text", "runs", "row")
    schema = f"id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary, row {joined.schema['row'].dataType.simpleString()}"
    return joined.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
