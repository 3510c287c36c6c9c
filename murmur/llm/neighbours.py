"""Nearest neighbours by inner product, through pruned graphs over shards of the vectors.

Different vectors are dealt into shards, and each shard gets a directed graph.
A vector is linked by searching the graph built so far: what the search meets on
its way are the candidates, and pruning keeps near ones that don't lie behind one
another.  A query walks every shard's graph with a beam of the best nodes found.

Largest inner product means least distance once every vector gets one more entry
that brings all of a shard to the same length, so the graphs work with distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.whitening import common_width
from murmur.session import stored

#: Different vectors in a shard: what one task links in its memory.
SHARD_VECTORS = 10_000
#: Queries that walk a shard's graph in one task.
QUERY_BLOCK = 20_000
#: Links that pruning leaves.  A node may get twice as many from others before it is pruned again.
LINKS = 32
BUILD_BEAM, SEARCH_BEAM = 48, 96
#: A candidate is dropped if a kept one is this many times nearer to it than the vector itself.
SLACK = 1.2
_BATCH = 512
_FAR = np.float32(np.inf)


def _distances(points: np.ndarray, which: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances, halved, of rows of `points` (several for each row of `to`); all are of one length, and -1 stands for none."""
    return np.where(which < 0, _FAR, _apart(points[which], to))


def _apart(places: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.maximum((to * to).sum(axis=1, keepdims=True) - np.matmul(places, to[:, :, None])[:, :, 0], 0)


def beam_search(points: np.ndarray, links: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the nodes of its final beam, nearest first, and all nodes the search went through; -1 stands for none."""
    n = len(queries)
    every = np.arange(n)
    nodes = np.full((n, beam), -1)
    nodes[:, 0] = entry
    far = np.full((n, beam), _FAR)
    far[:, 0] = _distances(points, nodes[:, :1], queries)[:, 0]
    open_ = nodes >= 0
    met = np.zeros((n, len(points)), bool)
    met[:, entry] = True
    passed = []
    while len(active := every[open_.any(axis=1)]):
        best = np.where(open_[active], far[active], _FAR).argmin(axis=1)
        now = nodes[active, best]
        open_[active, best] = False
        step = np.full(n, -1)
        step[active] = now
        passed.append(step)
        ahead = links[now]
        fresh = (ahead >= 0) & ~met[active[:, None], ahead]
        met[active[:, None], np.where(fresh, ahead, now[:, None])] = True
        ahead = np.where(fresh, ahead, -1)
        all_nodes = np.concatenate((nodes[active], ahead), axis=1)
        all_far = np.concatenate((far[active], _distances(points, ahead, queries[active])), axis=1)
        all_open = np.concatenate((open_[active], fresh), axis=1)
        keep = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        nodes[active], far[active], open_[active] = (np.take_along_axis(a, keep, axis=1) for a in (all_nodes, all_far, all_open))
    return nodes, np.stack(passed, axis=1)


def prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to `LINKS` links for each owner: again and again the nearest candidate, without those that lie behind it."""
    far = _distances(points, np.where(candidates == owners[:, None], -1, candidates), points[owners])
    order = np.argsort(far, axis=1, kind="stable")
    candidates, far = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(far, order, axis=1)
    places = points[candidates]
    links = np.full((len(owners), 2 * LINKS), -1)
    every = np.arange(len(owners))
    for k in range(LINKS):
        best = (far < _FAR).argmax(axis=1)
        some = far[every, best] < _FAR
        if not some.any():
            break
        links[some, k] = candidates[some, best[some]]
        far[SLACK**2 * _apart(places, places[every, best]) <= far] = _FAR
        far[every, best] = _FAR
    return links


def build_graph(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Links of every point, and the point where searches enter: the one nearest to the middle."""
    n = len(points)
    entry = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(seed).permutation(n)
    order = np.concatenate(([entry], order[order != entry]))
    links = np.full((n, 2 * LINKS), -1)
    lo = 1
    while lo < n:
        # Batches double, so that most points find a graph that is nearly whole.
        new = order[lo : lo + min(lo, _BATCH)]
        passed = beam_search(points, links, entry, points[new], BUILD_BEAM)[1]
        links[new] = prune(points, new, np.concatenate((passed, np.tile(new[:LINKS], (len(new), 1))), axis=1))
        _link_back(points, links, new)
        lo += len(new)
    return links, entry


def _link_back(points: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Link the targets of new points to these; a target with too many links is pruned again."""
    target, source = links[new].ravel(), np.repeat(new, links.shape[1])
    target, source = target[target >= 0], source[target >= 0]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    owners, first, count = np.unique(target, return_index=True, return_counts=True)
    taken = (links[owners] >= 0).sum(axis=1)
    fits = taken + count <= links.shape[1]
    place = np.arange(len(target)) - np.repeat(first - taken, count)
    free = np.repeat(fits, count)
    links[target[free], place[free]] = source[free]
    # Full targets of about as many sources are worked on together, so that a hub doesn't widen the others' rows.
    for width in np.unique(1 << np.ceil(np.log2(count[~fits])).astype(int)):
        alike = np.flatnonzero(~fits & (count <= width) & (count > width // 2))
        for lo in range(0, len(alike), _BATCH):
            some = alike[lo : lo + _BATCH]
            at = first[some][:, None] + np.arange(width)
            back = np.where(np.arange(width) < count[some][:, None], source[np.minimum(at, len(source) - 1)], -1)
            links[owners[some]] = prune(points, owners[some], np.concatenate((links[owners[some]], back), axis=1))


def _even_length(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more entry that gives all the length of the longest."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    last = np.sqrt(np.maximum(squares.max() - squares, 0))
    return np.concatenate((vectors, last[:, None]), axis=1).astype(np.float32)


def _array(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) of the rows that can be searched: not null, not zero, without null or infinite entries, and as long as most."""
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))) & F.exists(vector, lambda c: c != 0)
    usable = vectors.where(vector.isNotNull() & sound)
    return usable.where(F.size(vector_col) == common_width(usable, vector_col)).select(F.col(id_col).cast("long").alias("id"), vector.cast("array<double>").alias("vector"))


def build_index(rows: DataFrame, results: int = 20) -> DataFrame:
    """Index of `rows` (id, vector): every different vector with its shard, node number, links, and whether searches enter there.

    A vector keeps the `results` + 1 smallest of its ids, as no further copy of it can be a result.
    """
    by_id = Window.partitionBy("vector").orderBy("id")
    # Spark limits each group before the shuffle, so copies of one vector don't meet in one task.
    few = rows.withColumn("_nth", F.row_number().over(by_id)).where(F.col("_nth") <= results + 1)
    different = stored(few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-different.count() // SHARD_VECTORS))

    def build(table: pa.Table) -> pa.Table:
        links, entry = build_graph(_even_length(_array(table["vector"])))
        is_entry = np.arange(len(links)) == entry
        kinds = [("node", pa.array(np.arange(len(links)))), ("links", pa.array(list(links), pa.list_(pa.int64()))), ("enter", pa.array(is_entry))]
        for name, column in kinds:
            table = table.append_column(name, column)
        return table

    dealt = different.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    return stored(dealt.groupBy("shard").applyInArrow(build, "vector array<double>, ids array<long>, shard long, node long, links array<long>, enter boolean"))


def _search(index: pa.Table, queries: pa.Table, results: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For blocks of queries: query id, neighbour's id and inner product of the best nodes of one shard."""
    index = index.sort_by("node")
    vectors, links = _array(index["vector"]), _array(index["links"])
    points, entry = _even_length(vectors), int(np.flatnonzero(index["enter"].to_numpy())[0])
    ids = index["ids"].combine_chunks()
    bounds, ids = ids.offsets.to_numpy(), ids.values.to_numpy()
    for lo in range(0, queries.num_rows, _BATCH):
        part = queries.slice(lo, _BATCH)
        asked, own = _array(part["vector"]), part["id"].to_numpy()
        # A query's length doesn't change the order; that of the points lets the search see small differences.
        scale = np.linalg.norm(points[0]) / np.linalg.norm(asked, axis=1, keepdims=True)
        walkers = np.concatenate((asked * scale, np.zeros((len(asked), 1))), axis=1).astype(np.float32)
        nodes = beam_search(points, links, entry, walkers, max(SEARCH_BEAM, 2 * results))[0]
        query, place = np.nonzero(nodes >= 0)
        node = nodes[query, place]
        score = (asked[query] * vectors[node]).sum(axis=1)
        copies = bounds[node + 1] - bounds[node]
        at = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies - bounds[node], copies)
        query, score, found = np.repeat(query, copies), np.repeat(score, copies), ids[at]
        other = own[query] != found
        query, score, found = query[other], score[other], found[other]
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        nth = np.arange(len(query)) - np.searchsorted(query, query)
        best = nth < results
        yield own[query[best]], found[best], score[best]


def search_index(index: DataFrame, queries: DataFrame, results: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the rows with the largest inner product found for each of `queries` (id, vector), itself excepted.

    Equal scores are ordered by id.  Every query walks the graph of every shard,
    in blocks of queries.  Queries must be as wide as the indexed vectors.
    """
    shards = index.agg(F.max("shard")).first()[0]
    schema = "query_id long, vec_id long, score double"
    if shards is None:
        return index.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards))))
    walked = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def work(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(_search(left, right, results)) if left.num_rows and right.num_rows else []
        columns = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    found = walked.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(work, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= results).select("query_id", "rank", "vec_id", "score")
