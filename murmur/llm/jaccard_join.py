"""Groups of near-duplicate texts by an exact Jaccard join on runs of words.

Two texts that are similar enough must share a run among the first few of each,
whatever order the runs are put in.  Runs that many texts contain come last.
Texts of equal size and equal first runs are one group, and only groups are
matched.  Matched groups are expanded to their members, and each pair's full
sets of runs are compared.

Texts that are already linked through others need no comparison.  So each
member of a matched list is first compared with the list's smallest id alone,
and only pairs from different components after that: a thousand copies with
small edits cost about a thousand comparisons, and no link between components is lost.
Of those pairs, most are ruled out by how few of their first runs they share.
Long lists are compared in blocks, which hand on only the pairs that remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.flat import keyed, mix, shingles, text_slices, words_of
from murmur.operators.components import connected_components
from murmur.session import stored
from murmur.sources import sized_broadcast

#: So many of the commonest runs, each in at least ten texts, are known to every task (8 bytes each) and come last.
MOST_COMMON = 1_000_000
#: Lists with more members are compared in blocks of about so many.
LONG_LIST = 50
BLOCK = 400
_COMMON = np.uint64(1 << 62)


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of the texts: each text's different runs and the text they are from."""
    for lo, hi, data, bounds in text_slices(texts):
        hashes, run_bounds = shingles(words_of(data, bounds, lower=True), size)
        hashes >>= np.uint64(2)
        owner = np.repeat(np.arange(hi - lo), np.diff(run_bounds))
        order = np.argsort(keyed(hashes, owner))
        same = keyed(hashes, owner)[order]
        once = np.sort(order[np.concatenate((np.ones(min(len(same), 1), bool), same[1:] != same[:-1]))])
        yield lo, hi, hashes[once], owner[once]


def _common_runs(rows: DataFrame, size: int) -> np.ndarray:
    """The commonest runs, from the rarer to the commonest.

    Tasks report runs that they met more than once.  The order of runs decides
    only how much has to be compared, never the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.sort(np.concatenate([np.zeros(0, np.uint64), *(h for _, _, h, _ in _sets(batch.column(1), size))]))
            starts = np.flatnonzero(np.concatenate((np.ones(min(len(found), 1), bool), found[1:] != found[:-1])))
            n = np.diff(np.append(starts, len(found)))
            again = n > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[starts[again]].view(np.int64)), pa.array(n[again])], ["run", "n"])

    counts = rows.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where("n >= 10")
    found = counts.orderBy(F.desc("n"), "run").limit(MOST_COMMON).toArrow()
    return found["run"].to_numpy()[np.lexsort((found["run"].to_numpy(), found["n"].to_numpy()))].view(np.uint64)


def _first_runs(rows: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """(id, n, same_set, same_start, start): set size, digests of the whole set and of size with first runs, and the first runs."""
    by_hash = np.argsort(common)
    common_sorted = common[by_hash]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, runs, owner in _sets(batch.column(1), size):
                n = np.bincount(owner, minlength=hi - lo)
                place = runs
                if len(common):
                    at = np.minimum(np.searchsorted(common_sorted, runs), len(common) - 1)
                    place = np.where(common_sorted[at] == runs, _COMMON + by_hash[at].astype(np.uint64), runs)
                order = np.argsort(place)
                order = order[np.argsort(owner[order], kind="stable")]
                first = np.cumsum(n) - n
                length = np.where(n > 0, _start_length(n, percent), 0)
                start = runs[order][np.arange(len(runs)) - np.repeat(first, n) < np.repeat(length, n)]
                bounds = np.concatenate(([0], np.cumsum(length)))
                digests = []
                for values, cuts in ((runs[order], np.append(first, len(runs))), (start, bounds)):
                    parts = np.zeros((hi - lo, 2), np.uint64)
                    filled = np.flatnonzero(n)
                    for k in range(2):
                        if len(filled):
                            parts[filled, k] = mix(np.add.reduceat(mix(values + np.uint64(k + 1)), cuts[:-1][filled]) + n[filled].astype(np.uint64))
                    digests.append(pa.array([p.tobytes() for p in parts], pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(lo, hi - lo),
                        pa.array(n),
                        *digests,
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(start.view(np.int64))),
                    ],
                    ["id", "n", "same_set", "same_start", "start"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"id {kind}, n long, same_set binary, same_start binary, start array<long>")


def _whole_sets(rows: DataFrame, size: int) -> DataFrame:
    """(id, runs): the set of runs of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, runs, owner in _sets(batch.column(1), size):
                bounds = np.searchsorted(owner, np.arange(hi - lo + 1))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(runs.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), lists], ["id", "runs"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"id {kind}, runs array<long>")


def _linked(pairs: DataFrame, rows: DataFrame, run_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough; only texts of these pairs are read again."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = stored(_whole_sets(rows.join(sized_broadcast(wanted), "id", "left_semi"), run_words))
    left = sets.select(F.col("id").alias("a"), F.col("runs").alias("a_runs"))
    right = sets.select(F.col("id").alias("b"), F.col("runs").alias("b_runs"))
    both = pairs.join(right, "b").join(left, "a")
    shared = F.size(F.array_intersect("a_runs", "b_runs"))
    union = F.size("a_runs") + F.size("b_runs") - shared
    return both.where(100 * shared >= percent * union).select("a", "b")


def _share(n, whole: int):
    """`n` divided by `whole`, rounded up; for columns and arrays."""
    return F.ceil(n / whole) if isinstance(n, Column) else -(-n // whole)


def _start_length(n, percent: int):
    """How many first runs of a set of `n` decide whether it can match another."""
    return n - _share(percent * n, 100) + 1


def _least_shared(a_n, b_n, percent: int, larger):
    """How many first runs two sets must share if they are similar enough.

    Past the first runs of whichever set's end earlier, only the rest of that set can be shared.
    """
    whole = _share(percent * (a_n + b_n), 100 + percent)
    return whole - larger(a_n - _start_length(a_n, percent), b_n - _start_length(b_n, percent))


def _may_match(pairs: DataFrame, starts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of `pairs` (a, b, a_n, b_n) that share enough of their first runs."""
    for side in "ba":
        pairs = pairs.join(starts.select(F.col("id").alias(side), F.col("start").alias(f"{side}_start")), side)
    need = _least_shared(F.col("a_n"), F.col("b_n"), percent, F.greatest)
    return pairs.where(F.size(F.array_intersect("a_start", "b_start")) >= need).select("a", "b")


def _pairs_of_block(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        ids, n = table["id"], table["n"].to_numpy()
        component = table["component"].to_numpy()
        starts = table["start"].combine_chunks()
        tokens = starts.flatten().to_numpy()
        owner = np.repeat(np.arange(len(n)), np.diff(starts.offsets.to_numpy()))
        order = np.argsort(tokens)
        tokens, owner = tokens[order], owner[order]
        new = np.concatenate(([True], tokens[1:] != tokens[:-1]))
        column = np.cumsum(new) - 1
        sizes = np.bincount(column)
        column = (np.cumsum(sizes > 1) - 1)[column][sizes[column] > 1]
        owner = owner[np.repeat(sizes > 1, sizes)]
        shared = np.zeros((len(n), len(n)), np.float32)
        step = 4096
        for lo in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            a, b = np.searchsorted(column, (lo, lo + step))
            has = np.zeros((len(n), step), np.float32)
            has[owner[a:b], column[a:b] - lo] = 1
            shared += has @ has.T
        a_n, b_n = n[:, None], n[None, :]
        close = np.minimum(a_n, b_n) * 100 >= np.maximum(a_n, b_n) * percent
        open_pair = np.triu(close & (component[:, None] != component[None, :]), 1)
        a, b = np.nonzero(open_pair & (shared >= _least_shared(a_n, b_n, percent, np.maximum)))
        one, other = ids.take(pa.array(a)), ids.take(pa.array(b))
        return pa.table({"a": pc.min_element_wise(one, other), "b": pc.max_element_wise(one, other)})

    return compare


def _open_pairs(members: DataFrame, starts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members (list, id, n, component) of the same list that may be similar and aren't yet linked."""
    sizes = members.groupBy("list").agg(F.count("*").alias("members"), F.count_distinct("component").alias("components"))
    members = members.join(sizes.where("components > 1").drop("components"), "list")
    short = members.where(F.col("members") <= LONG_LIST)
    one, other = (short.select("list", *(F.col(c).alias(f"{side}_{c}") for c in ("id", "n", "component"))) for side in "ab")
    close = F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent
    pairs = one.join(other, "list").where((F.col("a_id") < F.col("b_id")) & (F.col("a_component") != F.col("b_component")) & close)
    pairs = _may_match(pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"), "a_n", "b_n").distinct(), starts, percent)

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    long = members.where(F.col("members") > LONG_LIST).join(starts, "id").withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    long = long.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    long = long.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    kind = members.schema["id"].dataType.simpleString()
    found = long.groupBy("list", "low", "high").applyInArrow(_pairs_of_block(percent), f"a {kind}, b {kind}")
    return pairs.unionByName(found).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_words: int = 5, percent: int = 80) -> DataFrame:
    """Id, `n_shingles` and `component_id` (the smallest id reachable by links) of every row.

    Two texts are linked if at least `percent` % of the different runs of
    `run_words` words in either are in both.  A-Z count as a-z.  A text of
    fewer words is one run.  Null texts and texts without words have none and
    are linked to nothing.  Ids must be unique and not null.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(_first_runs(rows, run_words, percent, _common_runs(rows, run_words)))
    filled = signed.where("n > 0")
    # Equal sets count once, under their smallest id; sets with equal size and first runs are one group.
    sets = stored(filled.groupBy("same_start", "same_set").agg(F.min("id").alias("id"), F.first("n").alias("n")))
    groups = filled.groupBy("same_start").agg(F.min(F.struct("id", "start")).alias("g")).select(F.col("g.id").alias("group"), "same_start", "g.start")
    tokens = groups.select("group", F.explode("start").alias("token")).repartition("token")
    lists = tokens.groupBy("token").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.bit_xor(F.xxhash64("group")).alias("all"))
    # Many tokens have the same groups: one of them is enough.
    chosen = lists.where("n > 1").groupBy("n", "low", "all").agg(F.min("token").alias("token")).select("token")
    matched = stored(tokens.join(chosen, "token"))
    named = sets.groupBy("same_start").agg(F.min("id").alias("group"))
    crowded = sets.groupBy("same_start").agg(F.count("*").alias("n")).where("n > 1").select("same_start")
    within = sets.join(crowded, "same_start").select(F.xxhash64("same_start").alias("list"), "id", "n")
    across = matched.join(named, "group").join(sets, "same_start").select(F.col("token").alias("list"), "id", "n")
    members = stored(across.unionByName(within).distinct())

    starts = filled.select("id", "start").join(sets.select("id"), "id", "left_semi")
    close = F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent

    leaders = members.groupBy("list").agg(F.min(F.struct("id", "n")).alias("low"))
    stars = stored(
        members.join(leaders, "list")
        .select(F.col("low.id").alias("a"), F.col("id").alias("b"), F.col("low.n").alias("a_n"), F.col("n").alias("b_n"))
        .where((F.col("a") != F.col("b")) & close)
        .distinct()
    )
    links = stored(_linked(stored(_may_match(stars, starts, percent)), rows, run_words, percent))
    known = connected_components(links)
    placed = stored(members.join(known.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id")))
    rest = stored(_open_pairs(placed, starts, percent).join(stars, ["a", "b"], "left_anti"))
    links = stored(links.unionByName(_linked(rest, rows, run_words, percent)))

    final = connected_components(links).withColumnRenamed("node", "id")
    labels = sets.join(final, "id", "left").select("same_set", F.coalesce("component", "id").alias("component"))
    return (
        signed.select("id", "n", F.when(F.col("n") > 0, F.col("same_set")).alias("same_set"))
        .join(labels, "same_set", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )
