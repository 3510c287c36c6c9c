"""Repair of conversations that lost turns, repeat them, or have wrong roles.

A sound conversation is empty, or an optional system message followed by pairs
of a user's and an assistant's message.  `audit_conversations` finds the
cheapest edits that make a conversation sound, and `repaired_messages` applies them.

Edits are written as letters: D deletes a message, I inserts an empty one, K
keeps one, R changes its role.  Of equally cheap audits the first in ASCII order
is taken.  The search runs over nodes (message, what came last):

1. Costs to the end of every conversation by dynamic programming.  A message's
   step is a 4 x 4 matrix of costs, and matrices are joined over 1, 2, 4, ... messages.
2. Nodes on cheapest paths are ranked by the first 1, 2, 4, ... letters of their
   audits, while the pointers to the node behind those letters double with them.
3. Starts of equal rank have equal audits.  One path of each rank is read off the pointers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from murmur.session import stored

SPACES = " \t\n\v\f\r"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
EDITS = b"DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
#: Messages that are searched together; a longer conversation is searched in blocks of as many.
BLOCK_MESSAGES = 1 << 15

# What came last: nothing, a system's, a user's or an assistant's message.
_INITIALS = "sua"
_WANTED = np.array([2, 2, 3, 2])  # what an inserted message or a new role makes of each
_FAR = 1 << 28
#: Cost of ending after each: nothing and an assistant's message are ends, others lack messages.
_ENDS = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])


def _arcs() -> tuple[np.ndarray, np.ndarray]:
    """For each edit (D, I, K, R), kind of message (4 * fault + initial) and state: the next state, and the cost."""
    state = np.arange(4)
    to, cost = np.zeros((4, 16, 4), np.int64), np.full((4, 16, 4), _FAR)
    to[0], cost[0] = state, DELETE_COST
    to[1], cost[1] = _WANTED, INSERT_COST
    for kind in range(16):
        fault, initial = divmod(kind, 4)
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        to[2, kind] = min(initial + 1, 3)
        to[3, kind] = _WANTED
        if fault in (SOUND, TRUNCATED):
            fits = [state == 0, state != 2, state == 2, np.zeros(4, bool)][initial]
            cost[2, kind] = np.where(fits, extra, _FAR)
            cost[3, kind] = REROLE_COST + extra
    return to, cost


_TO, _COST = _arcs()


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Costs of two steps after one another."""
    return np.minimum((a[..., :, :, None] + b[..., None, :, :]).min(axis=-2), _FAR)


def _steps() -> np.ndarray:
    """Cost of passing each kind of message, from state to state, with insertions before it."""
    insert = np.full((4, 4), _FAR)
    insert[np.arange(4), np.arange(4)] = 0
    insert[np.arange(4), _WANTED] = INSERT_COST
    passing = np.full((16, 4, 4), _FAR)
    for edit in (0, 2, 3):
        for state in range(4):
            at = (np.arange(16), state, _TO[edit, :, state])
            passing[at] = np.minimum(passing[at], _COST[edit, :, state])
    return _joined(_joined(insert, insert), passing)


_PASS = _steps()


def costs_to_end(kinds: np.ndarray, lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least cost from before each message, and each state, to its conversation's end, where `ends` are the costs."""
    stop = np.repeat(np.cumsum(lengths), lengths)
    at = np.arange(len(kinds))
    span = _PASS[kinds]
    reach = 1
    while len(more := np.flatnonzero(at + reach < stop)):
        span[more] = _joined(span[more], span[more + reach])
        reach *= 2
    return (span + np.repeat(ends, lengths, axis=0)[:, None, :]).min(axis=2)


def least_audits(kinds: np.ndarray, lengths: np.ndarray, start: np.ndarray, ends: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Cheapest and then least edits from the `start` state to the end of every conversation, and the state there."""
    count, total = len(lengths), int(lengths.sum())
    # Nodes are numbered 4 * place + state; each conversation has a place behind its last message.
    first = np.cumsum(lengths + 1) - lengths - 1
    last = first + lengths
    place = np.arange(total) + np.repeat(np.arange(count), lengths)
    cost = np.empty((total + count, 4), np.int64)
    cost[place], cost[last] = costs_to_end(kinds, lengths, ends), ends
    cost = cost.ravel()
    letter, jump = np.zeros(len(cost), np.int64), np.arange(len(cost))
    for edit in (3, 2, 1, 0):  # edits are in ASCII order, so the least cheapest one stays
        for state in range(4):
            node = 4 * place + state
            target = 4 * (place + (edit != 1)) + _TO[edit, kinds, state]
            cheapest = cost[node] == cost[target] + _COST[edit, kinds, state]
            letter[node[cheapest]], jump[node[cheapest]] = EDITS[edit], target[cheapest]
    starts = 4 * first + start
    rank, jumps = letter, [jump]
    while (letter[jumps[-1][starts]] > 0).any():
        jump = jumps[-1]
        rank = np.unique(rank * len(cost) + rank[jump] if len(jumps) > 1 else rank * 256 + letter[jump], return_inverse=True)[1]
        jumps.append(jump[jump])
    _, chosen, which = np.unique(rank[starts], return_index=True, return_inverse=True)
    path = starts[chosen][:, None]
    for jump in jumps:
        path = np.concatenate((path, jump[path]), axis=1)
    found = [row.tobytes().rstrip(b"\0") for row in letter[path].astype(np.uint8)]
    return [found[k] for k in which], jumps[-1][starts] % 4


def audit_long(kinds: np.ndarray) -> tuple[bytes, int]:
    """Audit and cost of one long conversation: costs block by block from its end, then the path from its start."""
    cuts = list(range(0, len(kinds), BLOCK_MESSAGES))
    ends = [_ENDS]
    for lo in reversed(cuts):
        block = kinds[lo : lo + BLOCK_MESSAGES]
        ends.append(costs_to_end(block, np.array([len(block)]), ends[-1][None])[0])
    cost = int(ends.pop()[0])
    state, parts = np.zeros(1, np.int64), []
    for lo in cuts:
        block = kinds[lo : lo + BLOCK_MESSAGES]
        found, state = least_audits(block, np.array([len(block)]), state, ends.pop()[None])
        parts += found
    return b"".join(parts) + b"I" * int(_ENDS[state[0]] // INSERT_COST), cost


def audits(kinds: np.ndarray, lengths: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Audit and cost of every conversation; `kinds` (4 * fault + initial) lie one after another."""
    first = np.cumsum(lengths) - lengths
    found, cost = [""] * len(lengths), np.zeros(len(lengths), np.int64)
    # Conversations of about the same length share their doubling rounds.
    size = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    for power in np.unique(size[lengths > 0]):
        alike = np.flatnonzero((size == power) & (lengths > 0))
        if 1 << power > BLOCK_MESSAGES:
            for k in alike:
                audit, cost[k] = audit_long(kinds[first[k] : first[k] + lengths[k]])
                found[k] = audit.decode()
            continue
        many = BLOCK_MESSAGES >> power
        for lo in range(0, len(alike), many):
            some = alike[lo : lo + many]
            n = lengths[some]
            begins = np.cumsum(n) - n
            mine = kinds[np.repeat(first[some] - begins, n) + np.arange(n.sum())]
            ends = np.tile(_ENDS, (len(some), 1))
            cost[some] = costs_to_end(mine, n, ends)[begins, 0]
            letters, state = least_audits(mine, n, np.zeros(len(some), np.int64), ends)
            for k, audit, q in zip(some, letters, state, strict=True):
                found[k] = audit.decode() + "I" * int(_ENDS[q] // INSERT_COST)
    return found, cost


def _sorting() -> list[Column]:
    """Messages by turn, those without one first; messages of one turn by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("begin"), F.col("digest")]


def _messages(rows: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return rows.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"),
        F.substring(text, 1, 32).alias("begin"), F.unhex(F.md5(text)).alias("digest"),
    )


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_NAMES = [c.split()[0] for c in _REPORT.split(", ")]


def audit_conversations(rows: DataFrame) -> DataFrame:
    """What is wrong with every conversation of `rows` (conv_id, turn, role, text; others are ignored), and its cheapest repair.

    Messages are taken by turn.  A message's first fault counts: `blank` (no
    word), `duplicate` (role and text occurred before), `truncated` (its last
    word doesn't end in ``.``, ``!`` or ``?``).  Blank and duplicate messages
    have to be deleted; a truncated one adds 1 to the `cost` unless it is deleted.
    `gaps` counts missing turns, `illegal` neighbours whose roles don't follow one another.

    Null roles and texts are empty, and null turns come first.  Messages of
    the same turn are taken by role and text.  An empty table gives an empty result.
    Texts stay where they are: of each message a task holds nine bytes, less
    than the audit it returns takes, so one conversation may hold most of all rows.
    """
    messages = _messages(rows)
    kind = messages.schema["conv_id"].dataType.simpleString()
    worded = F.rtrim(F.col("text"), F.lit(SPACES))
    narrow = messages.select(
        "conv_id", "turn", "role", "begin", "digest",
        F.when(worded == "", BLANK).when(F.right(worded, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED).alias("fault"),
    ).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(again & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    initial = F.pmod(F.instr(F.lit(_INITIALS), F.rpad(F.col("role"), 1, "-").substr(1, 1)) + 3, F.lit(4))
    coded = narrow.withColumn("kind", (4 * fault + initial).cast("int"))
    coded = coded.sortWithinPartitions("conv_id", *_sorting(), "kind")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = pc.run_end_encode(batch.column(0)).run_ends.to_pylist()
            begin = ends[-2] if len(ends) > 1 else 0  # of the last conversation, which may go on
            if held and (begin or held[-1].column(0)[0] != batch.column(0)[0]):
                yield _report([*held, batch.slice(0, begin)])
                held = []
            elif begin:
                yield _report([batch.slice(0, begin)])
            held.append(batch.slice(begin))
        if held:
            yield _report(held)

    return coded.select("conv_id", "turn", "kind").mapInArrow(work, f"conv_id {kind}, {_REPORT}")


def _report(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Report on complete conversations, whose messages lie in order."""
    table = pa.Table.from_batches(batches).combine_chunks()
    ids = pc.run_end_encode(table["conv_id"].chunk(0))
    stop = ids.run_ends.to_numpy().astype(np.int64)
    first = np.concatenate(([0], stop[:-1]))
    lengths = stop - first
    fault, initial = np.divmod(table["kind"].to_numpy().astype(np.int64), 4)
    total = lambda flags: np.add.reduceat(flags.astype(np.int64), first)

    known = pc.is_valid(table["turn"]).to_numpy()
    turn = pc.fill_null(table["turn"], 0).to_numpy()
    begins = np.zeros(len(turn), bool)
    begins[first] = True
    # Turns are in order, those that are null first.
    new = known & (begins | ~np.roll(known, 1) | (turn != np.roll(turn, 1)))
    some = total(known) > 0
    lowest = turn[np.minimum(stop - total(known), len(turn) - 1)]
    gaps = np.where(some, turn[stop - 1] - lowest + 1 - total(new), 0)
    before = np.roll(initial, 1)
    follows = ((before != 1) & (before != 3) & (initial == 1)) | ((before == 1) & (initial == 2))
    found, cost = audits(4 * fault + initial, lengths)
    counts = [gaps, total(fault == BLANK), total(fault == DUPLICATE), total(fault == TRUNCATED), total(~begins & ~follows), cost]
    return pa.RecordBatch.from_arrays([ids.values, *(pa.array(c, pa.int64()) for c in counts), pa.array(found, pa.string())], ["conv_id", *_NAMES])


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Messages after repair, from rows (conversation, audit, role, text) of which each conversation's first holds the audit."""
    conv, edits, place, last = None, iter(""), 0, ""
    for message in chain(rows, [(None, "", None, None)]):
        start = message[1] is not None
        for edit in edits:
            if edit == "D":
                break
            role, text = message[2:]
            if edit != "K":
                role = "assistant" if last == "u" else "user"
            if edit == "I":
                text = ""
            yield conv, place, edit, role, text
            place, last = place + 1, role[0]
            if edit != "I":
                break
        if start:
            conv, edits, place, last = message[0], iter(message[1]), 0, ""


def repaired_messages(rows: DataFrame, audited: DataFrame) -> DataFrame:
    """The messages of sound conversations: (conv_id, place, edit, role, text), as `audited` says of `rows`.

    `place` counts from 0.  Messages of a conversation lie together and in order
    within a partition.  Texts pass through a task one after another.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    heads = audited.select("conv_id", F.col("audit").alias("audit"))
    every = _messages(rows).withColumn("audit", F.lit(None).cast("string")).unionByName(heads, allowMissingColumns=True)
    every = every.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_sorting())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _edited(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        while part := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names)

    schema = f"conv_id {kind}, place long, edit string, role string, text string"
    names = ["conv_id", "place", "edit", "role", "text"]
    types = [to_arrow_type(rows.schema["conv_id"].dataType), pa.int64(), pa.string(), pa.string(), pa.string()]
    return every.select("conv_id", "audit", "role", "text").mapInArrow(work, schema)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of conversations whose messages lie together and in order."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            ids, sums = [], []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest is not None and conv == now:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        ids.append(now)
                        sums.append(digest.hexdigest())
                    now, digest = conv, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(sums, pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], batch.column(0).type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    kind = messages.schema["conv_id"].dataType.simpleString()
    return messages.select("conv_id", "role", "text").mapInArrow(work, f"conv_id {kind}, sha256 string")


def repair_report(rows: DataFrame) -> DataFrame:
    """The report of `audit_conversations`, and `repaired_sha256`: the digest of each conversation after repair."""
    audited = stored(audit_conversations(rows))
    digests = conversation_digests(repaired_messages(rows, audited))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return audited.join(digests, "conv_id", "left").select(*audited.columns, F.coalesce("sha256", nothing).alias("repaired_sha256"))
