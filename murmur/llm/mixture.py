"""Mixing sources, languages and topics to target shares of the tokens.

The tokens of each combination of source, language and topic are raked: scaled
in turn so that each margin meets its targets, until all hold at once
(iterative proportional fitting).  A combination's scale is the number of times
that each of its documents is taken on average: some are taken several times,
others with a probability below 1.  So the sample meets all targets and has as
many tokens as the documents, both in expectation, however rare a combination is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.session import stored
from murmur.sources import sized_broadcast

NONE = "none"
#: Without targets, the tokens of each combination count to this power, which lifts rare ones.
LIFT = 0.7


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _to_one(amounts: np.ndarray) -> np.ndarray:
    return amounts / (amounts.sum() or 1.0)


def _scales(share: np.ndarray, place: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What each value's shares must be multiplied by to meet its target; 0 for values without shares."""
    sums = np.bincount(place, share, len(target))
    return np.divide(target, sums, out=np.zeros(len(target)), where=sums > 0)


def rake(
    share: np.ndarray, places: list[np.ndarray], targets: list[np.ndarray], tolerance: float = 1e-4, most_rounds: int = 1000
) -> np.ndarray:
    """Scale the shares of combinations so that every margin meets its targets.

    `places` has for each margin the value (a place in its targets) of every
    combination.  Targets may contradict one another.  Then raking goes round in
    circles, and scaling by the geometric mean of all margins' scales takes over:
    it leads to the shares whose margins have the smallest sum of divergences
    from their targets.
    """
    before = np.inf
    for _ in range(most_rounds):
        off = 0.0
        for place, target in zip(places, targets, strict=True):
            scales = _scales(share, place, target)
            share = share * scales[place]
            off = max(off, np.abs(scales - 1).max(where=scales > 0, initial=0.0))
        if off <= tolerance:
            return share
        if off > 0.999 * before:
            break
        before = off
    for _ in range(most_rounds):
        scale = np.prod([_scales(share, place, target)[place] for place, target in zip(places, targets, strict=True)], axis=0)
        last, share = share, share * scale ** (1 / len(places))
        if np.abs(share - last).sum() <= tolerance / 1000:
            break
    return share / (share.sum() or 1.0)


def mix_sources(
    docs: DataFrame,
    margins: list[str],
    targets: dict[str, DataFrame] | None = None,
    id_col: str = "doc_id",
    tokens_col: str = "tokens",
    seed: int = 0,
) -> DataFrame:
    """Id, `tokens`, `weight` (1 on average over tokens), `copies` and `deviation` for every row of `docs`.

    `copies` says how often the sample has the document: the whole part of its
    weight, and once more with the rest as probability.

    `targets` has a table (margin, target) for some or all margins.  In the others
    rare values are lifted moderately, as far as the given targets leave room.  If
    the targets contradict one another, the sample comes as close as it can:
    `deviation`, the same in every row, has for each margin the part of the tokens
    that the targets want at other values, among them values that no document has.
    The combinations, not the documents, must fit in the driver's memory.  Nulls in a margin count as the value "none".  Documents
    without tokens (0 or null) are taken like others of their combination, and
    never if the whole combination has no tokens.  The draw is a hash of id and
    seed: rows with the same id and combination are taken equally often, and
    every run takes the same ones.
    """
    named = [F.coalesce(F.col(m).cast("string"), F.lit(NONE)).alias(f"m{k}") for k, m in enumerate(margins)]
    columns = [f"m{k}" for k in range(len(margins))]
    rows = stored(docs.select(F.col(id_col).alias("id"), *named, F.coalesce(F.col(tokens_col), F.lit(0)).cast("long").alias("tokens")))
    cells = rows.groupBy(*columns).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").toArrow()
    cells = cells.sort_by([(column, "ascending") for column in columns]).combine_chunks()
    tokens = cells["tokens"].to_numpy().astype(float)
    coded = [pa.array(cells[column].to_pylist(), pa.string()).dictionary_encode() for column in columns]
    places = [c.indices.to_numpy() for c in coded]
    # Targets of all values in the table of a margin: first those that documents have, then the sum of the others.
    wanted: list[np.ndarray | None] = [None] * len(margins)
    for k, margin in enumerate(margins):
        if targets and targets.get(margin) is not None:
            given = dict(targets[margin].select(F.col(margin).cast("string"), F.col("target").cast("double")).collect())
            met = [given.pop(value, 0.0) for value in coded[k].dictionary.to_pylist()]
            wanted[k] = _to_one(np.array([*met, sum(given.values())]))
    # The margins of one table agree with one another, also where a source has only one language.
    lifted = _to_one(tokens**LIFT)
    own = [k for k, w in enumerate(wanted) if w is not None]
    if own:
        lifted = rake(lifted, [places[k] for k in own], [_to_one(wanted[k][:-1]) for k in own])
    wanted = [np.append(np.bincount(places[k], lifted, len(coded[k].dictionary)), 0.0) if w is None else w for k, w in enumerate(wanted)]
    share = rake(_to_one(tokens), places, [_to_one(w[:-1]) for w in wanted])
    sums = [np.append(np.bincount(place, share, len(w) - 1), 0.0) for place, w in zip(places, wanted, strict=True)]
    apart = F.struct(*[F.lit(float(np.abs(s - w).sum() / 2)).alias(m) for m, s, w in zip(margins, sums, wanted, strict=True)])
    weighed = cells.drop_columns("tokens").append_column("weight", pa.array(share * tokens.sum() / tokens))
    weights = sized_broadcast(stored(docs.sparkSession.createDataFrame(weighed, ", ".join([*[f"{c} string" for c in columns], "weight double"]))))
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    found = rows.join(weights, columns, "left").select(F.col("id"), "tokens", F.coalesce("weight", F.lit(0.0)).alias("weight"), draw.alias("draw"))
    whole = F.floor("weight")
    copies = whole + (F.col("draw") < F.col("weight") - whole).cast("long")
    return found.select(F.col("id").alias(id_col), "tokens", "weight", copies.alias("copies"), apart.alias("deviation"))
