"""Connected components of a graph too large for one machine.

Every round links each node's neighbours to the smallest of them (first the
larger neighbours, then the smaller ones), so distances shrink by about half
and a long chain takes few rounds.  It ends when a round changes nothing: every
node then hangs directly on its component's smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.session import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that isn't its component's smallest; `edges` are pairs (a, b) in any order.

    Nodes are of any type that has an order.  Repeated edges, loops and edges
    with a null end are ignored.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(edges.where("a != b").select(larger, smaller).distinct())
    state = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        parent = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(parent, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(moved.unionByName(parent.withColumnRenamed("low", "b")).distinct())
        before, state = state, _state(now)
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
