"""Communities of a weighted graph: groups with more weight inside than chance would put there (modularity).

Nodes join the neighbouring community that gains most by it.  When none moves any
more, communities become the nodes of a smaller graph, and the same starts again
there, until nothing can be joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.session import stored

ROUNDS = 12
LEVELS = 8
#: A level is settled when two rounds move no larger share of its nodes.
FEW = 0.01


def _settle(edges: DataFrame, rounds: int) -> DataFrame:
    """(node, community) after moving nodes; `edges` holds each pair (a, b) once, loops included."""
    back = edges.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")
    # A loop adds twice to its node's degree.
    both = stored(edges.withColumn("weight", F.when(F.col("a") == F.col("b"), 2 * F.col("weight")).otherwise(F.col("weight"))).unionByName(back))
    now = stored(both.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree")).withColumn("community", F.col("node")))
    total, count = now.agg(F.sum("degree"), F.count("*")).first()
    across = both.where("a != b")
    still = 0
    for turn in range(rounds):
        sizes = now.groupBy("community").agg(F.sum("degree").alias("size"))
        links = across.join(now.select(F.col("node").alias("b"), "community"), "b").select(F.col("a").alias("node"), "community", "weight")
        options = links.unionByName(now.select("node", "community", F.lit(0.0).alias("weight"))).groupBy("node", "community").agg(F.sum("weight").alias("weight"))
        judged = options.join(sizes, "community").join(now.select("node", "degree", F.col("community").alias("own")), "node")
        stays = F.col("community") == F.col("own")
        gain = F.col("weight") - F.col("degree") * (F.col("size") - F.when(stays, F.col("degree")).otherwise(0)) / F.lit(total)
        best = judged.groupBy("node", "degree", "own").agg(F.min(F.struct(F.round(-gain, 9), ~stays, F.col("community").alias("to"))).alias("best"))
        # Half of the nodes move in a round, so neighbours can't swap communities for ever.
        moves = (F.pmod(F.xxhash64("node"), F.lit(2)) == turn % 2) & (F.col("best.to") != F.col("own"))
        now = stored(best.select("node", "degree", F.when(moves, F.col("best.to")).otherwise(F.col("own")).alias("community"), moves.alias("moved")))
        still = 0 if now.where("moved").count() > count * FEW else still + 1
        now = now.drop("moved")
        if still == 2:
            break
    return now.select("node", "community")


def weighted_communities(edges: DataFrame, rounds: int = ROUNDS, levels: int = LEVELS) -> DataFrame:
    """(node, community) of every node in `edges` (a, b, weight), each pair once and in any order.

    A community is named by one of its nodes.  Of equal gains the smallest name counts, so the result is always the same.
    """
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.col("weight").cast("double")))
    found = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("community", F.col("node"))
    for _ in range(levels):
        joined = _settle(edges, rounds)
        if not joined.where("node != community").limit(1).count():
            break
        names = joined.withColumnRenamed("community", "to")
        found = stored(found.join(names.withColumnRenamed("node", "community"), "community").select("node", F.col("to").alias("community")))
        a, b = (names.select(F.col("node").alias(end), F.col("to").alias(f"to_{end}")) for end in "ab")
        ends = edges.join(a, "a").join(b, "b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"), "weight")
        edges = stored(ends.groupBy("a", "b").agg(F.sum("weight").alias("weight")))
    return found
