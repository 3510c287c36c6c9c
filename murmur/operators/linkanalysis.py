"""Link analysis over user-to-user links: rank, components, reachability.

All three are iterative DataFrame jobs.  Each step is one join of the
links with the per-user state and one aggregation by user, and it reads
the previous state only once, so a block of steps is a single plan that
grows linearly.  After every block the state is checkpointed (reliably, to
the shared checkpoint folder) and the driver reads one number: how much
the block changed.  A lost executor recomputes at most one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.components import connected_components
from murmur.operators.graph import mention_names
from murmur.session import stored

STEPS_PER_BLOCK = 10
# Scores that change by a smaller share than this have settled, whatever their size.
SETTLED = 1e-12
#: Base-2 logarithm of the registers of a sketch of users: a standard error of 1.2 %.
REACH_SKETCH = 13


def user_links(t: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (src, dst) links: author to reply target and to each mentioned user.

    Both ends must be users and a user never links to itself.
    """
    names = users.select(F.col("userid").alias("src"))
    targets = t.join(names.withColumnRenamed("src", "user_id"), "user_id", "left_semi").select(
        F.col("user_id").alias("src"),
        F.explode(F.array_union(F.array("reply_to"), mention_names(F.col("mentions")))).alias("dst"),
    )
    return (
        targets.where(F.col("src") != F.col("dst"))
        .join(names.withColumnRenamed("src", "dst"), "dst", "left_semi")
        .select("src", "dst")
        .distinct()
    )


def _with_self_rows(users: DataFrame, edges: DataFrame, value: str, self_value) -> DataFrame:
    """Edges plus one (u, u) row per user, so every user keeps a row after a step."""
    selves = users.select(F.col("userid").alias("src"), F.col("userid").alias("dst"), F.lit(self_value).alias(value))
    return edges.select("src", "dst", value).unionByName(selves)


def pagerank(
    users: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-8,
) -> DataFrame:
    """(userid, score) solving score = (1-d)/N + d * (incoming share + dangling mass / N).

    With uniform teleport and uniform redistribution of dangling mass, the
    scores are the solution x of x = (1-d)/N + d * P'x (dangling users
    passing nothing on), scaled to sum to 1.  That iteration needs no
    global sum per step; one sum at the end normalises.  Steps go on until no
    score changes by more than ``tol`` times the average score.
    """
    n = users.count()
    if n == 0:
        return users.select("userid", F.lit(0.0).alias("score"))
    out = links.groupBy("src").agg(F.count("*").alias("out"))
    weights = links.join(out, "src").select("src", "dst", (1.0 / F.col("out")).alias("w"))
    step_edges = stored(_with_self_rows(users, weights, "w", 0.0))
    base = (1.0 - damping) / n
    x = stored(users.select("userid", F.lit(1.0 / n).alias("x")))
    while True:
        nxt = x
        for _ in range(STEPS_PER_BLOCK):
            nxt = (
                step_edges.join(nxt.withColumnRenamed("userid", "src"), "src")
                .groupBy(F.col("dst").alias("userid"))
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("x") * F.col("w"))).alias("x"))
            )
        nxt = stored(nxt)
        moved = F.abs(F.col("x") - F.col("_old"))
        change = nxt.join(x.withColumnRenamed("x", "_old"), "userid").agg(F.max(moved).alias("most"), F.max(moved / F.col("x")).alias("share"))
        change, x = change.first(), nxt
        # With very many users the first bound may lie below rounding errors, the second never does.
        if change.most is None or change.most * n < tol or change.share < SETTLED:
            break
    total = x.select(F.sum("x")).scalar()
    return x.select("userid", (F.col("x") / total).alias("score"))


def components(users: DataFrame, links: DataFrame) -> DataFrame:
    """(userid, community): the smallest userid connected along undirected links."""
    found = connected_components(links.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labelled = users.join(found.withColumnRenamed("node", "userid"), "userid", "left")
    return labelled.select("userid", F.coalesce("component", "userid").alias("community"))


def reachable(users: DataFrame, links: DataFrame, start: str, max_hops: int) -> DataFrame:
    """(userid, hops): users reachable from ``start`` in at most ``max_hops`` links, fewest hops.

    One plan: the frontier after each hop is the distinct set of users one
    link further (bounded by the number of users); the fewest hops per user
    is a minimum over all hops.
    """
    frontier = users.where(F.col("userid") == start).select("userid")
    reached = []
    for h in range(1, max_hops + 1):
        frontier = (
            frontier.join(links.select(F.col("src").alias("userid"), "dst"), "userid")
            .select(F.col("dst").alias("userid"))
            .distinct()
        )
        reached.append(frontier.select("userid", F.lit(h).alias("hops")))
    if not reached:
        return users.sparkSession.createDataFrame([], "userid string, hops int")
    out = reached[0]
    for r in reached[1:]:
        out = out.unionByName(r)
    return (
        out.where(F.col("userid") != start)
        .groupBy("userid")
        .agg(F.min("hops").cast("int").alias("hops"))
    )


def reach(users: DataFrame, links: DataFrame, max_hops: int) -> DataFrame:
    """(userid, links, reach): exact outgoing links, and an estimate of the users within ``max_hops`` links.

    Every user starts with a sketch of themself.  Each hop merges the sketches of
    those a user links to, so a hop is one join and one aggregation for all users at once.
    """
    now = own = stored(users.groupBy("userid").agg(F.hll_sketch_agg("userid", REACH_SKETCH).alias("seen")))
    for _ in range(max_hops):
        ahead = links.join(now.withColumnRenamed("userid", "dst"), "dst").select(F.col("src").alias("userid"), "seen")
        now = stored(ahead.unionByName(own).groupBy("userid").agg(F.hll_union_agg("seen").alias("seen")))
    out = links.groupBy(F.col("src").alias("userid")).agg(F.count("*").alias("links"))
    others = F.greatest(F.hll_sketch_estimate("seen") - 1, F.lit(0)).cast("double")
    return now.join(out, "userid", "left").select("userid", F.coalesce("links", F.lit(0)).cast("long").alias("links"), others.alias("reach"))


def triangles(users: DataFrame, pairs: DataFrame) -> DataFrame:
    """(userid, contacts, triangles, closeness) from contacts ``pairs`` (a, b), each once.

    Each pair points from the user with fewer contacts to the one with more, so
    even a hub has few pairs leaving it, and only those are combined.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("userid"))
    contacts = stored(ends.groupBy("userid").agg(F.count("*").alias("contacts")))
    size = lambda end: contacts.select(F.col("userid").alias(end), F.struct("contacts", "userid").alias(f"size_{end}"))
    low, high = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    arcs = stored(pairs.join(size("a"), "a").join(size("b"), "b").select(low["userid"].alias("low"), high["userid"].alias("high"), high.alias("size")))
    one, other = arcs.select("low", F.col("high").alias("x"), F.col("size").alias("size_x")), arcs.select("low", F.col("high").alias("y"), F.col("size").alias("size_y"))
    corners = one.join(other, "low").where("size_x < size_y").select("low", "x", "y")
    closed = corners.join(arcs.select(F.col("low").alias("x"), F.col("high").alias("y")), ["x", "y"])
    found = closed.select(F.explode(F.array("low", "x", "y")).alias("userid")).groupBy("userid").agg(F.count("*").alias("triangles"))
    n = F.col("contacts")
    every = users.select("userid").join(contacts, "userid", "left").join(found, "userid", "left")
    every = every.select("userid", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("contacts", "triangles")])
    return every.withColumn("closeness", F.when(n > 1, 2 * F.col("triangles") / (n * (n - 1))))
