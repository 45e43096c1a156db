"""Graph steps over link tables: chains to their ends, and two-step paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import reliable_checkpoint

PAIRS_PER_TASK = 1_000_000


def chain_ends(links: DataFrame) -> DataFrame:
    """Follow links from node to node up to the end of each chain.

    ``links`` has a row per node with a next one (node, next).  Returns node, end
    and steps for each of them; both are NULL where the chain runs into a circle.

    In each round every node jumps as far as its current target has come, so the
    distance doubles and the rounds grow with the logarithm of the longest chain.
    A node is done once its target has no next node.  While any chain is left, a
    round finishes at least its nodes nearest to the end; if none finishes, only
    circles are left.
    """
    jumps = reliable_checkpoint(links.select("node", F.col("next").alias("end"), F.lit(1).alias("steps"),
                                             F.lit(True).alias("open")))
    left = None
    while True:
        ahead = jumps.select(F.col("node").alias("end"), F.col("end").alias("_end"), F.col("steps").alias("_steps"))
        jumps = reliable_checkpoint(jumps.join(ahead, "end", "left").select(
            "node", F.coalesce("_end", "end").alias("end"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            F.col("_end").isNotNull().alias("open")))
        still = jumps.where("open").count()
        if still in (0, left):
            return jumps.select("node", F.when(~F.col("open"), F.col("end")).alias("end"),
                                F.when(~F.col("open"), F.col("steps")).alias("steps"))
        left = still


def two_step_counts(edges: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """For each pair of nodes, how many nodes lie between them on a path of two edges.

    ``edges`` holds distinct rows (source, target).  Returns source, target,
    n_between and linked, which tells whether a direct edge exists; pairs with
    only a direct edge have n_between 0.

    A node with many edges in and out joins them all with each other.  Such a
    node's incoming edges are split into parts, so that each part makes about
    ``pairs_per_task`` pairs, however popular the node is.
    """
    ways_in = edges.groupBy(F.col("target").alias("via")).agg(F.count("*").alias("n_in"))
    ways_out = edges.groupBy(F.col("source").alias("via")).agg(F.count("*").alias("n_out"))
    parts = F.least("n_in", F.ceil(F.col("n_in") * F.col("n_out") / pairs_per_task))
    busy = ways_in.join(ways_out, "via").select("via", parts.alias("parts")).where("parts > 1")
    into = (edges.select("source", F.col("target").alias("via")).join(busy, "via", "left")
            .withColumn("part", F.pmod(F.xxhash64("source"), F.coalesce("parts", F.lit(1)))).drop("parts"))
    out = (edges.select(F.col("source").alias("via"), "target").join(busy, "via", "left")
           .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))).drop("parts"))
    paths = into.join(out, ["via", "part"]).select("source", "target", F.lit(1).alias("between"))
    direct = edges.select("source", "target", F.lit(0).alias("between"))
    return paths.union(direct).groupBy("source", "target").agg(
        F.sum("between").alias("n_between"), (F.min("between") == 0).alias("linked"))


def link_influence(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """Influence of every node of a graph (source, target): node, influence, adding up to 1.

    Each node gives ``damping`` of its influence to the nodes it links to, in
    equal parts, or to all nodes if it links to none; the rest is spread evenly.
    Rounds go on until none changes an influence by more than ``tolerance`` of
    its value.  A round shuffles one partial sum per node and task, so a node
    that very many link to is no burden.  NULL is no node.
    """
    nodes = links.select(F.explode(F.array("source", "target")).alias("node")).where("node is not null").distinct()
    links = reliable_checkpoint(links.where("source <> target").select("source", "target").distinct())
    degrees = links.groupBy("source").agg(F.count("*").alias("degree"))
    state = reliable_checkpoint(nodes.join(degrees, F.col("node") == F.col("source"), "left").select("node", "degree"))
    count = state.count()
    state, change = state.withColumn("influence", F.lit(1.0 / max(count, 1))), 1.0
    while count and change > tolerance:
        idle = state.where("degree is null").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).first()[0]
        given = links.join(state.where("degree is not null"), F.col("source") == F.col("node")).select(
            F.col("target").alias("node"), F.lit(None).cast("long").alias("degree"), F.lit(None).cast("double").alias("before"),
            (F.col("influence") / F.col("degree")).alias("part"))
        own = state.select("node", "degree", F.col("influence").alias("before"), F.lit(0.0).alias("part"))
        state = reliable_checkpoint(own.union(given).groupBy("node").agg(
            F.max("degree").alias("degree"), F.max("before").alias("before"),
            ((1 - damping) / count + damping * (F.sum("part") + idle / count)).alias("influence")))
        change = state.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0]
        state = state.drop("before")
    return state.select("node", "influence")
