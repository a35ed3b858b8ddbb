"""Iterative graph algorithms written as repeated DataFrame joins.

Each round is a join of the edge list with the current node values and a
grouped aggregate, so the work is spread over executors like any other
shuffle.  Node values are checkpointed (reliably, in the session's
checkpoint folder) every few rounds to keep the plan short and to let a lost
executor restart from the last checkpoint instead of the first round.  Only
one number per round (the largest change) comes back to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import ensure_checkpoint_dir, stored


def weighted_pagerank(
    edges: DataFrame,
    a: str,
    b: str,
    weight: str,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 300,
    check_every: int = 1,
) -> DataFrame:
    """PageRank on an undirected weighted graph: (node, rank, degree).

    rank(v) = (1 - damping) / N + damping * sum over neighbours u of
    rank(u) * w(u, v) / W(u), iterated from the uniform vector until the
    largest change is below ``tol``.  Every node has an edge, so ranks keep
    summing to 1.  Each round is checkpointed and checked (``check_every``):
    the plans stay one round deep, which costs less than the extra check.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(a).alias("u"), F.col(b).alias("v"), F.col(weight).cast("double").alias("w"))
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"), "w"))
    nodes = both.groupBy("u").agg(F.sum("w").alias("__total"), F.count(F.lit(1)).alias("degree")).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double, degree bigint")
    steps = (
        both.join(nodes.select("u", "__total"), "u")
        .select("u", "v", (F.col("w") / F.col("__total")).alias("p"))
        .checkpoint()
    )
    base = (1.0 - damping) / n
    ranks = nodes.select(F.col("u").alias("node"), F.lit(1.0 / n).alias("rank")).checkpoint()
    for i in range(1, max_iter + 1):
        flow = (
            steps.join(ranks.withColumnRenamed("node", "u"), "u")
            .groupBy(F.col("v").alias("node"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("__in"))
        )
        new = (
            nodes.select(F.col("u").alias("node"))
            .join(flow, "node", "left")
            .select("node", (F.lit(base) + F.lit(damping) * F.coalesce("__in", F.lit(0.0))).alias("rank"))
        )
        if i % check_every == 0 or i == max_iter:
            new = new.checkpoint()
            delta = new.join(ranks.withColumnRenamed("rank", "__old"), "node").agg(
                F.max(F.abs(F.col("rank") - F.col("__old")))
            ).first()[0]
            ranks = new
            if delta is not None and delta < tol:
                return ranks.join(nodes.select(F.col("u").alias("node"), "degree"), "node")
        else:
            ranks = new
    raise ValueError(f"PageRank did not reach a tolerance of {tol} in {max_iter} rounds")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an undirected graph: (node, component) for every node on an edge.

    ``component`` is the component's smallest node.  Each round every group
    joins its smallest neighbouring group if that is smaller; following these
    choices to their ends (doubling the distance each time) merges whole
    chains at once, and edges within a group are dropped.  It runs until no
    edge is left, and the rounds needed grow with the logarithm of the graph's size.
    """
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
    both = stored(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")))
    while not (both := both.where(F.col("a") != F.col("b"))).isEmpty():
        chosen = stored(both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to")))
        ends = _followed(chosen).select(F.col("a").alias("from"), F.col("to").alias("root"))
        labels = stored(
            labels.join(ends, F.col("component") == F.col("from"), "left").select("node", F.coalesce("root", "component").alias("component"))
        )
        both = both.join(ends, F.col("a") == F.col("from")).select(F.col("root").alias("a"), "b")
        both = stored(both.join(ends, F.col("b") == F.col("from")).select("a", F.col("root").alias("b")).distinct())
    return labels


def _followed(chosen: DataFrame) -> DataFrame:
    """Each node's last node along ``to``; a node that points to itself ends a chain."""
    while True:
        further = chosen.select(F.col("a").alias("via"), F.col("to").alias("next"))
        moved = (F.col("next") != F.col("to")).alias("moved")
        longer = stored(chosen.join(further, F.col("to") == F.col("via")).select("a", F.col("next").alias("to"), moved))
        chosen = longer.select("a", "to")
        if longer.where("moved").isEmpty():
            return chosen


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph, labelled by their smallest left node.

    Returns (left node, component) for every left node on an edge.
    """
    sides = edges.select(
        F.struct(F.lit(0).alias("side"), F.col(left).alias("id")).alias("l"),
        F.struct(F.lit(1).alias("side"), F.col(right).alias("id")).alias("r"),
    )
    labels = connected_components(sides, "l", "r").where("node.side = 0")
    return labels.select(F.col("node.id").alias(left), F.col("component.id").alias("component"))
