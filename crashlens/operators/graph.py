"""Iterative graph algorithms on edge DataFrames.

Both algorithms keep the graph as DataFrames (one row per node, one per
directed edge) and run one join plus one aggregation per iteration, so the
graph is never gathered on the driver or in one task.  Lineage is cut
with ``checkpoint()``, which writes to the cluster's shared checkpoint folder,
so plans stay short and a lost executor recomputes at most a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: The most nodes whose ranks are sent to every executor.
BROADCAST_NODES = 100_000


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for iterative jobs")
        sc.setCheckpointDir(folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """The table as stored in the shared checkpoint folder, without the steps that led to it."""
    _ensure_checkpoint_dir(df)
    return df.checkpoint()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node of its component.

    Min-label propagation with pointer jumping: each round, a node takes the
    smallest label among itself and its neighbours, then the label of its
    label.  It stops when no label changes, which is exact for any graph.
    Returns (node, component).
    """
    both = checkpointed(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .distinct()
    )
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "node")
    labels = labels.checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("offer"))
        stepped = labels.join(offers.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumped = stepped.alias("s").join(stepped.alias("t"), F.col("s.label") == F.col("t.node"), "left").select(
            F.col("s.node").alias("node"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = (
            jumped.alias("x").join(labels.alias("y"), "node").where(F.col("x.label") != F.col("y.label")).limit(1).count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-12,
    checkpoint_every: int = 8,
) -> DataFrame:
    """Weighted PageRank of an undirected graph with no isolated nodes.

    ``r(v) = (1 - d) / N + d * sum_u r(u) * w(u, v) / W(u)``, iterated from
    the uniform vector until the L1 change of one step falls below
    ``tolerance``.  Steps run lazily in groups of ``checkpoint_every``; each
    group ends in a checkpoint and one convergence check, so the driver
    waits once per group, not once per step.  With no dangling nodes the
    vector keeps summing to one.  Returns (node, rank).

    Ranks of up to ``BROADCAST_NODES`` nodes are broadcast, so that a step moves
    partial sums only; else every step shuffles the edges.
    """
    _ensure_checkpoint_dir(edges)
    directed = (
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).alias("w"))
        .unionByName(edges.select(F.col(dst).alias("u"), F.col(src).alias("v"), F.col(weight).alias("w")))
        .groupBy("u", "v")
        .agg(F.sum("w").alias("w"))
    )
    out_weight = directed.groupBy("u").agg(F.sum("w").alias("total"))
    transitions = directed.join(out_weight, "u").select("u", "v", (F.col("w") / F.col("total")).alias("p")).checkpoint()
    nodes = out_weight.select(F.col("u").alias("node"))
    n = nodes.count()
    teleport = F.lit((1 - damping) / n)

    def step(ranks: DataFrame) -> DataFrame:
        spread = (
            transitions.join(ranks.withColumnRenamed("node", "u").hint("broadcast" if n <= BROADCAST_NODES else "merge"), "u")
            .groupBy(F.col("v").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("incoming"))
        )
        # Edges lead both ways, so every node has incoming ones.
        return spread.select("node", (teleport + F.lit(damping) * F.col("incoming")).alias("rank"))

    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    while True:
        previous = ranks
        for _ in range(checkpoint_every - 1):
            previous = step(previous)
        previous = previous.checkpoint()
        current = step(previous).checkpoint()
        delta = current.alias("x").join(previous.alias("y"), "node").agg(F.sum(F.abs(F.col("x.rank") - F.col("y.rank")))).first()[0]
        ranks = current
        if delta is None or delta < tolerance:
            return ranks
