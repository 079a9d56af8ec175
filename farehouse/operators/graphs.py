"""Iterative graph algorithms implemented as joins and aggregations.

Checkpointing truncates lineage and makes executor loss cheap. Only the latest checkpoint is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import lookup
from farehouse.sources.scratch import IterationCheckpoint, materialize

_MOVES_PER_CHECK = 8
# A node whose out-degree exceeds this has its edges salted across several join keys.
_EDGES_PER_LANE = 20_000


def find_roots(
    forest: DataFrame, checkpoint: IterationCheckpoint | None = None
) -> DataFrame:
    """Return the `root` of each `node`, given rows of `node` and `parent` where a root is its own parent.

    Pointer jumping doubles the distance covered each iteration, so a chain of length n takes log n iterations.
    """
    checkpoint = checkpoint or IterationCheckpoint()
    pointers = checkpoint.store(
        forest.selectExpr("node", "parent AS root", "node = parent AS settled")
    )
    while not pointers.where("NOT settled").isEmpty():
        next_hops = pointers.selectExpr("node AS root", "root AS next_root", "settled")
        pointers = checkpoint.store(
            lookup(pointers.drop("settled"), next_hops, ["root"]).selectExpr(
                "node", "next_root AS root", "settled"
            )
        )
    return pointers.drop("settled")


def _relabel(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup(rows, roots.select(F.col("node").alias(column), "root"), [column])
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def _find_min_neighbour_roots(
    edges: DataFrame, checkpoint: IterationCheckpoint
) -> DataFrame:
    """Return the root each node reaches by repeatedly following its smallest neighbour."""
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", "least(a, b) AS parent"
    )
    return find_roots(
        endpoints.groupBy("node").agg(F.min("parent").alias("parent")), checkpoint
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node connected to it by undirected edges `a`-`b`.

    Each node is linked to its smallest neighbour and the resulting trees are contracted to their
    roots. The node count at least halves every two iterations, regardless of the graph's topology.
    """
    edge_checkpoint = IterationCheckpoint()
    root_checkpoint = IterationCheckpoint()
    label_checkpoint = IterationCheckpoint()
    edges = edge_checkpoint.store(edges.select("a", "b"))
    labels = roots = _find_min_neighbour_roots(edges, label_checkpoint)
    while True:
        contracted = _relabel(_relabel(edges, "a", roots), "b", roots).where("a != b")
        edges = edge_checkpoint.store(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        if edges.isEmpty():
            break
        roots = _find_min_neighbour_roots(edges, root_checkpoint)
        labels = _relabel(
            labels.withColumnRenamed("root", "component"), "component", roots
        )
        labels = label_checkpoint.store(labels.withColumnRenamed("component", "root"))
    edge_checkpoint.close()
    root_checkpoint.close()
    return labels.withColumnRenamed("root", "component")


def _run_power_iterations(
    scores: DataFrame, transitions: DataFrame, teleport: float
) -> DataFrame:
    """Iterate on materialized scores, adding `teleport` to every node each time. `before` holds the input scores."""
    base_scores = scores.select(
        "node", "lanes", F.col("score").alias("before"), F.lit(teleport).alias("score")
    )
    for _ in range(_MOVES_PER_CHECK):
        salted = scores.selectExpr(
            "node AS source",
            "explode(sequence(1, greatest(lanes, 1))) AS lane",
            "score",
        )
        contribs = salted.join(transitions, ["source", "lane"]).selectExpr(
            "target", "0L", "0D", "score * chance"
        )
        scores = (
            base_scores.union(contribs)
            .groupBy("node")
            .agg(*(F.sum(c).alias(c) for c in base_scores.columns[1:]))
        )
    return scores


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return `node`, `outflow`, `inflow` and PageRank `score` for edges of `source`, `target` and `weight`.

    Nodes must not be null. The random walk always teleports from dangling nodes (no outgoing edges).
    Scores sum to 1, and iteration stops once their L1 change between checks is below `tolerance`.

    Every node receives the same teleport mass, and any value of it gives the same normalised scores.
    It is therefore recomputed only at each convergence check, which speeds up the iteration.
    """
    edges = materialize(edges)
    flows = edges.selectExpr(
        "stack(2, source, weight, 0L, 1, target, 0L, weight, 0) AS (node, outflow, inflow, exits)"
    )
    num_salts = F.ceil(F.sum("exits") / _EDGES_PER_LANE).alias("lanes")
    nodes = materialize(
        flows.groupBy("node").agg(
            F.sum("outflow").alias("outflow"),
            F.sum("inflow").alias("inflow"),
            num_salts,
        )
    )
    if nodes.isEmpty():
        return nodes.drop("lanes").withColumn("score", F.lit(0.0))
    transitions = materialize(
        lookup(edges, nodes.withColumnRenamed("node", "source"), ["source"]).select(
            "source",
            F.expr("1 + pmod(hash(target), lanes) AS lane"),
            "target",
            (damping * F.col("weight") / F.col("outflow")).alias("chance"),
        )
    )

    score = F.col("score")
    checkpoint = IterationCheckpoint()
    teleport_mass = F.when(F.col("lanes") > 0, (1 - damping) * score).otherwise(score)
    scores = nodes.selectExpr(
        "node", "lanes", "0D AS before", "double(inflow) AS score"
    )
    while True:
        total, teleport, delta = scores.agg(
            F.sum(score), F.avg(teleport_mass), F.sum(F.abs(score - F.col("before")))
        ).first()
        if delta < tolerance * total:
            return nodes.drop("lanes").join(
                scores.select("node", (score / total).alias("score")), "node"
            )
        scores = checkpoint.store(_run_power_iterations(scores, transitions, teleport))
