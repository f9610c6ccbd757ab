"""Connected components and PageRank over edge tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.operators.joins import lookup_join, union_all
from plateflow.sources.scratch import stage, staged

# PageRank iterations within one query reuse a single shuffle of the edges.
_STEPS_PER_QUERY = 5


@staged
def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` linked to another node in `edges` (node, neighbour).

    The label is an arbitrary member of the component. Each iteration assigns every node to the
    lowest-hash node among itself and its neighbours, then drops intra-cluster edges. Hashing halves
    even a sorted path each time, so the iteration count is logarithmic in the longest path and the
    graph shrinks with each iteration (randomised contraction, Bögeholz et al. 2020).
    The first iteration picks the highest-degree node instead, which collapses a star of any size.
    """
    cluster_mappings = []
    symmetric_edges = stage(_symmetrize_edges(edges))
    while not symmetric_edges.isEmpty():
        clusters = (
            _choose_clusters(symmetric_edges, salt=len(cluster_mappings))
            if cluster_mappings
            else stage(_choose_hubs(symmetric_edges))
        )
        cluster_mappings.append(clusters)
        symmetric_edges = stage(_contract_graph(symmetric_edges, clusters))

    labels = symmetric_edges.select("node", F.col("neighbour").alias("component"))
    for clusters in reversed(cluster_mappings):
        cluster_labels = labels.withColumnRenamed("node", "cluster")
        labels = lookup_join(clusters, cluster_labels, "cluster", "left").select(
            "node", F.coalesce("component", "cluster").alias("component")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "neighbour")
    backward = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    non_loop_edges = edges.filter(F.col("node") != F.col("neighbour"))
    return non_loop_edges.select(F.inline(F.array(forward, backward))).distinct()


def _choose_hubs(symmetric_edges: DataFrame) -> DataFrame:
    priority = F.struct(
        F.count("*").alias("degree"), F.xxhash64("node").alias("hash"), "node"
    )
    priorities = symmetric_edges.groupBy("node").agg(priority.alias("ticket"))
    neighbours = lookup_join(
        symmetric_edges, priorities.toDF("neighbour", "ticket"), "neighbour"
    ).select("node", "ticket")
    return (
        priorities.unionByName(neighbours)
        .groupBy("node")
        .agg(F.max("ticket")["node"].alias("cluster"))
    )


def _choose_clusters(symmetric_edges: DataFrame, salt: int) -> DataFrame:
    def hash_sort_key(node_column: str) -> Column:
        return F.struct(
            F.xxhash64(node_column, F.lit(salt)).alias("hash"),
            F.col(node_column).alias("node"),
        )

    min_sort_key = F.least(F.min(hash_sort_key("neighbour")), hash_sort_key("node"))
    return symmetric_edges.groupBy("node").agg(min_sort_key["node"].alias("cluster"))


def _contract_graph(symmetric_edges: DataFrame, clusters: DataFrame) -> DataFrame:
    edges = lookup_join(
        symmetric_edges.filter(F.col("node") < F.col("neighbour")), clusters, "node"
    )
    edges = lookup_join(edges, clusters.toDF("neighbour", "other_cluster"), "neighbour")
    return _symmetrize_edges(
        edges.select("cluster", "other_cluster").toDF("node", "neighbour")
    )


@staged
def pagerank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` from `edges` (node, target, weight).

    Scores start uniform. Each step propagates the damped scores along the edges and distributes
    the remaining (teleport) mass evenly, so scores sum to 1. The result is therefore the sum of
    each step's teleport mass, propagated through the subsequent steps. Propagation is independent
    of the size of that mass, so no step has to wait for a global aggregate.
    """
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    fraction = (damping * F.col("weight") / F.col("outgoing")).alias("fraction")
    transitions = stage(
        lookup_join(edges, out_weights, "node").select("node", "target", fraction)
    )
    propagated = _propagate_mass(nodes, transitions, steps)

    step_totals = dict(propagated.groupBy("step").sum("amount").collect())
    teleport_masses: list[float] = []
    for step in range(steps + 1):
        propagated_mass = sum(
            mass * step_totals.get(step - start, 0)
            for start, mass in enumerate(teleport_masses)
        )
        teleport_masses.append((1 - propagated_mass) / step_totals.get(0, 1))
    mass = F.get(F.lit(teleport_masses), steps - F.col("step"))
    return propagated.groupBy("node").agg(F.sum(mass * F.col("amount")).alias("score"))


def _propagate_mass(nodes: DataFrame, transitions: DataFrame, steps: int) -> DataFrame:
    """Return each node's mass (`amount`) after each `step`, starting from 1 per node at step 0."""
    current = nodes.withColumns({"amount": F.lit(1.0), "step": F.lit(0)})
    completed, pending = [current], []
    for step in range(1, steps + 1):
        contributions = lookup_join(transitions, current, "node").groupBy(
            F.col("target").alias("node")
        )
        incoming_mass = F.sum(F.col("amount") * F.col("fraction"))
        current = contributions.agg(
            incoming_mass.alias("amount"), F.lit(step).alias("step")
        )
        pending.append(current)
        if len(pending) == _STEPS_PER_QUERY or step == steps:
            completed.append(stage(union_all(pending)))
            current = completed[-1].filter(F.col("step") == step)
            pending = []
    return union_all(completed)
