"""Algorithms on undirected graphs, given as ``edges`` between the nodes ``a`` and ``b``.

Every iteration is a join followed by a sum or minimum, so the neighbours of a high-degree node are
never collected in one place. Intermediate results are checkpointed to shared storage, so a lost
executor costs only the current iteration.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.storage.scratch import Workspace, materialize


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``neighbour``, keeping other columns."""
    directions = [
        F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))
        for node, neighbour in (("a", "b"), ("b", "a"))
    ]
    return edges.select(F.inline(F.array(*directions)), "*").drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by one of its members.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the lowest hash. The graph shrinks by a constant factor per iteration, so even a
    long chain converges in O(log n) iterations.
    """
    with Workspace() as workspace:
        edges, merges = workspace.save(edges.select("a", "b")), []
        for iteration in itertools.count():
            previous_edges = edges
            merges.append(workspace.save(_merge_targets(previous_edges, iteration)))
            edges, edge_count = workspace.save_measured(
                _contract_edges(previous_edges, merges[-1]), F.count("*")
            )
            workspace.release(previous_edges)
            if not edge_count:
                break
        return materialize(
            reduce(lambda acc, merge: _compose_merges(merge, acc), reversed(merges))
        )


def propagate_values(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate the ``value`` of each seed ``node`` breadth-first, recording the depth as ``hops``.

    Each node gets the mean of its neighbours in the previous level, weighted by edge ``weight``.
    """
    with Workspace() as workspace:
        directed_edges = to_bidirectional_edges(
            workspace.save(edges.select("a", "b", "weight"))
        )
        return materialize(_propagate_breadth_first(directed_edges, seeds, workspace))


def _propagate_breadth_first(
    edges: DataFrame, seeds: DataFrame, workspace: Workspace
) -> DataFrame:
    weighted_mean = F.sum(F.col("weight") * F.col("value")) / F.sum("weight")
    # Clamp the mean so that rounding errors cannot push it outside the range of its inputs.
    clamped_mean = F.least(F.greatest(weighted_mean, F.min("value")), F.max("value"))
    levels = [
        seeds.select("node", F.col("value").cast("double"), F.lit(0).alias("hops"))
    ]
    while True:
        # Any visited neighbour of the frontier must be in one of the last two levels.
        visited = reduce(DataFrame.unionByName, levels[-2:])
        new_nodes = (
            edges.join(levels[-1], "node")
            .groupBy(F.col("neighbour").alias("node"))
            .agg(clamped_mean.alias("value"))
            .join(visited, "node", "left_anti")
            .withColumn("hops", F.lit(len(levels)))
        )
        frontier, frontier_size = workspace.save_measured(new_nodes, F.count("*"))
        if not frontier_size:
            return reduce(DataFrame.unionByName, levels)
        levels.append(frontier)


def _merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to itself or a neighbour, whichever has the lowest hash in this iteration."""
    min_neighbour = F.min(
        F.struct(F.xxhash64(F.lit(iteration), "neighbour").alias("hash"), "neighbour")
    )
    should_merge = F.col("lowest.hash") < F.xxhash64(F.lit(iteration), "node")
    target = F.when(should_merge, F.col("lowest.neighbour")).otherwise(F.col("node"))
    nodes = (
        to_bidirectional_edges(edges).groupBy("node").agg(min_neighbour.alias("lowest"))
    )
    return nodes.select("node", target.alias("component"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        edges = edges.join(
            merges.withColumnsRenamed({"node": side, "component": f"new_{side}"}), side
        )
    return (
        edges.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def _compose_merges(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Map each node in ``earlier`` to its component after also applying the ``later`` merges."""
    component_mapping = later.select(
        F.col("node").alias("component"), F.col("component").alias("onward")
    )
    return earlier.join(component_mapping, "component", "left").select(
        "node", F.coalesce("onward", "component").alias("component")
    )
