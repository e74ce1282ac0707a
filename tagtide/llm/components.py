"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step
increases the edge count, and each component converges to a star in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.groups import with_group_aggregates
from tagtide.storage.scratch import Workspace


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Edges (``a``, ``b``) are undirected and may include duplicates and self-loops; those with a null
    endpoint are ignored. The result is a table in ``workspace``. Each step is materialized there,
    and the previous step is then released.
    """
    oriented_edges = input_edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = workspace.save(oriented_edges.distinct())
    while not _is_star_forest(edges):
        large_star_edges = workspace.save(_large_star(edges))
        workspace.release(edges)
        edges = workspace.save(_small_star(large_star_edges))
        workspace.release(large_star_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    both_directions = F.array(
        F.struct(F.col("node").alias("centre"), F.col("root").alias("other")),
        F.struct(F.col("root").alias("centre"), F.col("node").alias("other")),
    )
    min_node = F.min(F.least("centre", "other")).alias("root")
    neighbour = F.col("other")
    stars = with_group_aggregates(
        edges.select(F.inline(both_directions)), ["centre"], [min_node], neighbour
    )
    return stars.filter(neighbour > F.col("centre")).select(
        neighbour.alias("node"), "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    stars = with_group_aggregates(
        edges, ["node"], [F.min("root").alias("least")], F.col("root")
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return stars.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.sum("is_larger").alias("down")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("links") > 1)).count() == 0
