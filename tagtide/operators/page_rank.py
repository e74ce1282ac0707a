"""Weighted PageRank on an undirected graph, given as ``links`` between the nodes ``a`` and ``b``.

Links are grouped into bounded adjacency lists, which spreads a high-degree node across many tasks.
The lists keep their partitioning and only the ranks are shuffled. Both are checkpointed, so a lost
executor costs at most a few iterations.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.graphs import to_bidirectional_edges
from tagtide.session import get_shuffle_partitions
from tagtide.storage.scratch import Workspace, cached, materialize

_ADJACENCY_LIST_KEYS = ["id", "list"]
_MIN_EDGES_PER_TASK = 100_000
_STEPS_PER_SAVE = 4
_MAX_CHECKPOINTS = 200


def page_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    links_per_list: int = 1000,
) -> DataFrame:
    """Return each ``node`` with its degree (``links``) and its ``rank``, weighted by ``weight``.

    Converges when another iteration would change no rank by more than the relative ``tolerance``.
    The graph is undirected, so Chebyshev acceleration applies and saves about two thirds of the
    iterations.
    """
    with Workspace() as workspace:
        return materialize(
            _iterate_until_converged(
                links, damping, tolerance, links_per_list, workspace
            )
        )


def _iterate_until_converged(
    links: DataFrame,
    damping: float,
    tolerance: float,
    links_per_list: int,
    workspace: Workspace,
) -> DataFrame:
    edges = to_bidirectional_edges(workspace.save(links.select("a", "b", "weight")))
    nodes, (node_count, edge_count) = workspace.save_measured(
        edges.groupBy("node")
        .agg(F.sum("weight").alias("total"), F.count("*").alias("links"))
        .withColumn("lists", F.ceil(F.col("links") / links_per_list))
        .withColumn("id", F.monotonically_increasing_id()),
        F.struct(F.count("*"), F.zeroifnull(F.sum("links"))),
    )
    # Spark never resizes the partitions of a cached DataFrame, so set their number explicitly.
    num_partitions = min(
        edge_count // _MIN_EDGES_PER_TASK + 1,
        get_shuffle_partitions(links.sparkSession),
    )
    adjacency_lists = workspace.save(
        _build_adjacency_lists(edges, nodes, damping)
    ).repartition(num_partitions, *_ADJACENCY_LIST_KEYS)

    uniform_rank = 1 / max(node_count, 1)
    ranks = nodes.select(
        "id",
        "lists",
        F.lit(uniform_rank).alias("rank"),
        F.lit(uniform_rank).alias("previous"),
    )
    relaxation_factors = _chebyshev_weights(damping)
    with cached(
        adjacency_lists.sortWithinPartitions(*_ADJACENCY_LIST_KEYS)
    ) as cached_lists:
        step = _make_step_function(cached_lists, (1 - damping) * uniform_rank)
        for _ in range(_MAX_CHECKPOINTS):
            previous_ranks, ranks = ranks, reduce(
                step, itertools.islice(relaxation_factors, _STEPS_PER_SAVE), ranks
            )
            ranks, residual = workspace.save_measured(ranks, F.max("residual"))
            workspace.release(previous_ranks)
            if residual is None or residual <= tolerance:
                return nodes.join(ranks, "id").select("node", "links", "rank")
    raise ArithmeticError(
        f"PageRank is still changing by {residual}, above {tolerance}"
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield each iteration's relaxation factor.

    Factors are rounded up so that Spark can reuse its generated code once they converge.
    """
    yield 1.0
    relaxation_factor = 2.0
    while True:
        relaxation_factor = 1 / (1 - spectral_radius**2 * relaxation_factor / 4)
        yield math.ceil(relaxation_factor * 1000) / 1000


def _build_adjacency_lists(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Collect the target nodes (``to``) and their rank ``share`` per node ``id`` and ``list``."""
    targets = nodes.select(F.col("node").alias("neighbour"), F.col("id").alias("to"))
    transitions = (
        edges.join(nodes, "node")
        .join(targets, "neighbour")
        .select(
            "id",
            "lists",
            "to",
            (damping * F.col("weight") / F.col("total")).alias("share"),
        )
    )
    # A zero-weight self-loop carries each node's state forward, avoiding a second join per iteration.
    self_loops = nodes.select(
        "id", "lists", F.col("id").alias("to"), F.lit(0.0).alias("share")
    )
    return (
        transitions.unionByName(self_loops)
        .groupBy("id", F.pmod(F.xxhash64("to"), F.col("lists")).alias("list"))
        .agg(F.collect_list(F.struct("to", "share")).alias("receivers"))
    )


def _make_step_function(
    adjacency_lists: DataFrame, base_rank: float
) -> Callable[[DataFrame, float], DataFrame]:
    is_self_loop = F.col("id") == F.col("to")
    rank = F.col("rank")
    previous_rank = F.col("previous")
    updated_rank = F.col("update")
    list_index = F.explode(F.sequence(F.lit(0), F.col("lists") - 1))
    aggregates = [
        (base_rank + F.sum(F.col("share") * rank)).alias("update"),
        *(
            F.sum(F.when(is_self_loop, F.col(name))).alias(name)
            for name in ("lists", "rank", "previous")
        ),
    ]
    state_columns = [
        F.col("to").alias("id"),
        F.col("lists"),
        rank.alias("previous"),
        (F.abs(updated_rank - rank) / F.greatest(updated_rank, F.lit(base_rank))).alias(
            "residual"
        ),
    ]

    def update_ranks(ranks: DataFrame, relaxation_factor: float) -> DataFrame:
        return (
            ranks.withColumn("list", list_index)
            .join(adjacency_lists, _ADJACENCY_LIST_KEYS)
            .select("*", F.inline("receivers"))
            .groupBy("to")
            .agg(*aggregates)
            .select(
                *state_columns,
                (
                    previous_rank + relaxation_factor * (updated_rank - previous_rank)
                ).alias("rank"),
            )
        )

    return update_ranks
