"""Tag co-occurrence analysis: similarity, frequent itemsets, components and centrality."""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.tags import distinct_tags
from tagtide.operators import baskets, graphs
from tagtide.operators.joins import join_totals
from tagtide.operators.page_rank import page_rank
from tagtide.operators.ranking import top_per_group
from tagtide.settings import TOP_K
from tagtide.storage.scratch import Workspace, materialize, materialize_with_metric

MIN_COOCCURRENCES = 3


def build_cooccurrence_edges(
    events: DataFrame, workspace: Workspace, min_cooccurrences: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Return edges ``a`` < ``b`` for frequent tag pairs, with their event count as ``weight``."""
    edges, _ = _compute_edges_and_counts(events, min_cooccurrences, workspace.save)
    return edges.withColumnRenamed("together", "weight")


def find_similar_tags(
    events: DataFrame, k: int = TOP_K, min_cooccurrences: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Return each tag's top ``k`` neighbours by the Jaccard ``similarity`` of their event sets."""
    edges = baskets.with_item_counts(
        *_compute_edges_and_counts(events, min_cooccurrences, materialize)
    )
    neighbours = graphs.to_bidirectional_edges(edges).select(
        F.col("node").alias("tag"),
        F.col("neighbour").alias("partner"),
        "together",
        (F.col("together") / baskets.union_weight()).alias("similarity"),
    )
    ranked = top_per_group(neighbours, ["tag"], [F.desc("similarity"), "partner"], k)
    return ranked.select("tag", "place", "partner", "together", "similarity")


def find_tag_components(
    events: DataFrame,
    min_cooccurrences: int = MIN_COOCCURRENCES,
    min_similarity: float = 0.1,
) -> DataFrame:
    """Find connected components of similar tags, each labelled with its minimum tag."""
    with Workspace() as workspace:
        edges = baskets.with_item_counts(
            *_compute_edges_and_counts(events, min_cooccurrences, workspace.save)
        )
        strong_edges = edges.filter(
            F.col("together") / baskets.union_weight() >= min_similarity
        )
        components = graphs.connected_components(strong_edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("group_tag"), F.count("*").alias("group_size")
    )
    return join_totals(components, component_stats, "component").select(
        F.col("node").alias("tag"), "group_tag", "group_size"
    )


def centrality(
    events: DataFrame, min_cooccurrences: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Compute the degree (``links``) and weighted PageRank of each tag with at least one edge."""
    with Workspace() as workspace:
        ranks = page_rank(
            build_cooccurrence_edges(events, workspace, min_cooccurrences)
        )
    return ranks.withColumnsRenamed({"node": "tag", "rank": "centrality"})


def frequent_itemsets(
    events: DataFrame, min_count: int = 5, min_support: Fraction = Fraction(1, 5000)
) -> DataFrame:
    """Find tag pairs and triples that meet both ``min_count`` and ``min_support``.

    Support is the fraction of tagged events containing the itemset. Uses Apriori pruning: only
    frequent tags are combined into pairs, and only frequent pairs into triples.
    """
    tag_baskets, total_events = materialize_with_metric(
        _build_tag_baskets(events), F.zeroifnull(F.sum("weight"))
    )
    threshold = max(min_count, math.ceil(total_events * min_support))
    is_frequent = F.col("together") >= threshold
    tag_counts = materialize(
        baskets.item_counts(tag_baskets).filter(F.col("uses") >= threshold)
    )
    tag_baskets = materialize(
        baskets.filter_basket_items(tag_baskets.filter(F.size("items") > 1), tag_counts)
    )
    pairs = materialize(baskets.pair_counts(tag_baskets).filter(is_frequent))
    triples = _triple_counts(
        tag_baskets, baskets.with_item_counts(pairs, tag_counts)
    ).filter(is_frequent)
    itemsets = pairs.select(F.array("a", "b").alias("tags"), "together").unionByName(
        triples.select(
            F.sort_array(F.array("anchor", "a", "b")).alias("tags"), "together"
        )
    )
    return itemsets.select(
        F.array_join("tags", " ").alias("tag_set"),
        F.size("tags").alias("set_size"),
        F.col("together").alias("uses"),
        (F.col("together") / total_events).alias("support"),
    )


def _build_tag_baskets(events: DataFrame) -> DataFrame:
    return baskets.build_baskets(events, distinct_tags(F.col("tags")))


def _compute_edges_and_counts(
    events: DataFrame,
    min_cooccurrences: int,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return counts of the pairs and tags that occur in at least ``min_cooccurrences`` events.

    Infrequent tags are pruned from large baskets first. Pruning small baskets would cost more
    than it saves.
    """
    tag_baskets = materialize_fn(_build_tag_baskets(events))
    tag_counts = materialize_fn(
        baskets.item_counts(tag_baskets).filter(F.col("uses") >= min_cooccurrences)
    )
    is_large = F.size("items") > baskets.TILE
    pruned = tag_baskets.filter(~is_large).unionByName(
        baskets.filter_basket_items(tag_baskets.filter(is_large), tag_counts)
    )
    return (
        baskets.pair_counts(pruned).filter(F.col("together") >= min_cooccurrences),
        tag_counts,
    )


def _triple_counts(tag_baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count each triple as a pair of neighbours of its least frequent tag, the ``anchor``.

    Each frequent pair is directed from its less frequent tag to its more frequent one, so the
    tags that occur in the most baskets have the shortest adjacency lists.
    """
    a, b = F.col("a"), F.col("b")
    a_is_rarer = F.col("a_uses") <= F.col("b_uses")
    adjacency = pairs.groupBy(F.when(a_is_rarer, a).otherwise(b).alias("anchor")).agg(
        F.collect_list(F.when(a_is_rarer, b).otherwise(a)).alias("partners")
    )
    anchored_baskets = (
        tag_baskets.filter(F.size("items") > 2)
        .withColumn("anchor", F.explode("items"))
        .join(materialize(adjacency.filter(F.size("partners") > 1)), "anchor")
    )
    basket_neighbours = F.array_intersect("items", "partners")
    return baskets.pair_counts(
        baskets.build_baskets(
            anchored_baskets, basket_neighbours, F.col("weight"), ["anchor"]
        ),
        ["anchor"],
    )
