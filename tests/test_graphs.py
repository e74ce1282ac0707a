"""Tests comparing pair counts, graph algorithms and cosine search with brute-force results."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tagtide.operators import baskets, graphs
from tagtide.operators.cosine import nearest_vectors
from tagtide.operators.page_rank import page_rank
from tagtide.plans.network import tag_centrality
from tagtide.plans.network_sql import COOCCURRENCE_EDGES
from tests.comparison import open_duckdb
from tests.event_log import logging_events, rows_joined
from tests.rows import make_df, collect_sorted

EDGES_SCHEMA = "a int, b int, weight bigint"


def solve_exact_page_rank(edges):
    """Compute exact PageRank from ``(node, neighbour, weight)`` edges given in both directions."""
    node_index = {node: i for i, node in enumerate(sorted({edge[0] for edge in edges}))}
    weights = np.zeros((len(node_index), len(node_index)))
    for node, neighbour, weight in edges:
        weights[node_index[neighbour], node_index[node]] = weight
    coefficients = np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 0.15) / len(node_index)
            ),
        )
    )


def test_large_basket_pairs_are_counted_across_tiles(spark):
    sizes = (1, 2, baskets.TILE, baskets.TILE + 1, 3 * baskets.TILE)
    rows = [(sorted(Random(size).sample(range(100), size)), size) for size in sizes]
    expected = Counter()
    for items, weight in rows:
        expected.update(dict.fromkeys(combinations(items, 2), weight))
    pairs_df = baskets.pair_counts(
        make_df(spark, rows, "items array<int>, weight bigint")
    )
    assert collect_sorted(pairs_df) == sorted(
        (*pair, weight) for pair, weight in expected.items()
    )


def test_connected_components_handles_long_chains(spark):
    chain = [(node, node + 1) for node in range(299)]
    star = [(1000, node) for node in range(1001, 1100)]
    assignments = collect_sorted(
        graphs.connected_components(
            make_df(spark, [*chain, *star, (-1, -2)], EDGES_SCHEMA)
        )
    )
    nodes_by_component = {}
    for node, component in assignments:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [-2, -1],
        list(range(300)),
        list(range(1000, 1100)),
    ]


def test_page_rank_is_exact_on_stars_and_chains(spark):
    edges = [(0, leaf, leaf) for leaf in range(1, 30)] + [
        (n, n + 1, 3) for n in range(40, 70)
    ]
    ranks = dict(
        collect_sorted(
            page_rank(make_df(spark, edges, EDGES_SCHEMA), links_per_list=4),
            "node",
            "rank",
        )
    )
    expected = solve_exact_page_rank(edges + [(b, a, weight) for a, b, weight in edges])
    assert ranks == pytest.approx(expected, rel=1e-9)


def test_tag_centrality_matches_exact_page_rank(spark, data_dir):
    edges = open_duckdb(data_dir).sql(COOCCURRENCE_EDGES).fetchall()
    result = collect_sorted(tag_centrality(spark, data_dir))
    assert {tag: degree for tag, degree, _ in result} == Counter(
        edge[0] for edge in edges
    )
    ranks = {tag: rank for tag, _, rank in result}
    assert ranks == pytest.approx(solve_exact_page_rank(edges), rel=1e-9)


def test_values_propagate_only_from_previous_hop(spark):
    edges_df = make_df(
        spark,
        [(1, 3, 1), (2, 3, 3), (2, 4, 1), (3, 4, 99), (4, 5, 1), (8, 9, 1)],
        EDGES_SCHEMA,
    )
    seeds_df = make_df(spark, [(1, 4), (2, 0), (7, -1)], "node int, value int")
    result = collect_sorted(
        graphs.propagate_values(edges_df, seeds_df), "node", "hops", "value"
    )
    assert result == [(1, 0, 4), (2, 0, 0), (3, 1, 1), (4, 1, 0), (5, 2, 0), (7, 0, -1)]


def assert_nearest_are_exact(spark, tag_counts, **options):
    """Assert that each row's three nearest neighbours match a brute-force cosine search."""
    weights = tag_counts / np.linalg.norm(tag_counts, axis=1, keepdims=True)
    rows = [
        (int(id_), str(tag), weights[id_, tag]) for id_, tag in zip(*weights.nonzero())
    ]
    vectors_df = make_df(spark, rows, "id bigint, tag string, weight double")
    similarities = weights @ weights.T
    np.fill_diagonal(similarities, 0)
    expected = [
        (id_, rank, neighbour, pytest.approx(row[neighbour]))
        for id_, row in enumerate(similarities)
        for rank, neighbour in enumerate(
            np.argsort(-row.round(9), kind="stable")[:3], start=1
        )
    ]
    nearest_df = nearest_vectors(vectors_df, 3, **options)
    assert collect_sorted(nearest_df, "id", "place", "other", "similarity") == expected


@pytest.mark.parametrize("crowd_size", [1, 70, 1000])
def test_nearest_vectors_are_exact_for_any_frequent_tag_threshold(spark, crowd_size):
    rng = np.random.default_rng(3)
    tag_counts = rng.poisson(1 / np.arange(1, 25), size=(200, 24))
    tag_counts[:, 0] += 1
    tag_counts[150:] = tag_counts[149]
    assert_nearest_are_exact(spark, tag_counts, crowd_size=crowd_size)


def test_frequent_tags_do_not_cause_join_explosion(spark, tmp_path):
    rng = np.random.default_rng(4)
    num_vectors = 3000
    num_regions = 150
    frequent_tag_counts = rng.poisson(np.linspace(1.5, 0.3, 20), size=(num_vectors, 20))
    is_local = (
        np.arange(num_vectors)[:, None] % num_regions == np.arange(6 * num_regions) // 6
    )
    tag_counts = np.hstack(
        [frequent_tag_counts, is_local * rng.poisson(8, is_local.shape)]
    )
    with logging_events(spark, tmp_path) as event_log:
        assert_nearest_are_exact(spark, tag_counts)
    naive_join_size = (np.count_nonzero(tag_counts, axis=0) ** 2).sum()
    assert 0 < rows_joined(event_log) < naive_join_size / 15
