import itertools
import random

import pyarrow as pa
import pytest

from tagtide.llm import minhash
from tagtide.llm.components import connected_components
from tagtide.llm.minhash import (
    BLOCK_SHINGLES,
    MIN_WEIGHT,
    near_duplicate_groups,
    remove_near_duplicates,
)
from tagtide.llm.shingles import ShingleSets, SimilarityConfig
from tagtide.storage.scratch import Workspace
from tests.llm.corpora import collect_by_doc_id, documents, prose, table


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_brute_force(texts: list[str], threshold_pct: int) -> dict[int, int]:
    tokenized = (text.lower().split() for text in texts)
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in tokenized
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    return find_connected_components(range(len(texts)), edges)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.fixture(scope="module")
def families():
    """Exact duplicates, chained overlaps, near-threshold edits, and texts sharing a passage."""
    rng = random.Random(2)
    variants = [prose(1, 150)]
    for i in range(70):
        words = rng.choice(variants).split()
        for position in rng.sample(range(150), rng.randint(1, 4)):
            words[position] = f"edit{i}"
        variants.append(" ".join(words))
    texts = [
        *[prose(2)] * 30,
        *(make_numbered_words(start, start + 100) for start in range(0, 240, 6)),
        *variants,
        *(
            f"{prose(3, 200)} {prose(seed, rng.randint(10, 60))}"
            for seed in range(10, 60)
        ),
        *map(prose, range(100, 120)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 6 * MIN_WEIGHT])
def test_groups_match_brute_force_clustering(spark, families, block_shingles):
    docs = documents(spark, enumerate(families))
    groups = near_duplicate_groups(docs, SimilarityConfig(85), block_shingles)
    assert collect_by_doc_id(groups, "component_id") == cluster_brute_force(
        families, 85
    )


def test_documents_just_below_threshold_are_not_compared_across_blocks(
    spark, monkeypatch
):
    # These templated texts have a pairwise Jaccard similarity of 83%. A near-duplicate and a
    # shorter text add two edges, the second at exactly 85%.
    template = make_numbered_words(0, 174)
    texts = [
        f"{template} {make_numbered_words(1000 * n, 1000 * n + 17)}"
        for n in range(1, 200)
    ]
    texts += [
        f"{texts[0]} more",
        f"{template} {make_numbered_words(300, 316)}",
        f"{template} {make_numbered_words(400, 414)}",
    ]
    compared_node_counts = []
    original_block_pairs = minhash._block_pairs

    def block_pairs_spy(buckets):
        compared_node_counts.append(buckets.select("node").distinct().count())
        return original_block_pairs(buckets)

    monkeypatch.setattr(minhash, "_block_pairs", block_pairs_spy)
    docs = documents(spark, enumerate(texts))
    groups = collect_by_doc_id(
        near_duplicate_groups(docs, SimilarityConfig(85), 6 * MIN_WEIGHT),
        "component_id",
    )
    assert groups == cluster_brute_force(texts, 85)
    assert len(set(groups.values())) == len(texts) - 2
    assert compared_node_counts[0] < len(texts) / 10


def test_grouping_handles_threshold_boundary_and_short_or_empty_texts(spark):
    expected = [
        (make_numbered_words(0, 104), 100, 0),
        (make_numbered_words(0, 89), 85, 0),
        (make_numbered_words(200, 304), 100, 2),
        (make_numbered_words(200, 288), 84, 3),
        ("Only three words", 1, 4),
        (" only\tTHREE words\n", 1, 4),
        ("only three", 1, 6),
        ("É", 1, 7),
        ("é", 1, 8),
        (" ", 0, 9),
        (" ", 0, 10),
        (None, 0, 11),
    ]
    docs = documents(spark, enumerate(text for text, _, _ in expected))
    rows = near_duplicate_groups(docs, SimilarityConfig(85)).orderBy("doc_id").collect()
    assert [(row.text, row.n_shingles, row.component_id) for row in rows] == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [
        (None, a),
        (5, a),
        (5, a),
        (6, a + " more"),
        (5, b),
        (5, b + " more"),
        (None, c),
    ]
    deduplicated = remove_near_duplicates(
        documents(spark, [*rows, (None, c)])
    ).collect()
    actual = sorted(
        (row.text.removesuffix(" more"), row.doc_id) for row in deduplicated
    )
    assert actual == sorted([(a, 5), (b, 5), (c, None)])


def test_signature_agreement_approximates_jaccard_similarity():
    starts = [start + shift for start in range(0, 40_000, 200) for shift in (0, 10)]
    texts = [make_numbered_words(start, start + 94) for start in starts]
    signatures = ShingleSets.of(pa.array(texts), 5).signatures(192)
    agreement = signatures[::2] == signatures[1::2]
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.reshape(-1, 6).all(axis=1).mean() == pytest.approx(
        0.8**6, abs=0.02
    )


def test_connected_components_handles_path_and_star_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *((299, leaf) for leaf in range(200, 299)),
        (400, 401),
    ] * 2
    edges_df = table(spark, "a long, b long", [*edges, (7, 7), (500, 500), (None, 3)])
    with Workspace() as workspace:
        actual = sorted(map(tuple, connected_components(edges_df, workspace).collect()))
    roots = find_connected_components(set(itertools.chain(*edges)), edges)
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
