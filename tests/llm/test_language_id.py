import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tagtide.llm import language_id, queries
from tagtide.llm.language_id import fit_language_model, identify_language
from tagtide.llm.segmentation import RUN_BYTES, Lattice, PieceTrie
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    prose,
    read_parquet_rows,
    table,
)

TRIE = PieceTrie([b"ab", b"abc", b"bc", b"ca", b"abca", "é".encode()])
PROBABILITIES = np.random.default_rng(1).dirichlet(np.ones(len(TRIE.pieces)))
WORDS = ["a", "abcabc", "cabé", "abcaabca", "zz"]


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(TRIE.pieces)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        sum(
            PROBABILITIES[piece_ids].prod()
            for piece_ids in enumerate_segmentations(word.encode())
        )
        for word in WORDS
    ]
    actual = Lattice(TRIE, pa.array(WORDS)).log_likelihoods(PROBABILITIES)
    assert actual == pytest.approx(np.log(expected))


def test_expected_piece_counts_are_weighted_over_all_segmentations():
    expected = np.zeros(len(TRIE.pieces))
    for frequency, word in enumerate(WORDS, 1):
        segmentations = enumerate_segmentations(word.encode())
        likelihood = sum(PROBABILITIES[piece_ids].prod() for piece_ids in segmentations)
        for piece_ids in segmentations:
            np.add.at(
                expected,
                piece_ids,
                frequency * PROBABILITIES[piece_ids].prod() / likelihood,
            )
    actual = Lattice(TRIE, pa.array(WORDS)).expected_uses(
        PROBABILITIES, np.arange(1, 6)
    )
    assert actual == pytest.approx(expected)


def test_long_low_probability_word_does_not_underflow():
    size = 1000 * RUN_BYTES + 1
    actual = Lattice(TRIE, pa.array(["z" * size])).log_likelihoods(
        np.full(len(TRIE.pieces), 1e-9)
    )
    assert actual == pytest.approx([size * math.log(1e-9)])


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, ranks):
    north_syllables = SYLLABLES[:7]
    south_syllables = SYLLABLES[7:]
    examples = [
        (prose(1, 300, north_syllables), "north"),
        (prose(2, 300, south_syllables), "south"),
    ]
    ignored = [
        (prose(3, 900, north_syllables), None),
        (None, "silent"),
        ("123", "numeric"),
    ]
    model = fit_language_model(
        table(spark, "text string, lang string", examples + ignored), ranks
    )
    assert model.languages == ["north", "south"]
    assert model.probabilities.sum(axis=1) == pytest.approx(1)

    mostly_south = (
        prose(4, 3000, north_syllables) + " " + prose(5, 9000, south_syllables)
    )
    texts = [prose(6, 10, north_syllables).upper(), mostly_south, None, "", "12 + 3 🙂"]
    result = identify_language(documents(spark, enumerate(texts)), model)
    assert collect_by_doc_id(result, "lang_pred") == dict(
        enumerate(["north", "south", "und", "und", "und"])
    )
    assert collect_by_doc_id(result, "score") == pytest.approx(
        dict(enumerate([1, 1, 0, 0, 0]))
    )


def test_tie_resolves_to_first_language(spark):
    model = language_id.LanguageModel(TRIE, ["aa", "bb"], np.stack([PROBABILITIES] * 2))
    row = identify_language(documents(spark, [(1, "abc")]), model).first()
    assert (row.lang_pred, row.score) == ("aa", 0.5)


def test_rejects_too_many_languages(spark):
    labels = [("word", str(i)) for i in range(language_id.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(table(spark, "text string, lang string", labels), [])


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    ground_truth = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample_dir, "documents")
    }
    held_out = collect_by_doc_id(
        queries.document_languages(spark, sample_dir).filter("held_out"), "lang_pred"
    )
    outcomes = Counter(
        language == ground_truth[doc_id] for doc_id, language in held_out.items()
    )
    assert 0.15 < len(held_out) / len(ground_truth) < 0.25
    assert outcomes[True] >= 0.98 * len(held_out)
