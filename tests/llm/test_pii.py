"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide.llm import queries
from tagtide.llm.pii import WINDOW_CORE, detect_pii, redact_spans, predict_spans
from tagtide.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from tagtide.llm.pii_training import fit_pii_tagger, label_by_patterns
from tagtide.llm.sequence_tagger import Tagger
from tagtide.llm.tables import read_corpus_table
from tests.llm.corpora import collect_by_doc_id, documents, prose, read_parquet_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+-( a0é🙂\n",
    "a@b.c",
    "1.2",
    "256",
    "0255",
    "+1 (55) ",
    "4111 1111-1111 1111",
]


def find_reference_spans(text: str) -> list[Span]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        return {
            "email": True,
            "ip": all(int(octet) <= 255 for octet in re.findall("[0-9]+", value)),
            "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    matches = (
        (kind, m)
        for kind in PII_KINDS
        for m in re.finditer(REFERENCE_PATTERNS[kind], text)
    )
    return [
        Span(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def make_random_tagger(seed: int) -> Tagger:
    rng = np.random.default_rng(seed)
    tagger = Tagger.random(symbols=4, tags=3, width=2, units=3, rng=rng)
    return Tagger(*(param + rng.normal(0, 0.4, param.shape) for param in tagger))


def score_all_paths(tagger: Tagger, emissions: np.ndarray) -> dict[tuple, float]:
    return {
        path: sum(emissions[range(len(path)), path])
        + sum(tagger.transitions[path[:-1], path[1:]])
        for path in itertools.product(range(3), repeat=len(emissions))
    }


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return fit_pii_tagger(
        label_by_patterns(read_corpus_table(spark, sample_dir, "documents"))
    )


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_optimized_patterns_match_reference_patterns(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a@", "@a.b ", "+1 "])
def test_patterns_avoid_catastrophic_backtracking(unit):
    assert find_pattern_spans(unit * 200_000) == []


def test_loss_matches_brute_force_and_gradients_match_finite_differences():
    tagger = make_random_tagger(0)
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 4, (5, 1))
    tags = rng.integers(0, 3, (5, 1))
    loss, gradients = tagger.gradients(symbols, tags)
    scores = score_all_paths(tagger, tagger.emissions(symbols)[:, :, 0])
    assert loss == pytest.approx(
        np.logaddexp.reduce([*scores.values()]) - scores[*tags[:, 0]]
    )
    for param, gradient in zip(tagger, gradients):
        for index in np.ndindex(param.shape):
            param[index] += 1e-7
            numerical_gradient = (tagger.gradients(symbols, tags)[0] - loss) / 1e-7
            param[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize("outside_bonus", [0, 1, 2, 4])
def test_decode_returns_highest_scoring_path(outside_bonus):
    tagger = make_random_tagger(outside_bonus)
    tagger.bias[0] += outside_bonus
    symbols = np.random.default_rng(2).integers(0, 4, (5, 30))
    for tags, emissions in zip(tagger.decode(symbols).T, tagger.emissions(symbols).T):
        scores = score_all_paths(tagger, emissions.T)
        assert scores[tuple(tags)] == pytest.approx(max(scores.values()))


def test_tagger_recall_on_unseen_documents(tagger, sample_dir, large_sample_dir):
    train_texts = {row["text"] for row in read_parquet_rows(sample_dir, "documents")}
    texts = sorted(
        {
            row["text"]
            for row in read_parquet_rows(large_sample_dir, "documents")[-1500:]
        }
        - train_texts
    )
    predictions = predict_spans(tagger, texts)
    hits = [
        span in predicted
        for text, predicted in zip(texts, predictions)
        for span in find_reference_spans(text)
    ]
    assert len(hits) > 50 and np.mean(hits) >= 0.9


def test_spans_are_not_split_at_window_boundaries(tagger):
    email = "first.last@mail.example.org"
    starts = range(WINDOW_CORE - len(email) - 2, WINDOW_CORE + 2)
    texts = [f"{prose(1)[: start - 2]}a {email} {prose(2)}" for start in starts]
    assert predict_spans(tagger, texts) == [
        [Span("email", pos, pos + len(email))] for pos in starts
    ]


def test_tagger_detects_alternate_formats_and_ignores_non_pii_numbers(spark, tagger):
    replacements = {
        "(415) 555-0134": "<PHONE>",
        "415-555-0134": "<PHONE>",
        "10[.]20[.]30[.]40": "<IP>",
        "3782 822463 10005": "<CARD>",
        "jo.doe[at]example.org": "<EMAIL>",
        "+1.20.30.40.50": "<PHONE>",
        "4111111111111112": "4111111111111112",
        "999.20.30.40": "999.20.30.40",
        "2024-03-02": "2024-03-02",
    }
    texts = [f"🙂 {prose(1)} write to {value} or come by" for value in replacements]
    detected = detect_pii(documents(spark, enumerate(texts)), tagger)
    redacted = collect_by_doc_id(
        detected.withColumn("text", redact_spans(F.col("text"), F.col("pii_spans"))),
        "text",
    )
    expected = [text.replace(*pair) for text, pair in zip(texts, replacements.items())]
    assert [redacted[doc_id][-50:] for doc_id in range(len(texts))] == [
        t[-50:] for t in expected
    ]
    assert redacted[0] == expected[0]


def test_redaction_handles_long_email_lists_nulls_and_invalid_utf8(spark):
    # The addresses are synthetic. Each text is deliberately prefixed with truncated UTF-8.
    docs = documents(spark, [(1, "jo@example.org " * 50_000), (2, None), (3, "")])
    docs = docs.withColumn("text", F.concat(F.lit(b"\xf0\x9f ").cast("string"), "text"))
    detected = detect_pii(docs, None)
    redacted = collect_by_doc_id(
        detected.withColumn("text", redact_spans(F.col("text"), F.col("pii_spans"))),
        "text",
    )
    assert redacted == {1: "\ufffd " + "<EMAIL> " * 50_000, 2: None, 3: "\ufffd "}


def test_pii_query_includes_all_pattern_spans_and_few_extra_spans(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir, "documents")
    }
    rows = queries.personal_data(spark, sample_dir).collect()
    n_docs_with_extra_spans = 0
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        expected = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            entry for entry in row.spans.split(",") if entry in expected
        ] == expected
        n_docs_with_extra_spans += row.spans != ",".join(expected)
    assert n_docs_with_extra_spans <= 0.005 * len(rows)
