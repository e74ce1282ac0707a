import random

import pytest
from pyspark.sql import functions as F

from tagtide.llm import queries
from tagtide.llm.quality_rules import (
    MAX_RULES,
    Rule,
    assess_quality,
    fit_rule_model,
    add_text_metrics,
    remove_low_quality,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    prose,
    read_parquet_rows,
    table,
)


def test_estimates_rule_accuracies_from_unlabeled_votes(spark):
    rng = random.Random(1)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.6}

    def sample_votes() -> list[int]:
        label = 1 if rng.random() < 0.7 else -1
        votes = (
            label if rng.random() < accuracy else -label
            for accuracy in accuracies.values()
        )
        return [vote * (rng.random() < 0.8) for vote in votes]

    votes = table(
        spark, "a int, b int, c int, d int", [sample_votes() for _ in range(20_000)]
    )
    model = fit_rule_model(
        votes, {name: Rule(f"{name} > 0", f"{name} < 0") for name in accuracies}
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_tolerates_one_rule_violation_but_rejects_multiple(spark):
    # Generate low-quality texts by appending symbols to every word.
    noisy_texts = [prose(seed).replace(" ", "### ") for seed in range(10)]
    repeated_lines_text = "\nOh.\n".join(prose(seed, 27) for seed in range(200, 208))
    texts = [
        repeated_lines_text,
        prose(50, 49),
        *noisy_texts,
        *map(prose, range(100, 160)),
    ]
    rows = (
        assess_quality(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert (rows[0].objections, rows[0].kept) == (["repeated_lines"], True)
    assert (rows[1].p_good > 0.5, rows[1].base_failed, rows[1].kept) == (
        True,
        True,
        False,
    )
    assert [row.kept for row in rows[2:]] == [False] * 10 + [True] * 60


def test_hash_collisions_in_long_text_are_not_counted_as_repeats(spark):
    unique_words = " ".join(map(str, range(250_000)))
    metrics = add_text_metrics(documents(spark, [(1, f"{unique_words} 5 6 7 8")]))
    assert collect_by_doc_id(metrics, "n_repeat_words") == {1: 8}


def test_fit_raises_when_max_rules_is_exceeded(spark):
    with pytest.raises(ValueError, match="rules"):
        fit_rule_model(spark.range(1), {str(n): Rule() for n in range(MAX_RULES + 1)})


def test_rule_verdicts_match_unseen_labels(spark, sample_dir):
    predicted = collect_by_doc_id(
        queries.rule_verdicts(spark, sample_dir).filter("n_words >= 50"), "kept"
    )
    labels = [
        row
        for row in read_parquet_rows(sample_dir, "labels")
        if row["doc_id"] in predicted
    ]
    assert sum(
        predicted[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.98 * len(labels)


def test_remove_low_quality_preserves_accepted_rows_and_computes_metrics_once(spark):
    conflicting_columns = dict.fromkeys(["kept", "row", "n_words", "a.b"], F.lit("own"))
    docs = documents(spark, make_edge_case_rows()).withColumns(conflicting_columns)
    filtered = remove_low_quality(docs)
    accepted = assess_quality(docs).filter("kept").collect()
    rows = filtered.collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row.doc_id) for row in accepted
    )
    assert filtered.dtypes == docs.dtypes and {row[2:] for row in rows} == {
        ("own",) * 4
    }
    assert (
        filtered._jdf.queryExecution().executedPlan().toString().count("regexp_replace")
        == 1
    )
    assert remove_low_quality(docs.limit(0)).collect() == []
