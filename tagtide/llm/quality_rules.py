"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are learned.

No labels are needed. Expectation-maximization (EM) estimates each rule's accuracy from agreement
between rules. A document's votes are then combined into a probability that it is good, so a single
outlier metric does not reject it. Metrics and scores are computed in the JVM with DataFrame functions.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.evaluation import evaluate_once
from tagtide.llm.columns import let, index_range, sanitized_text, expand_struct
from tagtide.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fitting collects one count per distinct vote pattern, and there are up to 3 ** len(rules) of them.
MAX_RULES = 12

# EM starts from a prior that rules are mostly correct, weighted as a pseudo-count of ten votes.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 10
_TOLERANCE = 1e-7
_MAX_STEPS = 1000
# Letters, with one optional opening mark and optional common trailing punctuation.
_PLAIN_WORD_PATTERN = r"""^[("'«“„¿¡]?\p{L}[\p{L}\p{M}'’-]*+[)"»”]?[.,;:!?]?[)"»”]?$"""


@dataclass(frozen=True)
class Rule:
    """SQL predicates on the columns of ``add_text_metrics``. A rule abstains if neither is true."""

    good: str = "false"
    bad: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = {
    "symbols": Rule(bad="n_symbols > 0.1 * n_words"),
    "letters": Rule(bad="n_letters < 0.8 * word_chars"),
    "capitals": Rule(bad="n_capitals > 0.3 * n_letters"),
    "exclamations": Rule(bad="n_exclamations > 0.1 * n_words"),
    "word_length": Rule(bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    "repeated_lines": Rule(bad="n_dup_lines > 0.3 * n_lines"),
    "repeated_phrases": Rule(bad="n_repeat_words > 0.3 * n_words"),
    "plain_words": Rule(
        good="n_plain_words > 0.85 * n_words", bad="n_plain_words < 0.65 * n_words"
    ),
    "sentences": Rule(
        good="n_sentences >= 3 AND n_words BETWEEN 4 * n_sentences AND 40 * n_sentences",
        bad="n_words > 100 * (n_sentences + 1)",
    ),
}


@dataclass(frozen=True)
class RuleModel:
    """A fitted label model: the fraction of good documents and each rule's accuracy when voting."""

    rules: Mapping[str, Rule]
    good_share: float
    accuracies: Mapping[str, float]


def assess_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Compute text metrics once, fit the rule model on all documents, and apply it to them.

    The result has the columns of ``add_text_metrics`` and ``apply_rule_model``, except ``text``.
    """
    metrics_df = materialize(add_text_metrics(docs).drop("text"))
    return apply_rule_model(metrics_df, fit_rule_model(metrics_df, rules))


def remove_low_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, with only their original columns.

    Texts are scanned twice, to fit the model and to apply it, and are never shuffled or persisted.
    """
    packed_df = docs.select("text", F.struct("*").alias("row"))
    metrics_df = expand_struct(packed_df, evaluate_once(_text_counts()))
    return (
        apply_rule_model(metrics_df, fit_rule_model(metrics_df, rules))
        .filter("kept")
        .select("row.*")
    )


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the count columns that rules vote on. All are 0 for null or empty text.

    Words are split on ASCII whitespace. ``n_words`` counts them, ``word_chars`` counts their code
    points, and ``n_plain_words`` counts those made of letters with common punctuation.
    ``n_repeat_words`` counts words in a trigram that occurs more than once. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_symbols`` counts
    the characters ``#*$%&|<>``. Also adds ``n_letters``, ``n_capitals``, ``n_exclamations`` and
    ``n_sentences``.
    """
    return expand_struct(docs, _text_counts())


def _text_counts() -> Column:
    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return F.regexp_count(text, F.lit(pattern))

        word_chars = F.length(F.concat_ws("", words))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": word_chars - count_matches(r"[^\p{L}\p{M}\s]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_exclamations": count_matches("!"),
            "n_sentences": count_matches(r"[.!?](?<![.!?].)(?!\S)"),
            "n_plain_words": F.size(
                F.filter(words, lambda word: word.rlike(_PLAIN_WORD_PATTERN))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def split_and_count(text: Column) -> Column:
        words_expr = F.array_remove(
            F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), ""
        )
        lines_expr = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        return let(
            words_expr,
            lambda words: let(
                lines_expr, lambda lines: build_counts(text, words, lines)
            ),
        )

    return let(sanitized_text(), split_and_count)


def fit_rule_model(
    metrics_df: DataFrame, rules: Mapping[str, Rule] = RULES
) -> RuleModel:
    """Estimate rule accuracies from the votes on all rows, assuming independent rule errors.

    Spark counts the rows per vote pattern, and EM runs on that small aggregate on the driver.
    Accuracies are floored at 0.5 so that votes are never inverted. A rule that always abstains
    keeps its prior accuracy, as do all rules when the input is empty.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    vote_pattern = F.array(*(rule.vote() for rule in rules.values()))
    pattern_counts = sorted(metrics_df.groupBy(vote_pattern).count().collect())
    num_docs = sum(count for _, count in pattern_counts)
    good_share, accuracies = 0.5, [_PRIOR_ACCURACY] * len(rules)
    for _ in range(_MAX_STEPS):
        expected_good, expected_correct, vote_counts = (
            0.0,
            [0.0] * len(rules),
            [0] * len(rules),
        )
        for votes, count in pattern_counts:
            evidence = sum(
                vote * _log_odds(accuracy) for vote, accuracy in zip(votes, accuracies)
            )
            posterior = 1 / (1 + math.exp(-_log_odds(good_share) - evidence))
            expected_good += count * posterior
            for i, vote in enumerate(votes):
                vote_counts[i] += count * abs(vote)
                expected_correct[i] += (
                    count * abs(vote) * (posterior if vote > 0 else 1 - posterior)
                )
        prev_params = [good_share, *accuracies]
        good_share = (expected_good + 1) / (num_docs + 2)
        accuracies = [
            max(
                0.5, (correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (total + _PRIOR_VOTES)
            )
            for correct, total in zip(expected_correct, vote_counts)
        ]
        if math.dist(prev_params, [good_share, *accuracies]) < _TOLERANCE:
            break
    return RuleModel(rules, good_share, dict(zip(rules, accuracies)))


def apply_rule_model(
    metrics_df: DataFrame, model: RuleModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, ``kept``, the posterior ``p_good`` and ``objections`` (failed rules).

    Texts with fewer than MIN_WORDS words (including null and empty texts) or more than
    MAX_REPEAT_PERCENT repeated words fail regardless of the votes. The rest are kept if
    ``p_good >= threshold``. Rows are scored independently, so duplicate rows get identical results.
    """
    votes = {name: rule.vote() for name, rule in model.rules.items()}
    evidence = sum(
        vote * _log_odds(model.accuracies[name]) for name, vote in votes.items()
    )
    p_good = 1 / (1 + F.exp(-(evidence + _log_odds(model.good_share))))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    failed_rules = F.array(*(F.when(vote < 0, name) for name, vote in votes.items()))
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (p_good >= threshold),
            "p_good": p_good,
            "objections": F.array_compact(failed_rules),
        }
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram, by sorting within each row.

    Sorting integers is fast, so each trigram is first packed into a long, with its hash in the high
    bits and its position in the low bits. The few candidates with a duplicate hash are then sorted
    and compared by their text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    packed = F.transform(
        index_range(F.size(words) - 2),
        lambda i: F.shiftleft(F.xxhash64(*get_trigram(i)), 32) + i,
    )
    candidates = F.transform(
        _find_duplicate_entries(packed, lambda entry: F.shiftright(entry, 32)),
        unpack_trigram,
    )
    starts = _find_duplicate_entries(candidates, lambda entry: entry["words"])["start"]
    covered_positions = F.flatten(
        F.transform(starts, lambda i: F.array(i, i + 1, i + 2))
    )
    return F.size(F.array_distinct(covered_positions))


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate ``key``. Entries must sort primarily by that key."""

    def is_duplicate(sorted_entries: Column, entry: Column, index: Column) -> Column:
        prev_key, next_key = (
            key(F.get(sorted_entries, index + offset)) for offset in (-1, 1)
        )
        return (key(entry) == prev_key) | (key(entry) == next_key)

    return let(
        F.sort_array(entries),
        lambda sorted_entries: F.filter(
            sorted_entries, lambda x, i: is_duplicate(sorted_entries, x, i)
        ),
    )
