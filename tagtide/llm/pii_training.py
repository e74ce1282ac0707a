"""Train the PII tagger on a bounded sample of excerpts with labelled spans."""

import itertools
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.columns import sanitized_text
from tagtide.llm.groups import in_hash_sample
from tagtide.llm.pii import SYMBOL_COUNT, TAG_COUNT, detect_pii, encode_symbols
from tagtide.llm.pii_patterns import PII_KINDS, Span
from tagtide.llm.sequence_tagger import OUTSIDE_TAG, Tagger, train
from tagtide.storage.scratch import Workspace

# Lengths in characters of a span's left context, an excerpt and a training window.
_CONTEXT, _EXCERPT, _WINDOW = 32, 160, 64

# Data augmentation: alternative formats for each PII kind, and non-PII numbers as hard negatives.
_EMAIL_SEPARATORS = [
    ("@", "."),
    (" @ ", "."),
    ("[at]", "."),
    (" [at] ", " [dot] "),
    ("(at)", "(dot)"),
]
_IP_SEPARATORS = [".", "[.]", "(.)"]
_CARD_GROUPS = [(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (13,)]
_PHONE_FORMATS = [
    "({}) {}-{}",
    "({}) {} {}",
    "{}-{}-{}",
    "{}.{}.{}",
    "{} {} {}",
    "1-{}-{}-{}",
]
_HARD_NEGATIVES = [
    "2020-01-31",
    "31.01.2020",
    "12:30",
    "1,250.75",
    "(1999)",
    "2.4.1",
    "42",
    "123456",
]

Excerpt = tuple[str, list[Span]]


@dataclass(frozen=True)
class TaggerTrainingConfig:
    """Model size and training schedule. ``max_excerpts`` caps the size of the training set."""

    max_excerpts: int = 10_000
    width: int = 6
    units: int = 8
    steps: int = 400
    batch_size: int = 48
    learning_rate: float = 0.03
    seed: int = 0


def label_by_patterns(docs: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Generate weak labels by running the regex patterns on a sample of an unlabelled corpus.

    Samples about ``max_documents`` rows by a hash of id and text, or all rows if there are fewer.
    """
    fraction = max_documents / max(1, docs.count())
    return detect_pii(
        docs.filter(in_hash_sample(F.struct("doc_id", "text"), fraction)), None
    )


def fit_pii_tagger(
    labelled_df: DataFrame, config: TaggerTrainingConfig = TaggerTrainingConfig()
) -> Tagger | None:
    """Train a tagger on ``text`` and ``pii_spans`` (``kind``, ``start``, ``end``).

    Spark extracts one excerpt around each span, plus one per text. Training data is augmented with
    formats the patterns miss and with non-PII numbers, so the tagger generalizes beyond its labels.
    Spans of unknown kinds and duplicate excerpts are ignored. Returns None if there are no spans.
    """
    excerpts = _collect_excerpts(labelled_df, config.max_excerpts)
    if not any(spans for _, spans in excerpts):
        return None
    rng = np.random.default_rng(config.seed)
    tagger = Tagger.random(SYMBOL_COUNT, TAG_COUNT, config.width, config.units, rng)
    # Initialize all letters with the same embedding so that rare letters behave like common ones.
    tagger.embeddings[:, encode_symbols(string.ascii_letters + "é")] = (
        tagger.embeddings[:, :1]
    )
    learning_rates = config.learning_rate * np.minimum(
        1, np.linspace(2.5, 0.02, config.steps)
    )
    return train(tagger, _batches(excerpts, config), learning_rates.tolist())


def _collect_excerpts(labelled_df: DataFrame, limit: int) -> list[Excerpt]:
    valid_spans = F.filter(
        F.coalesce("pii_spans", F.array()),
        lambda span: span["kind"].isin(*PII_KINDS) & (span["start"] < span["end"]),
    )
    texts_df = labelled_df.select(
        sanitized_text().alias("text"), valid_spans.alias("spans")
    ).filter("text != ''")
    context_starts = F.transform(
        "spans", lambda span: F.greatest(span["start"] - _CONTEXT, F.lit(0))
    )
    hashed_start = F.pmod(F.hash("text"), F.length("text"))
    offset = F.col("at")
    overlapping_spans = F.filter(
        "spans",
        lambda span: (span["end"] > offset) & (span["start"] < offset + _EXCERPT),
    )
    relative_spans = F.transform(
        overlapping_spans,
        lambda s: F.struct(s["kind"], s["start"] - offset, s["end"] - offset),
    )
    excerpts_df = texts_df.withColumn(
        "at", F.explode(F.array_append(context_starts, hashed_start))
    ).select(
        F.substr("text", offset + 1, F.lit(_EXCERPT)).alias("text"),
        relative_spans.alias("spans"),
    )
    with Workspace() as workspace:
        deduped_df, count = workspace.save_measured(
            excerpts_df.distinct(), F.count("*")
        )
        sample_df = deduped_df.filter(
            in_hash_sample(F.col("text"), 1.05 * limit / max(1, count))
        )
        rows = sample_df.orderBy(F.xxhash64("text", "spans")).take(limit)
    return [(text, [Span(*span) for span in spans]) for text, spans in rows]


def _batches(
    excerpts: list[Excerpt], config: TaggerTrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, balanced across PII kinds and excerpts without PII."""
    rng = random.Random(config.seed)
    excerpts_by_kind: dict[str | None, list[Excerpt]] = {}
    for text, spans in excerpts:
        first_kind = min(spans, key=lambda span: span.start).kind if spans else None
        excerpts_by_kind.setdefault(first_kind, []).append((text, spans))
    strata = list(excerpts_by_kind.values())
    while True:
        windows = [
            _sample_training_window(*rng.choice(rng.choice(strata)), rng)
            for _ in range(config.batch_size)
        ]
        symbols = encode_symbols("".join(text for text, _ in windows)).reshape(
            -1, _WINDOW
        )
        yield symbols.T.copy(), np.array([tags for _, tags in windows]).T


def _sample_training_window(
    text: str, spans: list[Span], rng: random.Random
) -> tuple[str, list[int]]:
    """Return an augmented window and its tags, starting shortly before the excerpt's first span."""
    segments, position = [(" " * _CONTEXT, None)], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= position or not position:
            value = text[max(0, start) : end]
            is_complete = 0 <= start and end <= len(text)
            value = (
                _augment_pii_format(kind, value, rng)
                if is_complete and rng.random() < 0.7
                else value
            )
            segments += [
                (_augment_text(text[position : max(0, start)], rng), None),
                (value, kind),
            ]
            position = end
    segments += [(_augment_text(text[position:], rng), None), (" " * 2 * _WINDOW, None)]
    tags = []
    for segment, kind in segments:
        begin_tag = 2 * PII_KINDS.index(kind) + 1 if kind else OUTSIDE_TAG
        tags += [begin_tag, *[begin_tag + bool(kind)] * len(segment)][: len(segment)]
    start = (
        _CONTEXT
        + (len(segments[1][0]) if spans else _CONTEXT // 2)
        - rng.randrange(2, _CONTEXT)
    )
    augmented_text = "".join(segment for segment, _ in segments)
    return augmented_text[start : start + _WINDOW], tags[start : start + _WINDOW]


def _augment_pii_format(kind: str, value: str, rng: random.Random) -> str:
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        # Randomize letters and lengths so the tagger does not overfit to one provider's name.
        at, dot = rng.choice(_EMAIL_SEPARATORS)
        word_pattern = rng.choice(["[A-Za-z]+", "[A-Za-z0-9]+"])
        local, _, domain = re.sub(
            word_pattern, lambda _: _random_word(rng), value
        ).rpartition("@")
        local = rng.choice(
            [local, local.title(), local.replace(".", ""), local.replace(".", "_")]
        )
        return local + at + dot.join(domain.split(".")[-rng.randint(2, 3) :])
    if kind == "ip":
        return value.replace(".", rng.choice(_IP_SEPARATORS))
    if kind == "card":
        offsets = itertools.accumulate(rng.choice(_CARD_GROUPS), initial=0)
        groups = (digits[start:end] for start, end in itertools.pairwise(offsets))
        return rng.choice(["", " ", "-", "."]).join(groups)
    return rng.choice(_PHONE_FORMATS).format(digits[-10:-7], digits[-7:-4], digits[-4:])


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase + "aeiot", k=rng.randint(2, 8)))


def _augment_text(text: str, rng: random.Random) -> str:
    """Randomly replace lowercase sequences and/or insert a hard negative near the start."""
    if rng.random() < 0.4:
        text = re.sub("[a-z]+", lambda _: _random_word(rng), text)
    words = text.split(" ")
    if len(words) > 3 and rng.random() < 0.4:
        words.insert(
            rng.randrange(2, min(len(words) - 1, 8)), rng.choice(_HARD_NEGATIVES)
        )
    return " ".join(words)
