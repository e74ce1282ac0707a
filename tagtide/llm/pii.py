"""Detect PII using regex patterns and a character-level tagger applied to every text.

The patterns match standard formats. The tagger catches variants they miss, such as a phone number
without a country code or ``name [at] host [dot] org``. See ``pii_training`` for how it is trained.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import counts_to_offsets, ragged_indices, iter_text_slices
from tagtide.llm.columns import sanitized_text
from tagtide.llm.pii_patterns import (
    PII_KINDS,
    Span,
    sort_spans,
    is_plausible_pii,
    find_pattern_spans,
)
from tagtide.llm.sequence_tagger import OUTSIDE_TAG, Tagger

# BIO tagging: 0 is outside. For kind k, 2k + 1 is the begin tag and 2k + 2 is the inside tag.
TAG_COUNT = 1 + 2 * len(PII_KINDS)
# One symbol per ASCII character, with digits normalized to "0", plus one for all non-ASCII.
SYMBOL_COUNT = 129
WINDOW_CORE, WINDOW_MARGIN = 320, 32

_WINDOWS_PER_BATCH = 1024
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def detect_pii(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add ``pii_spans`` with the ``kind``, ``start``, ``end`` and ``by_pattern`` of each match.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by kind, then by start.
    Pattern matches are always included. A predicted span is added if it passes validation for its
    kind and overlaps no pattern match. If ``tagger`` is None, only the patterns are used. Null and
    empty texts have no spans. Rows are processed independently without a shuffle, so duplicate rows
    get identical results.
    """
    return docs.withColumn("pii_spans", detect_pii_spans(tagger))


def detect_pii_spans(tagger: Tagger | None) -> Column:
    """Return the PII spans for the full ``text``. See ``detect_pii`` for details."""

    @F.arrow_udf("array<struct<kind string, start int, end int, by_pattern boolean>>")
    def detect_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_slices(batches):
            texts = batch.to_pylist()
            predicted_spans = (
                predict_spans(tagger, texts) if tagger else [[]] * len(texts)
            )
            yield pa.array(
                list(map(_merge_with_pattern_spans, texts, predicted_spans)),
                pa.list_(_SPAN_TYPE),
            )

    return detect_udf(sanitized_text())


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span, or group of overlapping spans, with a placeholder such as ``<EMAIL>``.

    Uses a single pass regardless of span count. Null text stays null; null spans count as empty.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans_per_text: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans_per_text.to_pylist()), pa.string()
        )

    # Span offsets refer to the sanitized text, so invalid UTF-8 bytes would misalign them.
    return redact_udf(F.make_valid_utf8(text), spans)


def encode_symbols(text: str) -> np.ndarray:
    """Encode each character as a symbol id in the tagger's vocabulary."""
    codes = np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), SYMBOL_COUNT - 1
    )
    return np.frombuffer(
        codes.astype(np.uint8).tobytes().translate(_DIGITS_AS_ZERO), np.uint8
    )


def predict_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Run the tagger over overlapping windows of each text and convert the merged tags to spans.

    Each character is tagged by the window whose core contains it, so it has context on both sides.
    Spans are then extracted from the full text and can cross any number of window boundaries.
    """
    window_counts = np.array([-(-len(text) // WINDOW_CORE) for text in texts], np.int64)
    padded_lengths = window_counts * WINDOW_CORE + 2 * WINDOW_MARGIN
    padded_texts = (
        (" " * WINDOW_MARGIN + text).ljust(length)
        for text, length in zip(texts, padded_lengths)
    )
    symbols = encode_symbols("".join(padded_texts))
    text_indices, window_indices = ragged_indices(window_counts)
    window_starts = (
        counts_to_offsets(padded_lengths)[text_indices] + window_indices * WINDOW_CORE
    )
    char_offsets = np.arange(WINDOW_CORE + 2 * WINDOW_MARGIN)[:, None]
    core_tags = np.empty((len(window_starts), WINDOW_CORE), np.int8)
    for batch_start in range(0, len(window_starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        core_tags[batch] = tagger.decode(symbols[window_starts[batch] + char_offsets])[
            WINDOW_MARGIN:-WINDOW_MARGIN
        ].T

    spans_per_text: list[list[Span]] = [[] for _ in texts]
    window_offsets = counts_to_offsets(window_counts)
    for index in np.unique(text_indices[core_tags.any(axis=1)]):
        tags = core_tags[window_offsets[index] : window_offsets[index + 1]].ravel()[
            : len(texts[index])
        ]
        spans_per_text[index] = _tags_to_spans(tags)
    return spans_per_text


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or not spans:
        return text
    segments, position = [], 0
    for start, end, kind in sorted(
        (span["start"], span["end"], span["kind"]) for span in spans
    ):
        if start >= position:
            segments += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join([*segments, text[position:]])


def _tags_to_spans(tags: np.ndarray) -> list[Span]:
    kind_ids = (tags + 1) // 2
    boundaries = np.flatnonzero(
        np.diff(kind_ids, prepend=-1, append=-1) | np.append(tags % 2, 0)
    ).tolist()
    runs = zip(boundaries, boundaries[1:])
    return [
        Span(PII_KINDS[kind_ids[start] - 1], start, end)
        for start, end in runs
        if tags[start] != OUTSIDE_TAG
    ]


def _merge_with_pattern_spans(
    text: str, tagged: list[Span]
) -> list[tuple[str, int, int, bool]]:
    pattern_spans = find_pattern_spans(text)
    pattern_mask = np.zeros(len(text) if tagged else 0, bool)
    for _, start, end in pattern_spans:
        pattern_mask[start:end] = True
    non_overlapping = (
        span for span in tagged if not pattern_mask[span.start : span.end].any()
    )
    valid_predictions = {span for span in non_overlapping if _is_valid_span(text, span)}
    return [
        (*span, span not in valid_predictions)
        for span in sort_spans([*pattern_spans, *valid_predictions])
    ]


def _is_valid_span(text: str, span: Span) -> bool:
    """Check that a predicted span is plausible PII and not part of a longer word or number."""
    kind, start, end = span
    adjacent_chars = text[max(0, start - 1) : start] + text[end : end + 1]
    return not any(map(str.isalnum, adjacent_chars)) and is_plausible_pii(
        kind, text[start:end]
    )
