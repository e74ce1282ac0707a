"""Language identification with one unigram model per language over a fixed piece vocabulary.

The likelihood of a text is summed over all its segmentations into pieces, so no single tokenizer's
segmentation favours a language. Pieces do not cross word boundaries, so both training and scoring
operate on distinct words. A word is a run of letters, lowercased and prefixed with a space.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import (
    Words,
    distinct,
    iter_slice_bounds,
    struct_array,
    iter_text_slices,
    to_bytes_and_offsets,
)
from tagtide.llm.columns import sanitized_text, expand_struct
from tagtide.llm.segmentation import Lattice, PieceTrie
from tagtide.storage.scratch import Workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Interpolation weights for the pooled (all-language) and uniform distributions. Smoothing bounds
# the influence of any one piece, so a rare or unseen piece cannot dominate a text's score.
_POOLED_SMOOTHING_WEIGHT = 0.02
_UNIFORM_SMOOTHING_WEIGHT = 0.001
_TEXT_SLICE_BYTES = 6 << 20
_LATTICE_BYTES = 128 << 10


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models where ``probabilities[i, j]`` is P(``trie.pieces[j]`` | ``languages[i]``)."""

    trie: PieceTrie
    languages: list[str]
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per language and one column per text."""
        words, forms, form_indices = _extract_word_forms(texts)
        form_scores = np.empty((len(self.languages), len(forms)))
        for block, lattice in self.lattices(forms):
            form_scores[:, block] = [
                lattice.log_likelihoods(row) for row in self.probabilities
            ]
        text_indices = words.owners()
        return np.array(
            [
                np.bincount(text_indices, row[form_indices], len(texts))
                for row in form_scores
            ]
        )

    def lattices(self, forms: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        for start, end in iter_slice_bounds(
            to_bytes_and_offsets(forms)[1], _LATTICE_BYTES
        ):
            yield slice(start, end), Lattice(self.trie, forms[start:end])


def fit_language_model(
    labelled: DataFrame, pieces: Iterable[bytes], iterations: int = 3
) -> LanguageModel:
    """Fit piece probabilities to ``text`` and ``lang`` by expectation-maximisation.

    Word counts are computed once, and each iteration reads only the counts table. Rows with a null
    language or no words are ignored, and duplicate rows are counted each time. The model has
    languages x pieces parameters. Raises ValueError for more than MAX_LANGUAGES languages.
    """
    trie = PieceTrie(pieces)
    with Workspace() as workspace:
        word_counts = workspace.save(_count_words(labelled))
        language_rows = (
            word_counts.select("lang")
            .distinct()
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        languages = [row.lang for row in language_rows]
        uniform = np.full((len(languages), len(trie.pieces)), 1 / len(trie.pieces))
        model = LanguageModel(trie, languages, uniform)
        for _ in range(iterations if languages else 0):
            model = LanguageModel(
                trie,
                languages,
                _smooth_probabilities(_compute_expected_counts(word_counts, model)),
            )
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its posterior ``score``.

    The prior is uniform, and ties go to the first language in code-point order. Texts that are null
    or have no letters get ``und`` and 0, as do all texts if the model has no languages.
    Rows are scored independently without a shuffle, so duplicate rows get identical results.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, _TEXT_SLICE_BYTES):
            label_indices = np.full(len(texts), len(model.languages))
            score = np.zeros(len(texts))
            if model.languages:
                has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
                log_likelihoods = model.log_likelihoods(texts)[:, has_letter]
                label_indices[has_letter] = log_likelihoods.argmax(axis=0)
                score[has_letter] = 1 / np.exp(
                    log_likelihoods - log_likelihoods.max(axis=0)
                ).sum(axis=0)
            yield struct_array(lang_pred=labels.take(label_indices), score=score)

    return expand_struct(docs, predict(sanitized_text()))


def _extract_word_forms(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the words, their distinct normalised forms, and the form index of each word."""
    words = Words.of_characters(
        texts, lambda char: unicodedata.category(char)[0] in "LM"
    )
    spellings, spelling_indices = words.distinct()
    normalised = pc.utf8_replace_slice(pc.utf8_lower(spellings), 0, 0, " ")
    forms, spelling_to_form = distinct(normalised)
    return words, forms.cast(pa.string()), spelling_to_form[spelling_indices]


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(labelled: DataFrame) -> DataFrame:
    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            for texts in iter_text_slices([batch["text"]], _TEXT_SLICE_BYTES):
                _, forms, form_indices = _extract_word_forms(texts)
                counts = np.bincount(form_indices, minlength=len(forms))
                languages = pa.repeat(language, len(forms))
                yield pa.record_batch(
                    {"lang": languages, "word": forms, "uses": counts}
                )

    return (
        labelled.select(F.col("lang").cast("string"), sanitized_text().alias("text"))
        .filter(F.col("lang").isNotNull())
        .mapInArrow(count_partition_words, "lang string, word string, uses long")
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
    )


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute expected piece counts (the E-step), aggregating per partition before the shuffle."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros_like(model.probabilities)
        for language, batch in _split_by_language(batches):
            row = model.languages.index(language)
            frequencies = batch["uses"].to_numpy()
            for block, lattice in model.lattices(batch["word"]):
                expected_counts[row] += lattice.expected_uses(
                    model.probabilities[row], frequencies[block]
                )
        cells = np.flatnonzero(expected_counts)
        yield pa.record_batch({"cell": cells, "uses": expected_counts.flat[cells]})

    partial_counts = word_counts.mapInArrow(
        aggregate_partition, "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    expected_counts = np.zeros_like(model.probabilities)
    expected_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return expected_counts


def _smooth_probabilities(counts: np.ndarray) -> np.ndarray:
    unsmoothed = counts / counts.sum(axis=1, keepdims=True)
    background = (
        _POOLED_SMOOTHING_WEIGHT * unsmoothed.mean(axis=0)
        + _UNIFORM_SMOOTHING_WEIGHT / unsmoothed.shape[1]
    )
    return (
        1 - _POOLED_SMOOTHING_WEIGHT - _UNIFORM_SMOOTHING_WEIGHT
    ) * unsmoothed + background
