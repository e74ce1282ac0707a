"""Encoding texts with the ``tokenizers`` library, once per distinct word where that is exact."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tagtide.llm.batches import (
    WHITESPACE,
    Words,
    binary_array,
    distinct,
    counts_to_offsets,
    to_bytes_and_offsets,
)
from tagtide.llm.id_cache import TokenIdCache

_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_CLAUSE_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))
_IS_NON_WHITESPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
_WORDS_PER_LINE = 24
_TOKENIZER_BATCH_SIZE = 64

# Shows whether a tokenizer's ids depend on spacing, case, or what follows a word.
_PROBE_TEXT = "The  quick, brown Fox.\nIt's 12.5 km;\tNOT far!? Yes: a.b,c\x0b\x0c\r café... the end "


class WordTokenizer:
    """Gives the ids that the library gives for a whole text, without special tokens added.

    A corpus repeats its words, and the library spends far longer on a word than a lookup does. If a
    tokenizer drops white space, ignores case and splits punctuation from letters, each distinct
    word is encoded once. That is tried on a probe text; any other tokenizer gets whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = TokenIdCache(self._encode_new)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[[*vocabulary.values()]] = [
                name.endswith(suffix) for name in vocabulary
            ]
        probe_ids = self._encode_words(pa.array([_PROBE_TEXT]))[0]
        self.by_word = np.array_equal(probe_ids, self._encode_whole([_PROBE_TEXT])[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets between texts."""
        return (
            self._encode_words(texts)
            if self.by_word
            else self._encode_whole(texts.to_pylist())
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = []
        for start in range(0, len(texts), _TOKENIZER_BATCH_SIZE):
            some = texts[start : start + _TOKENIZER_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            lists += [encoding.ids for encoding in encodings]
        ids = np.fromiter(itertools.chain.from_iterable(lists), np.uint32)
        return ids, counts_to_offsets(list(map(len, lists)))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _split_words(texts)
        spellings, spelling_of_word = words.distinct()
        lowered = pc.if_else(
            pc.ascii_is_alpha(spellings), pc.ascii_lower(spellings), spellings
        )
        forms, form_of_spelling = distinct(lowered)
        return self._cache.encode(
            forms, form_of_spelling[spelling_of_word], words.bounds
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        is_plain = np.asarray(pc.utf8_is_alpha(words))
        plain, others = (
            np.asarray(words.filter(mask)).tolist() for mask in (is_plain, ~is_plain)
        )
        encoded = self._encode_in_lines(plain), self._encode_whole(others)
        order = np.concatenate([np.flatnonzero(is_plain), np.flatnonzero(~is_plain)])
        return pa.concat_arrays([binary_array(*ids) for ids in encoded]).take(
            np.argsort(order)
        )

    def _encode_in_lines(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of letters many to a text, which is faster, if their ends can be told."""
        starts = range(0, len(words), _WORDS_PER_LINE)
        ids, _ = self._encode_whole(
            [" ".join(words[at : at + _WORDS_PER_LINE]) for at in starts]
        )
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._encode_whole(words)
        )


def _split_words(texts: pa.Array) -> Words:
    """Cut at ASCII white space, and between an ASCII letter and a clause mark that follows it."""
    data, offsets = to_bytes_and_offsets(texts)
    raw = data.tobytes()
    letters, marks, in_word = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_IS_LETTER, _IS_CLAUSE_PUNCTUATION, _IS_NON_WHITESPACE)
    )
    cuts = np.concatenate([offsets, np.flatnonzero(letters[:-1] & marks[1:]) + 1])
    words = Words.of_classes(data, cuts, in_word)
    return Words(data, words.starts, words.ends, words.bounds[: len(offsets)])
