import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.batches import Words, binary_array, hash_ngrams, iter_text_slices
from tagtide.llm.id_cache import TokenIdCache

TEXTS = st.lists(st.text("ab \n\x00é漢🙂1", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_match_regex_tokenization(texts):
    batch = pa.array(["skipped", *texts])[1:]
    for words, pattern in [
        (Words.between_spaces(batch), r"[^ \n]+"),
        (Words.of_characters(batch, str.isalpha), r"[abé漢]+"),
    ]:
        expected = [re.findall(pattern, text) for text in texts]
        all_words = [word for text_words in expected for word in text_words]
        distinct_words, indices = words.distinct()
        assert distinct_words.take(indices).to_pylist() == all_words
        assert words.counts().tolist() == list(map(len, expected))
        hashes = words.hashes().tolist()
        assert (
            len(set(hashes)) == len(set(all_words)) == len(set(zip(hashes, all_words)))
        )


def test_ngrams_respect_text_boundaries_and_word_order():
    words = Words.between_spaces(pa.array(["a b c", "d", "b a b"]))
    start_indices, hashes = hash_ngrams(words.hashes(), words.owners(), 2)
    assert start_indices.tolist() == [0, 1, 4, 5]
    assert hashes[0] == hashes[3] != hashes[2]


def test_slices_are_bounded_without_splitting_texts():
    texts = ["aa", "bb", "c" * 20, "", "dd"]
    slices = [part.to_pylist() for part in iter_text_slices([pa.array(texts)], limit=4)]
    assert slices == [["aa", "bb"], ["c" * 20], ["", "dd"]]


def test_id_cache_encodes_each_word_once_and_is_correct_when_full():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        token_ids = np.array([int(word) for word in words.to_pylist()], np.uint32)
        return binary_array(token_ids, np.arange(len(words) + 1))

    def encode_cached(cache, numbers):
        words = pa.array(map(str, numbers))
        indices = np.arange(len(numbers))
        return cache.encode(words, indices, np.array([0, len(numbers)]))[0].tolist()

    large_cache = TokenIdCache(encode)
    small_cache = TokenIdCache(encode, limit=60)
    assert [
        encode_cached(large_cache, [1, 2]),
        encode_cached(large_cache, [3, 2, 1]),
    ] == [[1, 2], [3, 2, 1]]
    assert cache_misses == ["1", "2", "3"]
    for start in range(0, 40, 3):
        assert encode_cached(small_cache, range(start, start + 9)) == list(
            range(start, start + 9)
        )
