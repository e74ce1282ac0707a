"""A memory-bounded cache of token ids per word, reused across batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtide.llm.batches import to_bytes_and_offsets

CACHE_BYTES = 40 << 20


class TokenIdCache:
    """Calls ``encode`` only for cache misses. ``encode`` must return 32-bit ids as raw bytes.

    Words and ids are stored in two Arrow arrays, a fifth the size of a dict. A full cache evicts
    its newer half, since the most frequent words in a corpus tend to appear first.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], limit: int = CACHE_BYTES
    ):
        self._encode, self._limit = encode, limit
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(
        self, words: pa.Array, word_indices: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of a batch of texts and each text's offsets into them.

        ``words`` must be distinct, and text i consists of
        ``words[word_indices[text_offsets[i]:text_offsets[i + 1]]]``.
        """
        data, offsets = to_bytes_and_offsets(
            self._ids_of(words.cast(pa.string())).take(word_indices)
        )
        return data.view(np.uint32), offsets[text_offsets] // 4

    def _ids_of(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > self._limit:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # The hash table is built on the batch, which is small, and probed with the cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode(words.take(misses))])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)
