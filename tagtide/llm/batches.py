"""Vectorized helpers for Arrow text batches, so that tasks process many words per Python call."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20
WHITESPACE = " \t\n\x0b\x0c\r"

_IS_NON_WHITESPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers of SplitMix64.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

T = TypeVar("T")


def iter_text_slices(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield each batch in slices of about ``limit`` bytes, without splitting any text."""
    for texts in batches:
        for start, end in iter_slice_bounds(to_bytes_and_offsets(texts)[1], limit):
            yield texts[start:end]


def iter_slice_bounds(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield item ranges that span at most ``limit`` units of ``offsets``, or one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and its zero-based offsets."""
    _, offset_buffer, data_buffer = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Combine each ``hashes[start : start + count]`` into one hash. Counts must be positive."""
    group_ids, positions = ragged_indices(counts)
    terms = mix64(
        hashes[starts[group_ids] + positions] + positions.astype(np.uint64) * _GOLDEN
    )
    return np.add.reduceat(terms, counts_to_offsets(counts)[:-1])


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class (0 to 255) of the character it belongs to."""
    ascii_table = bytes(classify(chr(code)) for code in range(128)) + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    codes = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.int32
    )
    lookup = np.bincount(codes)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [classify(chr(code)) for code in distinct_codes]
    classes[non_ascii] = np.repeat(
        lookup[codes], 2 + (codes >= 0x800).astype(int) + (codes >= 0x10000)
    )
    return classes


@dataclass(frozen=True)
class Words:
    """The words of a text batch, as byte ranges. Text i has words bounds[i] to bounds[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        data, offsets = to_bytes_and_offsets(texts)
        classes = np.frombuffer(data.tobytes().translate(_IS_NON_WHITESPACE), np.uint8)
        return cls.of_classes(data, offsets, classes)

    @classmethod
    def of_characters(cls, texts: pa.Array, classify: Callable[[str], int]) -> "Words":
        """Split texts into runs of characters of the same class, dropping class 0."""
        data, offsets = to_bytes_and_offsets(texts)
        return cls.of_classes(data, offsets, classify_bytes(data, classify))

    @classmethod
    def of_classes(
        cls, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
    ) -> "Words":
        """Split texts into runs of bytes of the same class, dropping class 0."""
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return cls(
            data, starts, boundaries[word_runs + 1], np.searchsorted(starts, offsets)
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        offsets = np.zeros(2 * len(self.starts) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        return distinct(gaps_and_words.take(np.arange(1, len(offsets), 2)))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        word_hashes = mix64(
            u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        counts = (lengths[long_words] - 1) >> 3
        word_idx, block_idx = ragged_indices(counts)
        offsets = self.starts[long_words][word_idx] + 8 * (block_idx + 1)
        blocks = mix64(
            u64_view[offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.ends[long_words][word_idx] - offsets, 8)]
        )
        word_hashes[long_words] += hash_sequences(
            blocks, counts_to_offsets(counts), counts
        )
        return mix64(word_hashes + lengths.astype(np.uint64))


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each value's index."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp)


def hash_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every word n-gram that lies within a single text."""
    count = max(0, len(hashes) - n + 1)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, n):
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[offset : offset + count]
    starts = np.flatnonzero(text_ids[:count] == text_ids[n - 1 : n - 1 + count])
    return starts, mix64(ngram_hashes[starts] + np.uint64(n))


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], [*fields]
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], source: object
) -> Callable[[], T]:
    """Return a getter for tasks that calls ``factory(source)`` once per Python worker.

    ``source`` is broadcast, so it must be small, like a vocabulary. A worker reuses its copy of a
    broadcast variable across tasks, which preserves the result and any caches it holds.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> T:
        if "made" not in broadcast.value:
            broadcast.value["made"] = factory(broadcast.value["source"])
        return broadcast.value["made"]

    return get_or_create
