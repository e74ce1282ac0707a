"""Word shingling, MinHash signatures, and near-duplicate clustering within a bounded block."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tagtide.llm.batches import (
    Words,
    mix64,
    hash_ngrams,
    counts_to_offsets,
    ragged_indices,
    hash_sequences,
    iter_slice_bounds,
    to_bytes_and_offsets,
)

# Shingles per chunk, sized to stay in the CPU cache while all hash functions are applied.
_CACHED_SHINGLES = 1 << 16
# Prefilter margin, in standard deviations below the expected agreement of a pair at the threshold.
_SIGNATURE_MARGIN = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts match if their shingle Jaccard similarity reaches ``percent``.

    A signature has ``bands`` x ``rows`` values. With the defaults, the probability that a pair
    shares no band is 3 in 10 million at 85% similarity and 6 in 100,000 at 80%. It is far lower
    for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "percent is from 1 to 100, and the other settings are positive"
            )

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    @property
    def min_agreement(self) -> float:
        """Minimum number of matching MinHash values required for an exact set comparison."""
        expected = self.minima * self.percent / 100
        return expected - _SIGNATURE_MARGIN * math.sqrt(
            expected * (1 - self.percent / 100)
        )


@dataclass(frozen=True)
class ShingleSets:
    """Sorted 64-bit hashes of each text's distinct shingles, delimited by ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build shingle sets after lowercasing A-Z and splitting on ASCII whitespace.

        A text with fewer than ``shingle_words`` words uses its full word sequence as one shingle.
        """
        words = Words.between_spaces(pc.ascii_lower(texts))
        hashes, counts = words.hashes(), words.counts()
        sizes = np.maximum(counts - (shingle_words - 1), counts > 0)
        offsets = counts_to_offsets(sizes)
        is_short = (counts > 0) & (counts < shingle_words)
        is_full_text = np.repeat(is_short, sizes)
        shingles = np.empty(offsets[-1], np.uint64)
        shingles[is_full_text] = hash_sequences(
            hashes, words.bounds[:-1][is_short], counts[is_short]
        )
        shingles[~is_full_text] = hash_ngrams(hashes, words.owners(), shingle_words)[1]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return cls(shingles[unique_indices], np.searchsorted(unique_indices, offsets))

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Compute a MinHash signature of length ``num_hashes`` per set. Empty sets get zeros.

        The hash functions come from the multiply-shift family, (a * key + b) mod 2 ** 32 with odd
        a, and are applied to 32 bits of each shingle hash.
        """
        constants = mix64(np.arange(1, 2 * num_hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        hash_params = list(
            zip(constants[:num_hashes] | np.uint32(1), constants[num_hashes:])
        )
        non_empty = np.flatnonzero(self.sizes())
        offsets = np.append(self.offsets[non_empty], len(self.hashes))
        min_hashes = np.empty((num_hashes, len(non_empty)), np.uint32)
        for start, end in iter_slice_bounds(offsets, _CACHED_SHINGLES):
            keys = self.hashes[offsets[start] : offsets[end]].astype(np.uint32)
            starts = offsets[start:end] - offsets[start]
            values = np.empty_like(keys)
            for row, (factor, addend) in zip(min_hashes[:, start:end], hash_params):
                np.multiply(keys, factor, out=values)
                values += addend
                np.minimum.reduceat(values, starts, out=row)
        signatures = np.zeros((len(self.offsets) - 1, num_hashes), np.uint32)
        signatures[non_empty] = min_hashes.T
        return signatures


def band_keys(signatures: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    """Hash each signature band to an LSH bucket key, using a different seed for each band."""
    bands = signatures.reshape(len(signatures), similarity.bands, similarity.rows)
    keys = mix64(np.arange(1, similarity.bands + 1, dtype=np.uint64))
    for row in range(similarity.rows):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def cluster_block(
    signatures: pa.Array,
    shingle_sets: pa.Array,
    probes: np.ndarray,
    targets: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Label each set with its connected component, using matching probe-target pairs as edges.

    Already connected pairs are skipped, so near-duplicates cost about one comparison each. Other
    pairs are prefiltered on their one-byte MinHash values, then verified on their full sets.
    """
    sketches = to_bytes_and_offsets(signatures)[0].reshape(
        len(signatures), similarity.minima
    )
    data, byte_offsets = to_bytes_and_offsets(shingle_sets)
    offsets = byte_offsets // 8
    sizes = np.diff(offsets)
    shingle_ids, unique_shingles = pd.factorize(data.view(np.uint64))
    in_probe = np.zeros(len(unique_shingles), bool)
    labels = np.arange(len(sizes))
    for probe in probes:
        candidates = targets[labels[targets] != labels[probe]]
        agreement = np.count_nonzero(sketches[candidates] == sketches[probe], axis=1)
        candidates = candidates[agreement >= similarity.min_agreement]
        if not len(candidates):
            continue
        probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
        candidate_indices, positions = ragged_indices(sizes[candidates])
        in_probe[probe_shingles] = True
        is_shared = in_probe[
            shingle_ids[offsets[candidates][candidate_indices] + positions]
        ]
        in_probe[probe_shingles] = False
        intersection = np.add.reduceat(
            is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[probe] + sizes[candidates] - intersection
        should_merge = np.zeros(len(labels), bool)
        should_merge[
            labels[candidates[100 * intersection >= similarity.percent * union]]
        ] = True
        labels[should_merge[labels]] = labels[probe]
    return labels
