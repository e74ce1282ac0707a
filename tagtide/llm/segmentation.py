"""Marginalize over all segmentations of words into subword pieces from a vocabulary."""

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa

from tagtide.llm.batches import counts_to_offsets, ragged_indices, to_bytes_and_offsets

# Longer words get a forced piece boundary every RUN_BYTES bytes. Together with per-byte scaling,
# this keeps products of piece probabilities as low as 1e-9 within the range of a double.
RUN_BYTES = 48
_SCALE_PER_BYTE = 1e3


class PieceTrie:
    """A trie of vocabulary pieces. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        multibyte_pieces = (piece for piece in pieces if 1 < len(piece) <= RUN_BYTES)
        self.pieces = [bytes([byte]) for byte in range(256)] + sorted(
            set(multibyte_pieces)
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(np.fromiter(children, np.int64))
        self.piece_at = np.full(len(children) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(self.pieces))
        self.scales = _SCALE_PER_BYTE ** np.array(
            [len(piece) for piece in self.pieces], float
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for its next byte, or 0 if there is no such child."""
        return self._steps.get_indexer(nodes << 8 | next_bytes) + 1


class Lattice:
    """A segmentation lattice of non-empty words. Each piece match is an edge between byte offsets.

    Edges are grouped by start offset within the word and by length. No two edges in a group share
    an endpoint, so each group is processed in one vectorized operation across all words.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = to_bytes_and_offsets(words)
        self._trie, self._word_count = trie, len(words)
        self._word_of_run, run_in_word = ragged_indices(
            -(-np.diff(offsets) // RUN_BYTES)
        )
        remaining_bytes = np.diff(offsets)[self._word_of_run] - run_in_word * RUN_BYTES
        self._run_bytes = np.minimum(remaining_bytes, RUN_BYTES)
        node_offsets = counts_to_offsets(self._run_bytes + 1)
        self._first = node_offsets[:-1]
        self._last = node_offsets[1:] - 1
        self._node_count = node_offsets[-1]

        run_ids, offset_in_run = ragged_indices(self._run_bytes)
        max_length = self._run_bytes[run_ids] - offset_in_run
        pos = np.argsort(offset_in_run.astype(np.uint8), kind="stable")
        state = np.stack(
            [pos, pos + run_ids[pos], offset_in_run[pos], max_length[pos]]
        ).astype(np.int32)
        nodes = np.zeros(len(pos), np.int64)
        groups = {}
        for length in range(1, RUN_BYTES + 1):
            if not len(nodes):
                break
            pos, source, offset_in_run, max_length = state
            nodes = trie.step(nodes, data[pos + (length - 1)])
            piece_ids = trie.piece_at[nodes]
            matches = np.flatnonzero(piece_ids >= 0)
            split_indices = np.searchsorted(
                offset_in_run[matches], np.arange(1, RUN_BYTES)
            )
            for start, edges in enumerate(np.split(matches, split_indices)):
                if len(edges):
                    groups[start, length] = (
                        source[edges].astype(np.intp),
                        length,
                        piece_ids[edges],
                    )
            active = np.flatnonzero((nodes > 0) & (max_length > length))
            state = state.take(active, axis=1)
            nodes = nodes[active]
        self._groups = [groups[key] for key in sorted(groups)]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        scaled_likelihoods = self._forward(probabilities * self._trie.scales)[
            self._last
        ]
        run_log_likelihoods = np.log(scaled_likelihoods) - self._run_bytes * np.log(
            _SCALE_PER_BYTE
        )
        return np.bincount(self._word_of_run, run_log_likelihoods, self._word_count)

    def expected_uses(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count over all segmentations using forward-backward."""
        weights = probabilities * self._trie.scales
        alpha = self._forward(weights)
        beta = np.zeros(self._node_count)
        beta[self._last] = 1
        node_scales = np.repeat(
            word_counts[self._word_of_run] / alpha[self._last], self._run_bytes + 1
        )
        expected_counts = np.zeros(len(weights))
        for source, length, piece_ids in reversed(self._groups):
            edge_beta = weights[piece_ids] * beta[length:][source]
            beta[source] += edge_beta
            np.add.at(
                expected_counts,
                piece_ids,
                alpha[source] * edge_beta * node_scales[source],
            )
        return expected_counts

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        alpha = np.zeros(self._node_count)
        alpha[self._first] = 1
        for source, length, piece_ids in self._groups:
            alpha[length:][source] += alpha[source] * weights[piece_ids]
        return alpha
