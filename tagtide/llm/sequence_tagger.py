"""A small bidirectional LSTM-CRF sequence tagger, implemented in NumPy.

Arrays have shape (time, features, windows), so each time step takes a few operations on long
contiguous rows. The activations are hard (piecewise linear) sigmoid and tanh, which are far cheaper
than the smooth versions and make it practical to process every character of a corpus.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

OUTSIDE_TAG = 0
_MAX_GRADIENT_NORM = 1.0
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


class _Step(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    before: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


class Tagger(NamedTuple):
    """Model parameters. Each direction has its own LSTM weights and output projection.

    ``recurrent`` maps an embedding, the previous hidden state and a constant 1 to the input, forget
    and output gates and the candidate cell state. ``transitions[i, j]`` scores tag j after tag i.
    """

    embeddings: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, symbols: int, tags: int, width: int, units: int, rng: np.random.Generator
    ) -> "Tagger":
        recurrent = rng.normal(0, 0.06, (2, 4 * units, width + units + 1))
        recurrent[:, 3 * units :] *= 3
        recurrent[:, :, -1] = np.repeat([0.5, 0.7, 0.5, 0], units)
        embeddings = rng.normal(0, 1, (width, symbols))
        output = rng.normal(0, 0.3, (2, tags, units))
        parameters = (
            embeddings,
            recurrent,
            output,
            np.zeros((tags, 1)),
            np.zeros((tags, tags)),
        )
        return cls(*(param.astype(np.float32) for param in parameters))

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Compute emission scores (time, tags, windows) for ``symbols`` (time, windows)."""
        scores = np.empty(
            (len(symbols), len(self.bias), symbols.shape[1]), self.bias.dtype
        )
        scores[:] = self.bias
        for direction, stride in enumerate((1, -1)):
            for score, step in zip(
                scores[::stride], self._steps(direction, symbols[::stride])
            ):
                score += self.output[direction] @ step.hidden
        return scores

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each window using Viterbi decoding.

        Most windows can skip the search. ``margin`` is an upper bound on how much any path
        currently inside a span outscores the all-OUTSIDE_TAG path. If no path scores higher on
        exiting a span, the all-OUTSIDE_TAG path is optimal.
        """
        emissions = self.emissions(symbols)
        deltas = self.transitions - self.transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        entry_scores = deltas[OUTSIDE_TAG, 1:, None]
        continue_scores = deltas[1:, 1:].max(axis=0)[:, None]
        exit_score = deltas[1:, OUTSIDE_TAG].max()
        incoming_scores = 0
        needs_viterbi = np.zeros(symbols.shape[1], bool)
        for scores in emissions:
            margin = (scores[1:] + incoming_scores).max(axis=0) - scores[OUTSIDE_TAG]
            needs_viterbi |= margin >= -exit_score
            incoming_scores = np.maximum(margin + continue_scores, entry_scores)
        needs_viterbi |= margin >= 0
        tags = np.full(symbols.shape, OUTSIDE_TAG, np.int8)
        tags[:, needs_viterbi] = self._best_paths(
            emissions.compress(needs_viterbi, axis=2)
        )
        return tags

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Tagger"]:
        """Return the mean negative log-likelihood of ``tags`` over windows, and its gradients."""
        traces = [
            [
                _Step(*map(np.copy, step))
                for step in self._steps(direction, symbols[::stride])
            ]
            for direction, stride in enumerate((1, -1))
        ]
        outputs = [np.stack([step.hidden for step in trace]) for trace in traces]
        emissions = (
            self.bias
            + self.output[0] @ outputs[0]
            + (self.output[1] @ outputs[1])[::-1]
        )
        loss, d_emissions, d_transitions = self._chain_gradients(emissions, tags)
        grads = Tagger(*map(np.zeros_like, self))
        grads.bias[:, 0], grads.transitions[:] = (
            d_emissions.sum(axis=(0, 2)),
            d_transitions,
        )
        for direction, stride in enumerate((1, -1)):
            d_scores = d_emissions[::stride]
            grads.output[direction] = _sum_outer_products(d_scores, outputs[direction])
            d_hidden = self.output[direction].T @ d_scores
            d_embedded = self._backward(direction, traces[direction], d_hidden, grads)
            for row, d_row in zip(grads.embeddings, d_embedded.transpose(1, 0, 2)):
                row += np.bincount(symbols[::stride].ravel(), d_row.ravel(), len(row))
        return loss, grads

    def _steps(self, direction: int, symbols: np.ndarray) -> Iterator[_Step]:
        """Run the LSTM in one direction. The yielded buffers are reused between steps."""
        width = len(self.embeddings)
        units = self.output.shape[2]
        dtype = self.bias.dtype
        inputs, gates, prev_cell, cell, clipped_cell, hidden = (
            np.zeros((rows, symbols.shape[1]), dtype)
            for rows in (width + units + 1, 4 * units, units, units, units, units)
        )
        inputs[-1] = 1
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
        upper_bound = np.ones_like(gates)
        lower_bound = np.zeros_like(gates)
        lower_bound[3 * units :] = -1
        for step_symbols in symbols:
            self.embeddings.take(step_symbols, axis=1, out=inputs[:width], mode="clip")
            inputs[width:-1] = hidden
            np.matmul(self.recurrent[direction], inputs, out=gates)
            np.maximum(
                np.minimum(gates, upper_bound, out=gates), lower_bound, out=gates
            )
            prev_cell, cell = cell, prev_cell
            np.multiply(forget_gate, prev_cell, out=cell)
            cell += np.multiply(input_gate, candidate, out=clipped_cell)
            np.minimum(cell, upper_bound[:units], out=clipped_cell)
            np.maximum(clipped_cell, lower_bound[3 * units :], out=clipped_cell)
            np.multiply(output_gate, clipped_cell, out=hidden)
            yield _Step(inputs, gates, prev_cell, clipped_cell, hidden)

    def _backward(
        self, direction: int, trace: list[_Step], d_outputs: np.ndarray, grads: "Tagger"
    ) -> np.ndarray:
        """Backpropagate one direction into ``grads`` and return the embedded inputs' gradient."""
        width = len(self.embeddings)
        units = self.output.shape[2]
        lower_bound = np.repeat([0, -1], [3 * units, units]).astype(self.bias.dtype)[
            :, None
        ]
        d_hidden_next = d_cell = 0
        d_embedded = []
        for step, d_output in zip(reversed(trace), d_outputs[::-1]):
            input_gate, forget_gate, output_gate, candidate = step.gates.reshape(
                4, units, -1
            )
            d_hidden = d_output + d_hidden_next
            d_cell = d_cell + d_hidden * output_gate * (np.abs(step.squashed) < 1)
            d_gates = np.concatenate(
                [
                    d_cell * candidate,
                    d_cell * step.before,
                    d_hidden * step.squashed,
                    d_cell * input_gate,
                ]
            )
            d_gates *= (step.gates > lower_bound) & (step.gates < 1)
            grads.recurrent[direction] += d_gates @ step.inputs.T
            d_inputs = self.recurrent[direction].T @ d_gates
            d_hidden_next = d_inputs[width:-1]
            d_cell = d_cell * forget_gate
            d_embedded.append(d_inputs[:width])
        return np.stack(d_embedded[::-1])

    def _chain_gradients(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the CRF loss and gradients using forward-backward, rescaling at each step."""
        seq_len, num_tags, batch_size = emissions.shape
        shifted = (emissions - emissions.max(axis=1, keepdims=True)).astype(float)
        weights = np.exp(shifted)
        transition_weights = np.exp(self.transitions.astype(float))
        alpha = weights.copy()
        beta = np.ones_like(weights)
        normalizers = np.empty((seq_len, batch_size))
        for t in range(seq_len):
            if t:
                alpha[t] *= transition_weights.T @ alpha[t - 1]
            normalizers[t] = alpha[t].sum(axis=0)
            alpha[t] /= normalizers[t]
        weights /= normalizers[:, None]
        for t in range(seq_len - 1, 0, -1):
            beta[t - 1] = transition_weights @ (weights[t] * beta[t])
        one_hot_tags = (tags[:, None] == np.arange(num_tags)[:, None]).astype(float)
        true_transitions = _sum_outer_products(one_hot_tags[:-1], one_hot_tags[1:])
        expected_transitions = transition_weights * _sum_outer_products(
            alpha[:-1], (weights * beta)[1:]
        )
        true_score = (one_hot_tags * shifted).sum() + (
            true_transitions * self.transitions
        ).sum()
        d_emissions = ((alpha * beta - one_hot_tags) / batch_size).astype(
            emissions.dtype
        )
        loss = (np.log(normalizers).sum() - true_score) / batch_size
        return loss, d_emissions, (expected_transitions - true_transitions) / batch_size

    def _best_paths(self, scores: np.ndarray) -> np.ndarray:
        for t in range(1, len(scores)):
            scores[t] += (scores[t - 1][:, None] + self.transitions[:, :, None]).max(
                axis=0
            )
        tags = np.empty((len(scores), scores.shape[2]), np.intp)
        tags[-1] = scores[-1].argmax(axis=0)
        for t in range(len(scores) - 2, -1, -1):
            tags[t] = (scores[t] + self.transitions[:, tags[t + 1]]).argmax(axis=0)
        return tags


def train(
    tagger: Tagger,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Tagger:
    """Take an Adam step for each batch of symbols and tags, at the matching learning rate."""
    tagger = Tagger(*map(np.copy, tagger))
    first_moments = [*map(np.zeros_like, tagger)]
    second_moments = [*map(np.zeros_like, tagger)]
    for step, (lr, (symbols, tags)) in enumerate(zip(learning_rates, batches), 1):
        grads = tagger.gradients(symbols, tags)[1]
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        for param, grad, m, v in zip(tagger, grads, first_moments, second_moments):
            grad /= max(1, grad_norm / _MAX_GRADIENT_NORM)
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SQUARE_MOMENTUM) * (grad * grad - v)
            denominator = np.sqrt(v / (1 - _SQUARE_MOMENTUM**step)) + 1e-8
            param -= lr * m / (1 - _MOMENTUM**step) / denominator
    return tagger


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of the feature vectors over time and windows."""
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)
