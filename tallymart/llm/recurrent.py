"""A bidirectional gated recurrent unit (GRU) network for per-byte classification, and its training.

Arrays are laid out so that one time step, over both directions and the whole batch, takes a few
operations on contiguous memory. Byte sequences have shape (steps, batch), hidden states have shape
(direction, batch, units), and the gate axis comes first: reset, update, candidate.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Pads short sequences. This byte never occurs in UTF-8, and its input weights stay zero, so the
# backward direction reaches the last non-padding byte in its initial state.
PADDING = 0xFF

_BYTES = 256

# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class RecurrentNetwork(NamedTuple):
    """GRU weights: ``inputs`` indexed by gate, direction and byte; ``recurrent`` by gate and
    direction; ``outputs`` by direction and label; and one ``bias`` per label."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, units: int, num_labels: int, rng: np.random.Generator
    ) -> RecurrentNetwork:
        """Initialize random weights, biasing the update gate so units forget at different rates."""
        inputs = rng.normal(0, 0.3, (3, 2, _BYTES, units))
        inputs[1] += np.linspace(0, 1.5, units)
        inputs[:, :, PADDING] = 0
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
        outputs = rng.normal(0, 1 / np.sqrt(units), (2, num_labels, units))
        weights = inputs, recurrent, outputs, np.zeros((num_labels, 1))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return each label's probability at each position, with shape (labels, steps, batch)."""
        return self._read_out(self._states(_rows(sequences)))

    def gradients(
        self, sequences: np.ndarray, labels: np.ndarray
    ) -> tuple[float, RecurrentNetwork]:
        """Return the mean cross-entropy over non-padding bytes, given one label per sequence, and
        its gradients, computed by backpropagation through time."""
        rows, cache = _rows(sequences), []
        states = self._states(rows, cache)
        d_logits = self._read_out(states)
        batch_indices = np.arange(len(labels))
        loss_weights = ((sequences != PADDING) / np.sum(sequences != PADDING)).astype(
            d_logits.dtype
        )
        loss = -np.sum(
            loss_weights * np.log(d_logits[labels, :, batch_indices].T + 1e-30)
        )
        d_logits[labels, :, batch_indices] -= 1
        d_logits *= loss_weights

        d_direction_logits = np.stack([d_logits, d_logits[:, ::-1]]).transpose(
            2, 0, 3, 1
        )
        d_readout = d_direction_logits @ self.outputs
        d_input_proj = np.empty((len(rows), 3, *states.shape[1:]), states.dtype)
        d_hidden_proj = np.empty_like(d_input_proj)
        d_next = 0
        for step in reversed(range(len(rows))):
            (reset, update, candidate), hidden_proj = cache[step]
            d_state = d_readout[step] + d_next
            d_reset, d_update, d_candidate = d_input_proj[step]
            d_candidate[:] = d_state * (1 - update) * (1 - candidate * candidate)
            d_update[:] = (
                d_state * (states[step] - candidate) * 2 * update * (1 - update)
            )
            d_reset[:] = d_candidate * hidden_proj * 2 * reset * (1 - reset)
            d_hidden_proj[step] = d_input_proj[step]
            d_hidden_proj[step, 2] *= reset
            d_next = d_state * update + (d_hidden_proj[step] @ self.recurrent.mT).sum(
                axis=0
            )

        units = states.shape[-1]
        flat_indices = (rows[..., None] * units + np.arange(units)).ravel()
        d_gates = d_input_proj.swapaxes(0, 1)
        sums = [
            np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
            for d_gate in d_gates
        ]
        d_inputs = np.array(sums, states.dtype).reshape(self.inputs.shape)
        d_inputs[:, :, PADDING] = 0
        d_recurrent = (states[:-1, None].mT @ d_hidden_proj).sum(axis=0)
        d_outputs = (d_direction_logits.mT @ states[1:]).sum(axis=0)
        return float(loss), RecurrentNetwork(
            d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(1, 2))[:, None]
        )

    def _states(self, rows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the initial and per-step states. ``cache`` collects activations for backprop."""
        units = self.inputs.shape[-1]
        inputs = self.inputs.reshape(3, -1, units)
        states = np.empty((len(rows) + 1, *rows.shape[1:], units), inputs.dtype)
        states[0] = 0
        for step, state in enumerate(states[1:]):
            gates = inputs.take(rows[step], axis=1)
            hidden_proj = states[step] @ self.recurrent
            reset, update, candidate = gates
            sigmoid_gates = gates[:2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, candidate)
            np.subtract(states[step], candidate, state)
            state *= update
            state += candidate
            if cache is not None:
                cache.append((gates, hidden_proj[2]))
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states[1:].mT
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores.swapaxes(0, 1)


def train(
    network: RecurrentNetwork,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> RecurrentNetwork:
    """Run one Adam step per learning rate, each on a batch of (sequences, labels)."""
    network = RecurrentNetwork(*(weights.copy() for weights in network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
        _, gradients = network.gradients(*batch)
        step_size = (
            learning_rate * (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += (1 - _MEAN_DECAY) * (gradient - m)
            v += (1 - _SQUARE_DECAY) * (gradient * gradient - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _rows(sequences: np.ndarray) -> np.ndarray:
    """Return the row index into the input weights for each time step and direction."""
    forward = sequences.astype(np.intp)
    return np.stack([forward, forward[::-1] + _BYTES], axis=1)
