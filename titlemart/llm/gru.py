"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a window.

Input is a (time, window) array of symbols. Both directions run in one loop, stacked on an axis of
length 2, with time reversed for the second. The gate axis is ordered update, reset, candidate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Padding symbol for positions past the end of the text.
PAD = 256
VOCAB_SIZE = 257
# This bias saturates the update gate to exactly 1 in float32, so padding leaves the hidden state
# unchanged and its weights receive no gradient.
_PAD_GATE_BIAS = 50.0


class GruNetwork(NamedTuple):
    """GRU weights. Gradients use the same structure."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> GruNetwork:
        """Randomly initialize a network with ``hidden_size`` units per direction."""
        inputs = rng.normal(0, 0.3, (3, 2 * VOCAB_SIZE, hidden_size))
        inputs[0] += 0.5
        inputs[0, PAD::VOCAB_SIZE] = _PAD_GATE_BIAS
        recurrent = rng.normal(
            0, 0.5 * hidden_size**-0.5, (3, 2, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        params = (inputs, recurrent, outputs, np.zeros((num_classes, 1)))
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (time, class, window), with 0 at padded positions."""
        return self._classify(self._states(windows)) * (windows != PAD)[:, None]

    def loss_and_gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, GruNetwork]:
        """Compute the mean cross-entropy loss and its gradient by backpropagation through time."""
        tape: list[tuple[np.ndarray, np.ndarray]] = []
        states = self._states(windows, tape)
        errors = self._classify(states)
        loss_weights = (windows != PAD).astype(errors.dtype)
        loss_weights /= loss_weights.sum(axis=0) * len(labels)
        window_idx = np.arange(len(labels))
        loss = -(loss_weights * np.log(errors[:, labels, window_idx] + 1e-30)).sum()
        errors[:, labels, window_idx] -= 1
        errors *= loss_weights[:, None]
        grad_logits = np.stack([errors, errors[::-1]], axis=1)

        grad_from_outputs = grad_logits.mT @ self.outputs
        grad_inputs = np.empty((len(windows), 3, *states.shape[1:]), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[0])
        for t in reversed(range(len(windows))):
            (update, reset, candidate), candidate_proj = tape[t]
            grad_state += grad_from_outputs[t]
            grad_gates = grad_inputs[t]
            grad_gates[2] = grad_state * (1 - update) * (1 - candidate**2)
            grad_gates[1] = grad_gates[2] * candidate_proj * 2 * reset * (1 - reset)
            grad_gates[0] = (
                grad_state * (states[t] - candidate) * 2 * update * (1 - update)
            )
            grad_hidden_proj = np.stack(
                [grad_gates[0], grad_gates[1], grad_gates[2] * reset]
            )
            grad_recurrent += states[t].mT @ grad_hidden_proj
            grad_state = grad_state * update + (
                grad_hidden_proj @ self.recurrent.mT
            ).sum(axis=0)

        flat_idx = np.arange(self.inputs.size).reshape(self.inputs.shape)[
            :, _bidirectional_indices(windows)
        ]
        grad_embeddings = np.bincount(
            flat_idx.swapaxes(0, 1).ravel(), grad_inputs.ravel(), self.inputs.size
        )
        return float(loss), GruNetwork(
            grad_embeddings.reshape(self.inputs.shape),
            grad_recurrent,
            (grad_logits @ states[1:]).sum(axis=0),
            errors.sum(axis=(0, 2))[:, None],
        )

    def _states(self, windows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the initial and per-step hidden states, shaped (time, direction, window, unit)."""
        shape = (len(windows) + 1, 2, windows.shape[1], self.inputs.shape[2])
        states = np.zeros(shape, self.inputs.dtype)
        for t, symbols in enumerate(_bidirectional_indices(windows)):
            state, next_state = states[t], states[t + 1]
            gates = self.inputs.take(symbols, axis=1)
            hidden_proj = state @ self.recurrent
            # Compute the sigmoid via tanh, which is faster: sigmoid(2x) = (1 + tanh x) / 2.
            sigmoid_gates, (update, reset, candidate) = gates[:2], gates
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(state, candidate, out=next_state)
            next_state *= update
            next_state += candidate
            if tape is not None:
                tape.append((gates, hidden_proj[2]))
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states[1:].mT
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights for each time step and direction."""
    return np.stack([windows, windows[::-1] + VOCAB_SIZE], axis=1).astype(np.intp)
