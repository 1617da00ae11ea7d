"""Gated attention pooling for multiple instance learning (Ilse, Tomczak and Welling 2018)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabforge.llm.arrays import sizes_to_offsets, segment_ids


class Pass(NamedTuple):
    """Forward pass results: per-instance activations, followed by per-bag outputs."""

    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """A network that encodes instances, pools each bag with attention, and scores the result.

    Parameters are stored as one flat vector. Bags are delimited by ``offsets`` and must be
    non-empty.
    """

    n_inputs: int
    n_encoded: int
    n_gates: int

    def initial_parameters(self, rng: np.random.Generator) -> np.ndarray:
        """Initialise random weights scaled by each layer's fan-in."""
        layers = [
            rng.normal(0, rows**-0.5, rows * columns) for rows, columns in self._shapes
        ]
        return np.concatenate(layers).astype(np.float32)

    def forward(
        self, parameters: np.ndarray, x: np.ndarray, offsets: np.ndarray
    ) -> Pass:
        """Run the forward pass to score each bag."""
        w_encoder, w_signal, w_gate, w_attention, w_output = self._layers(parameters)
        bag_ids = segment_ids(offsets)
        bag_starts = offsets[:-1]
        encoded = np.maximum(_affine(x, w_encoder), 0)
        signal = np.tanh(_affine(encoded, w_signal))
        gate = _sigmoid(_affine(encoded, w_gate))
        logits = _affine(signal * gate, w_attention)
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
        attention = exp_logits / np.add.reduceat(exp_logits, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention * encoded, bag_starts)
        return Pass(
            encoded,
            signal,
            gate,
            attention,
            pooled,
            _sigmoid(_affine(pooled, w_output)),
        )

    def gradient(
        self,
        parameters: np.ndarray,
        x: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the mean log loss over the bags."""
        _, w_signal, w_gate, w_attention, w_output = self._layers(parameters)
        encoded, signal, gate, attention, pooled, probability = self.forward(
            parameters, x, offsets
        )
        bag_ids = segment_ids(offsets)
        d_output = (probability - labels[:, None]) / len(labels)
        d_pooled = (d_output @ w_output[:-1].T)[bag_ids]
        d_logits = attention * (d_pooled * (encoded - pooled[bag_ids])).sum(
            axis=1, keepdims=True
        )
        d_product = d_logits @ w_attention[:-1].T
        d_signal = d_product * gate * (1 - signal**2)
        d_gate = d_product * signal * gate * (1 - gate)
        d_encoded = (
            attention * d_pooled + d_signal @ w_signal[:-1].T + d_gate @ w_gate[:-1].T
        )
        by_layer = [
            (x, d_encoded * (encoded > 0)),
            (encoded, d_signal),
            (encoded, d_gate),
            (signal * gate, d_logits),
            (pooled, d_output),
        ]
        gradients = [
            np.vstack([inputs.T @ delta, delta.sum(axis=0)])
            for inputs, delta in by_layer
        ]
        return np.concatenate(gradients, axis=None)

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        """Weight matrix shapes, each with one row per input plus a bias row."""
        gated = (self.n_encoded + 1, self.n_gates)
        encoder = (self.n_inputs + 1, self.n_encoded)
        output = (self.n_encoded + 1, 1)
        return [encoder, gated, gated, (self.n_gates + 1, 1), output]

    def _layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            parameters, sizes_to_offsets(np.prod(self._shapes, axis=1))[1:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]


def _affine(x: np.ndarray, layer: np.ndarray) -> np.ndarray:
    return x @ layer[:-1] + layer[-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
