"""Task-local neural network routines: forward pass, backpropagation and mini-batch Adam updates.

Parameters are stored as one flat vector so that Spark can average them across replicas. Hidden
layers use ReLU; the single output is a logit for classifiers and the prediction for regressors.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Adam's decay rates and numerical stability term (Kingma and Ba, 2015).
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8
# Periodically flush tiny values to zero: the weights of dead units decay indefinitely, and
# arithmetic on subnormal numbers is very slow.
NEGLIGIBLE, STEPS_PER_FLUSH = 1e-20, 32

Layers = list[tuple[np.ndarray, np.ndarray]]


class TrainingConfig(NamedTuple):
    """Settings for mini-batch training."""

    is_classifier: bool
    l2: float
    batch_size: int
    step_size: float


def initial_parameters(layer_sizes: Sequence[int], seed: int) -> np.ndarray:
    """Return a parameter vector with Glorot uniform initialisation (Glorot and Bengio, 2010)."""
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [
            rng.uniform(-1, 1, (fan_in + 1) * fan_out)
            * math.sqrt(6 / (fan_in + fan_out))
            for fan_in, fan_out in pairwise(layer_sizes)
        ]
    )


def unpack_layers(parameters: np.ndarray, layer_sizes: Sequence[int]) -> Layers:
    """Return each layer's weights and biases as views into the flat parameter vector."""
    layers, offset = [], 0
    for fan_in, fan_out in pairwise(layer_sizes):
        layer = parameters[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((layer[:-1], layer[-1]))
        offset += layer.size
    return layers


def forward(layers: Layers, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run a forward pass and return each row's output and each layer's input activations."""
    activations = [x]
    for weights, biases in layers[:-1]:
        activations.append(np.maximum(activations[-1] @ weights + biases, 0))
    weights, biases = layers[-1]
    return (activations[-1] @ weights + biases)[:, 0], activations


def backward(
    layers: Layers,
    layer_grads: Layers,
    x: np.ndarray,
    y: np.ndarray,
    config: TrainingConfig,
) -> float:
    """Return a batch's summed loss plus L2 penalty, and write its gradient to ``layer_grads``."""
    output, activations = forward(layers, x)
    if config.is_classifier:
        error = 0.5 + 0.5 * np.tanh(output / 2) - y
        loss = np.logaddexp(0, output).sum() - output @ y
    else:
        error = output - y
        loss = error @ error / 2
    error = error[:, None]
    reversed_layers = reversed(list(zip(layers, layer_grads, activations)))
    for (weights, _), (weight_grads, bias_grads), layer_input in reversed_layers:
        loss += config.l2 / 2 * np.vdot(weights, weights)
        np.add(layer_input.T @ error, config.l2 * weights, out=weight_grads)
        error.sum(axis=0, out=bias_grads)
        if layer_input is not x:
            error = (error @ weights.T) * (layer_input > 0)
    return float(loss)


def train_minibatches(
    state: np.ndarray,
    layer_sizes: Sequence[int],
    x: np.ndarray,
    y: np.ndarray,
    completed_steps: int,
    config: TrainingConfig,
) -> float:
    """Apply one in-place Adam update per mini-batch and return the summed loss.

    The rows of ``state`` are the parameters and Adam's two moments after ``completed_steps`` steps.
    """
    parameters = state[0]
    gradient = np.empty_like(parameters)
    layers = unpack_layers(parameters, layer_sizes)
    layer_grads = unpack_layers(gradient, layer_sizes)
    loss = 0.0
    for step, start in enumerate(
        range(0, len(x), config.batch_size), start=completed_steps + 1
    ):
        batch = slice(start, start + config.batch_size)
        loss += backward(layers, layer_grads, x[batch], y[batch], config)
        gradient /= len(y[batch])
        adam_step(state, gradient, step, config.step_size)
    return loss


def adam_step(
    state: np.ndarray, gradient: np.ndarray, step: int, step_size: float
) -> None:
    """Update the parameters and both moments (rows of ``state``) in place. ``step`` is 1-based."""
    parameters, first_moment, second_moment = state
    first_moment += (1 - BETA_1) * (gradient - first_moment)
    second_moment += (1 - BETA_2) * (gradient * gradient - second_moment)
    corrected_step_size = step_size * math.sqrt(1 - BETA_2**step) / (1 - BETA_1**step)
    parameters -= (
        corrected_step_size * first_moment / (np.sqrt(second_moment) + EPSILON)
    )
    if step % STEPS_PER_FLUSH == 0:
        state[np.abs(state) < NEGLIGIBLE] = 0
