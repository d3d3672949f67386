"""Mini-batch gradient descent for the two small networks, which train on bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1.0 + np.tanh(0.5 * logits))


def initial_weights(rng: np.random.Generator, fan_in: int, fan_out: int) -> np.ndarray:
    """Return random layer weights scaled to preserve the input variance (LeCun normal)."""
    return rng.normal(0.0, fan_in**-0.5, (fan_in, fan_out)).astype(np.float32)


def optimize_with_adam(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    lr: float,
) -> None:
    """Update weights in place with Adam (Kingma and Ba, 2015), decaying ``lr`` linearly to zero."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, steps + 1):
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, m, v, grad in zip(
            weights, first_moments, second_moments, grad_fn(), strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
