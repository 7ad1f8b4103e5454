"""Gradient descent for small models trained on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def optimise_adam(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    steps: int,
    rate: float,
    decay: float = 0.0,
) -> None:
    """Update ``weights`` in place using Adam with decoupled weight ``decay``.

    The learning rate is constant for the first half of training, then decays linearly towards zero.
    """
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        step_size = rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            m = first_moments[name] / (1 - 0.9**step)
            v = second_moments[name] / (1 - 0.99**step)
            weights[name] -= step_size * (
                m / (np.sqrt(v) + 1e-8) + decay * weights[name]
            )
