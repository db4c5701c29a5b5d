"""Gradient descent for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def optimize_with_adam(
    parameters: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update the parameters in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            parameters, grad_fn(), first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
