"""Adam optimiser (Kingma and Ba, 2015) for models trained with NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


class Adam:
    """Adam optimiser that updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one bias-corrected Adam update to each parameter."""
        self._steps += 1
        learning_rate *= (1 - SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - MEAN_DECAY**self._steps
        )
        for (param, first_moment, second_moment), grad in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += (1 - MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + EPSILON)
