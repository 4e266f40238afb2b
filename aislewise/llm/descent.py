"""Gradient-based optimisers for small models trained on bounded samples."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


class Adam:
    """Adam optimiser (Kingma and Ba) with default hyperparameters. Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._states = [(param, *np.zeros((2, *param.shape))) for param in parameters]
        self._n_steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one update step to every parameter."""
        self._n_steps += 1
        step_size = (
            learning_rate * np.sqrt(1 - 0.999**self._n_steps) / (1 - 0.9**self._n_steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS, starting from zero.

    `objective` returns the value and gradient. Stops once a step's relative improvement is at most
    `tolerance`.
    """
    x, history = np.zeros(size), deque(maxlen=20)
    value, gradient = objective(x)
    while gradient.any():
        step = _lbfgs_direction(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        if value - trial[0] <= tolerance * abs(value):
            break
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x


def _lbfgs_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the search direction by two-loop recursion over recent steps and gradient deltas."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
