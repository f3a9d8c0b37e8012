"""Smooth function minimisation for small models fitted on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

LBFGS_HISTORY_SIZE = 10


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise `loss_fn` using L-BFGS with backtracking line search. `loss_fn` returns the loss and its gradient."""
    x, (loss, gradient) = x0, loss_fn(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction = direction * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
            )
        for step_size in 0.5 ** np.arange(30):
            new_loss, new_gradient = loss_fn(x + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        if not new_loss < loss - 1e-7 * abs(loss):
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((step_size * direction, new_gradient - gradient))
        x = x + step_size * direction
        loss = new_loss
        gradient = new_gradient
    return x
