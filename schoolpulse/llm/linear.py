"""Utilities for fitting small linear models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def minimise(objective: Objective, num_weights: int, max_iter: int = 200) -> np.ndarray:
    """Return the weights that minimise a smooth convex function, using L-BFGS.

    ``objective`` must return the loss and its gradient.
    """
    weights = np.zeros(num_weights)
    history = deque(maxlen=10)
    loss, gradient = objective(weights)
    for _ in range(max_iter):
        step = -_newton_step(gradient, history)
        while (trial := objective(weights + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        weights, (loss, gradient) = weights + step, trial
        if improvement <= 1e-6 * abs(loss) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
    return weights


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
