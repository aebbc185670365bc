"""Logistic loss and an L-BFGS solver, shared by the learned filters."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_LINE_SEARCH_STEPS = 30


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def logistic_loss(
    logits: np.ndarray, labels: np.ndarray | float
) -> tuple[float, np.ndarray]:
    """Return the summed logistic loss for 0/1 labels and its gradient with respect to the logits."""
    return (
        float((np.logaddexp(0, logits) - labels * logits).sum()),
        sigmoid(logits) - labels,
    )


def fit_weights(
    objective: Objective,
    num_weights: int,
    ridge: float,
    max_iter: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Fit weights with L-BFGS, minimising a convex loss plus an L2 penalty of `ridge` / 2 times their squared norm.

    `objective` returns the loss and its gradient. The solver stops early once an iteration's relative
    improvement is at most `tolerance`.
    """

    def evaluate_with_penalty(params: np.ndarray) -> tuple[float, np.ndarray]:
        data_loss, data_gradient = objective(params)
        return (
            data_loss + ridge / 2 * _dot(params, params),
            data_gradient + ridge * params,
        )

    weights = np.zeros(num_weights)
    loss, gradient = evaluate_with_penalty(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        if not gradient.any():
            break
        step = -_newton_step(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = evaluate_with_penalty(weights + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * _dot(gradient, step):
                break
            step /= 2
        weights += step
        if loss - new_loss <= tolerance * loss:
            break
        history.append((step, new_gradient - gradient))
        loss, gradient = new_loss, new_gradient
    return weights


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a deterministic dot product. Unlike `@`, its summation order does not depend on the thread count."""
    return float((a * b).sum())


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / np.sqrt(_dot(gradient, gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction
