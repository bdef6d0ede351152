"""Logistic regression on bounded training samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(x):
    return 0.5 * (1 + np.tanh(np.asarray(x) / 2))


def descend(forward: Callable, backward: Callable, start: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Logistic regression by accelerated gradient steps, for examples known only by two products.

    ``forward`` gives every example's sum for given weights, ``backward`` every
    feature's sum for given example values, so a sparse table need not be filled in.
    """
    n, weights = len(y), start
    if n == 0:
        return weights
    direction = np.ones_like(start)
    for _ in range(15):  # largest curvature, for the step length
        direction = backward(forward(direction))
        direction /= np.linalg.norm(direction) or 1
    curvature = float(np.linalg.norm(forward(direction)) ** 2) / n / 4 * 1.1 + penalty
    ahead = weights
    for k in range(steps):
        gradient = backward(sigmoid(forward(ahead)) - y) / n + penalty * ahead
        new = ahead - gradient / curvature
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights
