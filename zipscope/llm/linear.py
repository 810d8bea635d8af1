"""Logistic models for training samples of bounded size."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Rows:
    """Sparse 0/1 rows: ``columns`` are the set columns of all rows, ``sizes`` how many each row has."""

    def __init__(self, columns: np.ndarray, sizes: np.ndarray, width: int):
        self.columns, self.width, self.n = columns.astype(np.int64), width, len(sizes)
        self.row = np.repeat(np.arange(self.n), sizes)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.columns], self.n)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, errors[self.row], self.width)


def fit_logistic(x: Rows, extra: np.ndarray, y: np.ndarray, use: np.ndarray, steps: int = 300, rate: float = 0.3, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the sparse columns and of ``extra`` (whose last column is constant), by Adam on the rows in ``use``."""
    w = np.zeros(x.width + extra.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        errors = np.where(use, sigmoid(x.times(w) + extra @ w[x.width :]) - y, 0) / max(1, use.sum())
        slope = np.concatenate([x.gradient(errors), errors @ extra]) + decay * w
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        w -= rate * step**-0.5 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return w[: x.width], w[x.width :]
