"""Small linear classifiers on hashed features, trained in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class Rows:
    """A sparse matrix: features and values of consecutive rows."""

    def __init__(self, features: list[np.ndarray], values: list[np.ndarray], width: int):
        self.offsets = np.concatenate([[0], np.cumsum([len(f) for f in features])]).astype(np.int64)
        self.features = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
        self.values = np.concatenate([*values, np.zeros(0)]).astype(np.float64)
        self.owners = np.repeat(np.arange(len(features)), np.diff(self.offsets))
        self.width = width

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        products = weights[self.features] * self.values
        return np.bincount(self.owners, products, minlength=len(self))

    def dot_transposed(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, rows[self.owners] * self.values, minlength=self.width)


def list_column(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The arrays of a list column, one per row."""
    return [own for part in column.chunks
            for own in np.split(part.flatten().to_numpy(), np.cumsum(np.diff(part.offsets.to_numpy()))[:-1])
            ][: len(column)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


class Adam:
    """Adaptive gradient steps for one parameter array."""

    def __init__(self, rate: float):
        self.rate, self.steps, self.mean, self.square = rate, 0, 0.0, 0.0

    def step(self, gradient):
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient * gradient
        mean = self.mean / (1 - 0.9 ** self.steps)
        square = self.square / (1 - 0.999 ** self.steps)
        return self.rate * mean / (np.sqrt(square) + 1e-8)


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt scaling).

    Fitted by Newton steps on smoothed labels, so separable scores stay finite.
    """
    good, bad = labels.sum(), (1 - labels).sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    center, spread = scores.mean(), scores.std() or 1.0
    x = np.stack([(scores - center) / spread, np.ones_like(scores)], axis=1)
    theta = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ theta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta -= np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * theta)
    return theta[0] / spread, theta[1] - theta[0] * center / spread
