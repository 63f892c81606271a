"""Sparse rows and a small optimiser for models trained on a bounded sample."""

from __future__ import annotations

import copy
from collections.abc import Callable

import numpy as np
import pyarrow as pa


class SparseRows:
    """A sparse matrix by rows, multiplied with numpy."""

    def __init__(self, features: pa.ChunkedArray, values: np.ndarray | None = None, min_rows: int = 5):
        """``features`` lists each row's feature ids; those in fewer than ``min_rows`` rows are left out."""
        features = features.combine_chunks()
        ids = features.flatten().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(features)), np.diff(features.offsets.to_numpy()))
        self.ids, column, count = np.unique(ids, return_inverse=True, return_counts=True)
        kept = count >= min_rows
        self.ids, place = self.ids[kept], np.cumsum(kept) - 1
        inside = kept[column]
        self.row, self.column = row[inside], place[column[inside]]
        self.value = np.ones(len(self.row)) if values is None else values[inside]
        self.shape = len(features), len(self.ids)

    def only(self, kept: np.ndarray) -> SparseRows:
        """The same rows with only the features for which ``kept`` is true."""
        out, inside, place = copy.copy(self), kept[self.column], np.cumsum(kept) - 1
        out.ids, out.row, out.column = self.ids[kept], self.row[inside], place[self.column[inside]]
        out.value, out.shape = self.value[inside], (self.shape[0], int(kept.sum()))
        return out

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """One sum of weighted values for each row."""
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_dot(self, rows: np.ndarray) -> np.ndarray:
        """One sum of row-weighted values for each feature."""
        return np.bincount(self.column, self.value * rows[self.row], self.shape[1])


def minimise(
    gradient: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    shrink: np.ndarray,
    steps: int = 300,
    rate: float = 0.05,
) -> np.ndarray:
    """Adam steps, each followed by moving every parameter towards 0 by ``shrink`` times the rate."""
    at, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, steps + 1):
        slope = gradient(at)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at = at - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        at = np.sign(at) * np.maximum(np.abs(at) - rate * shrink, 0)
    return at


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, safe for large values."""
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
