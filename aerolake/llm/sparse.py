"""Sparse feature rows in numpy, and a small optimiser for linear models on them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class SparseRows:
    """Feature values by row: parallel arrays of row numbers, columns and values."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.rows, self.columns, self.values, self.shape = rows, columns, values, shape

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.shape[0])

    def transposed_times(self, by_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * by_row[self.rows], self.shape[1])

    @classmethod
    def from_lists(cls, columns: list, values: list, width: int) -> SparseRows:
        """One list of columns and one of values per row."""
        rows = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
        empty = [np.empty(0)]
        return cls(
            rows, np.concatenate([*columns, *empty]).astype(np.int64), np.concatenate([*values, *empty]), (len(columns), width)
        )


def minimise(
    gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float, most: np.ndarray | float = np.inf
) -> np.ndarray:
    """Adam with a rate that falls to zero; no value goes above ``most``."""
    at, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, steps + 1):
        slope = gradient(at)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        pace = rate * (1 - (step - 1) / steps)
        at -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        at = np.minimum(at, most)
    return at
