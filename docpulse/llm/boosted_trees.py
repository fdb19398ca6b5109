"""Gradient-boosted regression trees for two classes, over small arrays of numbers."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Full binary trees of a fixed depth, each fitted to what those before it leave."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.25) -> None:
        self.trees, self.depth, self.rate = trees, depth, rate

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn the probability of ``y`` (0 or 1) from the rows of ``x``."""
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], 1)
        limits = np.full((x.shape[1], BINS), np.inf)
        for row, c in zip(limits, cuts):
            row[:len(c)] = c
        inner = 2 ** self.depth - 1
        self.feature, self.limit = np.zeros((self.trees, inner), np.int64), np.full((self.trees, inner), np.inf)
        self.leaf = np.zeros((self.trees, inner + 1))
        self.start = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
        total = np.full(len(y), self.start)
        width, flat = x.shape[1] * BINS, binned + np.arange(x.shape[1]) * BINS
        for tree in range(self.trees):
            p = 1 / (1 + np.exp(-total))
            slope, curve, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            for level in range(self.depth):
                first, count = 2 ** level - 1, 2 ** level
                key = ((node - first)[:, None] * width + flat).ravel()
                sums = [np.bincount(key, np.repeat(v, x.shape[1]), count * width).reshape(count, -1, BINS).cumsum(2)
                        for v in (slope, curve)]
                left, right = sums, [s[:, :, -1:] - s for s in sums]
                gain = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
                best = gain.reshape(count, -1).argmax(1)
                self.feature[tree, first:first + count] = best // BINS
                self.limit[tree, first:first + count] = limits[best // BINS, best % BINS]
                node = self.step(tree, node, x)
            node -= 2 ** self.depth - 1
            value = np.bincount(node, slope, inner + 1) / (np.bincount(node, curve, inner + 1) + 1)
            self.leaf[tree] = self.rate * value
            total += self.leaf[tree][node]
        return self

    def step(self, tree: int, node: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The child of ``node`` to which each row of ``x`` goes."""
        return 2 * node + 1 + (x[np.arange(len(x)), self.feature[tree, node]] > self.limit[tree, node])

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for tree in range(self.trees):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = self.step(tree, node, x)
            total += self.leaf[tree][node - (2 ** self.depth - 1)]
        return total
