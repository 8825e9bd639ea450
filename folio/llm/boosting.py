"""Gradient-boosted decision trees for yes-or-no questions, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth, kept as arrays so that all rows go down at once."""

    column: np.ndarray
    split: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for column, split, value in zip(self.column, self.split, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, column[node]] > split[node])
            total += value[node - (2**self.depth - 1)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32) -> BoostedTrees:
    """Newton boosting of the logistic loss; splits are sought at quantiles of each column."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    inner = 2**depth - 1
    out = BoostedTrees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), depth, 0.0)
    odds = np.zeros(len(x))
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for first in (2**d - 1 for d in range(depth)):
            nodes = first + 1
            best = np.full(nodes, 1e-6)
            for c, e in enumerate(edges):
                cell = (node - first) * (bins + 1) + binned[:, c]
                g, h = (np.bincount(cell, w, nodes * (bins + 1)).reshape(nodes, -1).cumsum(1) for w in (slope, curve))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                if len(e):
                    at = gain[:, : len(e)].argmax(1)
                    top = gain[np.arange(nodes), at]
                    better = np.flatnonzero(top > best)
                    best[better] = top[better]
                    out.column[t, first + better], out.split[t, first + better] = c, e[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), out.column[t, node]] > out.split[t, node])
        leaf = node - inner
        out.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        odds += out.value[t, leaf]
    return out
