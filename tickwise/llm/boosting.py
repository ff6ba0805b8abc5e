"""Gradient-boosted trees for small samples of numeric features."""

from __future__ import annotations

import numpy as np

DEPTH, ROUNDS, RATE, BINS = 3, 40, 0.3, 32


class BoostedTrees:
    """Complete trees of one depth, fitted to the logistic loss with second derivatives."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        steps = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, steps)) for column in features.T]
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        binned = self.bin(features)
        self.start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        odds = np.full(len(labels), self.start)
        for _ in range(ROUNDS):
            chance = 1 / (1 + np.exp(-odds))
            self.trees.append(self.grow(binned, labels - chance, chance * (1 - chance)))
            odds += self.leaf_values(binned, self.trees[-1])

    def bin(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, features.T)], axis=1)

    @staticmethod
    def grow(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray):
        """Splits all nodes of a level at once, each at its best feature and bin."""
        column, limit = np.zeros(2 ** DEPTH, np.int64), np.full(2 ** DEPTH, BINS)
        node = np.ones(len(binned), np.int64)
        for level in range(DEPTH):
            nodes = np.arange(2 ** level, 2 ** (level + 1))
            gains = []
            for feature in range(binned.shape[1]):
                key = (node - nodes[0]) * BINS + binned[:, feature]
                g, h = (np.bincount(key, w, len(nodes) * BINS).reshape(-1, BINS).cumsum(axis=1)
                        for w in (slope, curve))
                gains.append(g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1))
            best = np.stack(gains, axis=1).reshape(len(nodes), -1).argmax(axis=1)
            column[nodes], limit[nodes] = best // BINS, best % BINS
            node = 2 * node + (binned[np.arange(len(binned)), column[node]] > limit[node])
        leaf = node - 2 ** DEPTH
        g, h = (np.bincount(leaf, w, 2 ** DEPTH) for w in (slope, curve))
        return column, limit, RATE * g / (h + 1)

    @staticmethod
    def leaf_values(binned: np.ndarray, tree) -> np.ndarray:
        column, limit, value = tree
        node = np.ones(len(binned), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + (binned[np.arange(len(binned)), column[node]] > limit[node])
        return value[node - 2 ** DEPTH]

    def probability(self, features: np.ndarray) -> np.ndarray:
        binned = self.bin(features)
        return 1 / (1 + np.exp(-self.start - sum(self.leaf_values(binned, tree) for tree in self.trees)))
