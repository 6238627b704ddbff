"""Histogram gradient-boosted trees for a yes-or-no label.

Features are cut into a few bins at quantiles, each level of a tree is grown
from histograms of gradients, and the finished trees are flat arrays, so that
scoring walks all rows down one level with a single numpy step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees: node ``n`` has the children ``2n + 1`` and ``2n + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``values``."""
        rows = np.arange(len(values))
        total = np.full(len(values), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(values), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (values[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 32,
        rate: float = 0.2, penalty: float = 1.0) -> BoostedTrees:
    """Learn from one row of ``values`` per label.  With one label only, or no
    rows, every prediction is the share of label 1 (smoothed, 1/2 without rows)."""
    count, width = values.shape
    share = (labels.sum() + 1) / (count + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not count or labels.min() == labels.max():
        return BoostedTrees(base, feature, threshold, leaf)

    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))
             for column in values.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, values.T)], 1)
    total = np.full(count, base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            best = np.full(nodes, 1e-6)
            cut = np.full(nodes, bins)
            for column in range(width):
                cell = (node - first) * bins + binned[:, column]
                slopes = np.bincount(cell, slope, nodes * bins).reshape(nodes, bins)
                curves = np.bincount(cell, curve, nodes * bins).reshape(nodes, bins)
                left, weight = slopes.cumsum(1), curves.cumsum(1)
                right, other = left[:, -1:] - left, weight[:, -1:] - weight
                gain = (left**2 / (weight + penalty) + right**2 / (other + penalty)
                        - left[:, -1:]**2 / (weight[:, -1:] + penalty))
                gain = gain[:, :len(edges[column])]
                at = gain.argmax(1)
                gain = gain[np.arange(nodes), at]
                better = np.flatnonzero(gain > best)
                best[better] = gain[better]
                cut[better] = at[better]
                feature[tree, first + better] = column
                threshold[tree, first + better] = edges[column][at[better]]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(count), feature[tree, node]] > cut[own])
        own = node - inner
        leaf[tree] = rate * (np.bincount(own, slope, inner + 1)
                             / (np.bincount(own, curve, inner + 1) + penalty))
        total += leaf[tree][own]
    return BoostedTrees(base, feature, threshold, leaf)
