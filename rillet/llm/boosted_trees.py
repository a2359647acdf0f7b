"""Histogram gradient-boosted trees for binary labels, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: ``feature`` and ``cut`` per inner node, ``leaf`` per leaf."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 per row of ``x``; all rows walk down a tree together."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
              smoothing: float = 5.0) -> BoostedTrees:
    """Fit to the log loss; each level of a tree takes one histogram pass over all features.

    Without rows, or with one label only, every row gets the smoothed base rate.
    """
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    inner, features = 2 ** depth - 1, x.shape[1]
    out = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    if not len(y):
        return out
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], side="left") for f in range(features)], axis=1)
    score, columns = np.full(len(y), base), np.arange(features)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            width = 2 ** level
            place = ((node[:, None] * features + columns) * bins + binned).ravel()
            g, h = (np.bincount(place, np.repeat(v, features), width * features * bins)
                    .reshape(width, features, bins).cumsum(axis=2) for v in (slope, curve))
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + smoothing) + (whole_g - g) ** 2 / (whole_h - h + smoothing))[:, :, :-1]
            best = gain.reshape(width, -1).argmax(axis=1)
            feature, at = best // (bins - 1), best % (bins - 1)
            out.feature[t, width - 1:2 * width - 1], out.cut[t, width - 1:2 * width - 1] = feature, cuts[feature, at]
            node = 2 * node + (binned[np.arange(len(y)), feature[node]] > at[node])
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, curve, inner + 1)
        out.leaf[t] = rate * g / (h + smoothing)
        score += out.leaf[t][node]
    return out
