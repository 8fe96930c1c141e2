"""A small gradient-boosted tree classifier on numpy arrays.

Trees are complete binary trees of a fixed depth, stored as flat arrays, and are fitted to
the gradients of the logistic loss with second-order gains over binned features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 3
BINS = 32


@dataclass
class BoostedTrees:
    """feature and threshold: (trees, 2**DEPTH - 1); leaf: (trees, 2**DEPTH)."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - (2 ** DEPTH - 1)]
        return 1.0 / (1.0 + np.exp(-total))


def _best_split(bins, gradient, hessian, ridge):
    """(feature, bin) of the split with the largest gain; rows above the bin go right."""
    total_g, total_h = gradient.sum(), hessian.sum()
    best, choice = 1e-6, (0, BINS)
    for j in range(bins.shape[1]):
        g = np.cumsum(np.bincount(bins[:, j], weights=gradient, minlength=BINS))
        h = np.cumsum(np.bincount(bins[:, j], weights=hessian, minlength=BINS))
        gain = (g ** 2 / (h + ridge) + (total_g - g) ** 2 / (total_h - h + ridge)
                - total_g ** 2 / (total_h + ridge))
        at = int(np.argmax(gain[:-1]))
        if gain[at] > best:
            best, choice = gain[at], (j, at)
    return choice


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60,
                      rate: float = 0.2, ridge: float = 1.0) -> BoostedTrees:
    """Fit on a table of features and labels 0 or 1."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(rows), base)
    inner = 2 ** DEPTH - 1
    features = np.zeros((trees, inner), dtype=np.int64)
    thresholds = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1.0 / (1.0 + np.exp(-total))
        gradient, hessian = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for split in range(inner):
            here = np.flatnonzero(node == split)
            if len(here):
                feature, at = _best_split(bins[here], gradient[here], hessian[here], ridge)
                if at < len(cuts[feature]):
                    features[t, split], thresholds[t, split] = feature, cuts[feature][at]
            node[here] = 2 * split + 1 + (rows[here, features[t, split]] > thresholds[t, split])
        leaf = node - inner
        leaves[t] = rate * (np.bincount(leaf, weights=gradient, minlength=inner + 1)
                            / (np.bincount(leaf, weights=hessian, minlength=inner + 1) + ridge))
        total += leaves[t][leaf]
    return BoostedTrees(features, thresholds, leaves, base)
