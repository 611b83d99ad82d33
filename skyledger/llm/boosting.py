"""Gradient-boosted binary classification trees on small numeric feature tables."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Logistic boosting of shallow regression trees, fitted on a bounded sample in memory."""

    rounds: int = 60
    depth: int = 3
    rate: float = 0.3
    min_leaf: int = 5
    base: float = 0.0
    trees: list = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        """Fit on rows ``x`` with labels 0 or 1 in ``y``."""
        share = min(max(float(y.mean()), 1e-3), 1 - 1e-3)
        self.base, self.trees = float(np.log(share / (1 - share))), []
        margin = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-margin))
            tree = self._grow(x, y - p, p * (1 - p), self.depth)
            self.trees.append(tree)
            margin += self._walk(tree, x)
        return self

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        margin = np.full(len(x), self.base)
        for tree in self.trees:
            margin += self._walk(tree, x)
        return 1 / (1 + np.exp(-margin))

    def _grow(self, x, gradient, curvature, depth):
        leaf = self.rate * gradient.sum() / (curvature.sum() + 1.0)
        if depth == 0 or len(gradient) < 2 * self.min_leaf:
            return leaf
        total = gradient.sum() ** 2 / (curvature.sum() + 1.0)
        best = (1e-6, None, None)
        for j in range(x.shape[1]):
            for cut in np.unique(x[:, j])[:-1]:
                left = x[:, j] <= cut
                if min(left.sum(), (~left).sum()) < self.min_leaf:
                    continue
                gain = sum(gradient[s].sum() ** 2 / (curvature[s].sum() + 1.0)
                           for s in (left, ~left)) - total
                if gain > best[0]:
                    best = (gain, j, cut)
        _, j, cut = best
        if j is None:
            return leaf
        left = x[:, j] <= cut
        return (j, cut, self._grow(x[left], gradient[left], curvature[left], depth - 1),
                self._grow(x[~left], gradient[~left], curvature[~left], depth - 1))

    def _walk(self, tree, x):
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        j, cut, low, high = tree
        return np.where(x[:, j] <= cut, self._walk(low, x), self._walk(high, x))
