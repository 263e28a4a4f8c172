"""Small gradient-boosted decision trees for a yes/no target, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 16


@dataclass
class BoostedTrees:
    """Trees of equal depth: per level-order inner node a feature and a threshold, per leaf a value."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < len(features):
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return total


def fit_trees(rows: np.ndarray, target: np.ndarray, trees: int = 25, depth: int = 4, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Fit to the logistic loss with second-order steps; thresholds are column quantiles."""
    share = (target.sum() + 1) / (len(target) + 2)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    model = BoostedTrees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not len(rows):
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[:-1], method="lower")) for column in rows.T]
    above = [(rows[:, [f]] > cut).astype(np.float64) for f, cut in enumerate(cuts)]
    score = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = target - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            g, h = slope[here], bend[here]
            best, whole = 1e-6, g.sum() ** 2 / (h.sum() + ridge)
            for f, side in enumerate(above):
                right_g, right_h = g @ side[here], h @ side[here]
                gain = right_g**2 / (right_h + ridge) + (g.sum() - right_g) ** 2 / (h.sum() - right_h + ridge) - whole
                if gain.max() > best:
                    best = gain.max()
                    model.features[tree, at], model.thresholds[tree, at] = f, cuts[f][gain.argmax()]
            node[here] = 2 * at + 1 + (rows[here, model.features[tree, at]] > model.thresholds[tree, at])
        for leaf in range(inner + 1):
            here = node == inner + leaf
            model.leaves[tree, leaf] = rate * slope[here].sum() / (bend[here].sum() + ridge)
        score += model.leaves[tree][node - inner]
    return model
