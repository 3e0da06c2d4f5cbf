"""Gradient-boosted trees on numpy arrays, for tables that fit one task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flightlake.llm.optimise import sigmoid

BINS = 32


@dataclass
class Forest:
    """Full trees of one depth: at node ``i`` go to ``2i + 1``, or ``2i + 2`` if the feature is above the cut."""

    depth: int
    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.start), np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[each, features[node]] > cuts[node])
            total += leaves[node - (2**self.depth - 1)]
        return sigmoid(total)


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 2.0) -> Forest:
    """Fit trees to 0/1 ``labels`` by second-order steps on the logistic loss."""
    width, inner = rows.shape[1], 2**depth - 1
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, BINS)[:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(edges[j], rows[:, j]) for j in range(width)], 1)  # row > edges[b] just when bin > b
    start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    total = np.full(len(rows), start)
    features, cuts, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    offsets = np.arange(width) * (BINS + 1)
    for tree in range(trees):
        chance = sigmoid(total)
        slope, bend = chance - labels, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * (BINS + 1) + offsets + binned).ravel()
            shape = (count, width, BINS + 1)
            g = np.bincount(cell, np.repeat(slope, width), np.prod(shape)).reshape(shape).cumsum(2)
            h = np.bincount(cell, np.repeat(bend, width), np.prod(shape)).reshape(shape).cumsum(2)
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            best = gain.reshape(count, -1).argmax(1)
            for i, b in enumerate(best.tolist()):
                feature, bin_ = divmod(b, BINS + 1)
                if gain[i, feature, bin_] > 1e-6 and bin_ < len(edges[feature]):
                    features[tree, first + i], cuts[tree, first + i] = feature, edges[feature][bin_]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[tree, node]] > cuts[tree, node])
        at = node - inner
        leaves[tree] = -rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, bend, inner + 1) + ridge)
        total += leaves[tree, at]
    return Forest(depth, start, features, cuts, leaves)
