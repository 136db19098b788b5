"""Gradient-boosted decision trees for yes-or-no labels, on numpy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Parts into which a feature is cut at most.
BINS = 16


class Tree(NamedTuple):
    """A full tree: node ``n`` sends rows with ``feature <= limit`` to ``2n + 1`` and others to ``2n + 2``."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray  # of the leaves, left to right


def _limits(column: np.ndarray) -> np.ndarray:
    """At most ``BINS - 1`` values that cut a column into parts of similar size."""
    distinct = np.unique(column)
    if len(distinct) <= BINS:
        return (distinct[1:] + distinct[:-1]) / 2
    return np.unique(np.quantile(column, np.arange(1, BINS) / BINS))


def _grow(below: np.ndarray, slope: np.ndarray, weight: np.ndarray, depth: int, smoothing: float) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The cuts chosen at each level, the values of the leaves, and the leaf of each row.

    ``below`` says for each row and cut whether the row is on its lower side.
    """
    rows = np.arange(len(below))
    at, chosen = np.zeros(len(below), np.int64), []
    for level in range(depth):
        # Sums of slopes and weights of each node's rows, over all rows and over those below each cut.
        spread = np.zeros((2, 1 << level, len(below)), np.float32)
        spread[0, at, rows], spread[1, at, rows] = slope, weight
        (g, h), (all_g, all_h) = spread @ below, spread.sum(axis=2, keepdims=True)
        gain = g**2 / (h + smoothing) + (all_g - g) ** 2 / (all_h - h + smoothing)
        chosen.append(gain.argmax(axis=1))
        at = 2 * at + (below[rows, chosen[-1][at]] == 0)
    g, h = (np.bincount(at, v, 1 << depth) for v in (slope, weight))
    return chosen, g / (h + smoothing), at


class BoostedTrees:
    """Each tree fits what the trees before it leave unexplained, by second-order steps on the logistic loss."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 5, rate: float = 0.2,
                 smoothing: float = 5.0):
        limits = [_limits(column) for column in features.T]
        below = np.concatenate([column[:, None] <= cuts for column, cuts in zip(features.T, limits, strict=True)], axis=1).astype(np.float32)
        feature, limit = np.repeat(np.arange(len(limits)), [len(cuts) for cuts in limits]), np.concatenate(limits)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.depth, self.rate, self.base = depth, rate, float(np.log(share / (1 - share)))
        self.trees, odds = [], np.full(len(labels), self.base)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-odds))
            chosen, value, leaf = _grow(below, labels - chance, chance * (1 - chance), depth, smoothing)
            cuts = np.concatenate(chosen)
            self.trees.append(Tree(feature[cuts], limit[cuts], value))
            odds += rate * value[leaf]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(features), self.base), np.arange(len(features))
        for tree in self.trees:
            node = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (features[rows, tree.feature[node]] > tree.limit[node])
            total += self.rate * tree.value[node - len(tree.feature)]
        return total
