"""Gradient-boosted trees for two classes, in numpy.

Trees are complete, so their nodes lie in flat arrays: node i has children 2i + 1 and
2i + 2.  A feature may be bound to only raise or only lower the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH, TREES, RATE, STEPS = 3, 60, 0.2, 32


@dataclass
class BoostedTrees:
    """``feature`` and ``limit`` of inner nodes and ``value`` of leaves, a row for each tree."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        odds, inner = np.full(len(x), self.start), self.feature.shape[1]
        rows = np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            odds += value[node - inner]
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def train_trees(x: np.ndarray, y: np.ndarray, direction: np.ndarray) -> BoostedTrees:
    """Fits trees to rows ``x`` with classes ``y`` (0 or 1).

    ``direction`` has a number for each feature: 1 if more of it may only raise the score, -1
    if only lower it, else 0.  With one class only, the score is near that class everywhere.
    """
    rate = (y.sum() + 0.5) / (len(y) + 1)
    start, inner = float(np.log(rate / (1 - rate))), 2 ** DEPTH - 1
    limits = [np.unique(np.quantile(c, np.linspace(0, 1, STEPS + 1)[1:-1])) if len(c) else np.zeros(1) for c in x.T]
    step = np.stack([np.searchsorted(limit, c) for limit, c in zip(limits, x.T)], axis=1)
    odds = np.full(len(y), start)
    model = BoostedTrees(start, np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)))
    for t in range(TREES):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = y - p, p * (1 - p)
        node, low, high = np.zeros(len(y), np.int64), {0: -np.inf}, {0: np.inf}
        for i in range(inner):
            at = np.flatnonzero(node == i)
            f, limit, middle = _best_split(step[at], slope[at], curve[at], limits, direction, low[i], high[i])
            model.feature[t, i], model.limit[t, i] = f, limit
            node[at] = 2 * i + 1 + (x[at, f] > limit)
            left, right = 2 * i + 1, 2 * i + 2
            low[left], high[left], low[right], high[right] = low[i], high[i], low[i], high[i]
            # Leaves below keep to their side of the middle, so the order holds in the whole tree.
            if limit == np.inf:
                continue
            if direction[f] > 0:
                high[left] = low[right] = middle
            elif direction[f] < 0:
                low[left] = high[right] = middle
        for leaf in range(inner + 1):
            at = node == inner + leaf
            value = _leaf(slope[at].sum(), curve[at].sum(), low[inner + leaf], high[inner + leaf])
            model.value[t, leaf] = RATE * value
            odds[at] += RATE * value
    return model


def _leaf(slope, curve, low: float, high: float):
    return np.clip(slope / (curve + 1.0), low, high)


def _best_split(step: np.ndarray, slope: np.ndarray, curve: np.ndarray, limits: list[np.ndarray], direction: np.ndarray,
                low: float, high: float) -> tuple[int, float, float]:
    """Feature, limit and the middle of both sides' values; an infinite limit splits nothing."""
    def gain(g, h):
        v = _leaf(g, h, low, high)
        return g * v - (h + 1.0) * v * v / 2

    best = (1e-6, 0, np.inf, 0.0)
    whole = gain(slope.sum(), curve.sum())
    for f, limit in enumerate(limits):
        g, h = (np.bincount(step[:, f], v, len(limit) + 1).cumsum() for v in (slope, curve))
        left, right = (g[:-1], h[:-1]), (g[-1] - g[:-1], h[-1] - h[:-1])
        a, b = _leaf(*left, low, high), _leaf(*right, low, high)
        won = np.where(direction[f] * (b - a) >= 0, gain(*left) + gain(*right) - whole, -np.inf)
        i = int(np.argmax(won))
        if won[i] > best[0]:
            best = (won[i], f, limit[i], float(a[i] + b[i]) / 2)
    return best[1:]
