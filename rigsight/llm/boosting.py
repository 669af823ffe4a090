"""Gradient-boosted trees for a few thousand rows of document statistics.

Trees are fitted to the logistic loss on binned features and stored as flat
arrays, one entry per node, so that a whole batch of rows is scored with array
lookups.  A feature marked +1 or -1 can only raise or only lower the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees' nodes one after another; a leaf points to itself and holds a value."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        total = np.full(len(x), self.prior)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotone: list[int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    min_rows: int = 20,
    ridge: float = 1.0,
) -> Trees:
    """Fit trees to 0/1 labels.  With no rows, or one class only, every score is that class's share (1 if no rows)."""
    share = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 1 - 1e-6
    prior = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if len(y) and 0 < y.mean() < 1:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T, strict=True)], axis=1)
        total = np.full(len(y), prior)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            roots.append(len(nodes))
            _grow(nodes, binned, cuts, p - y, p * (1 - p), np.arange(len(y)), total, depth, (-np.inf, np.inf), monotone, rate, min_rows, ridge)
    table = np.array(nodes, float).reshape(-1, 5)
    index = table[:, [0, 2, 3]].astype(np.int64)
    return Trees(np.array(roots, np.int64), index[:, 0], table[:, 1], index[:, 1], index[:, 2], table[:, 4], depth, prior)


def _grow(nodes, binned, cuts, grad, hess, rows, total, depth, bounds, monotone, rate, min_rows, ridge) -> int:
    """Add the subtree for ``rows`` and return its first node; leaf values stay within ``bounds``."""
    me = len(nodes)
    g, h = grad[rows].sum(), hess[rows].sum()
    best = (1e-6, 0, 0, 0.0)
    for f, sign in enumerate(monotone if depth else []):
        size = len(cuts[f]) + 1
        count = np.cumsum(np.bincount(binned[rows, f], minlength=size))[:-1]
        gl = np.cumsum(np.bincount(binned[rows, f], grad[rows], size))[:-1]
        hl = np.cumsum(np.bincount(binned[rows, f], hess[rows], size))[:-1]
        low, high = np.clip(-gl / (hl + ridge), *bounds), np.clip(-(g - gl) / (h - hl + ridge), *bounds)
        gain = gl**2 / (hl + ridge) + (g - gl) ** 2 / (h - hl + ridge) - g**2 / (h + ridge)
        gain[(count < min_rows) | (len(rows) - count < min_rows) | (sign * (high - low) < 0)] = 0
        if len(gain) and gain.max() > best[0]:
            k = int(gain.argmax())
            best = (gain[k], f, k, (low[k] + high[k]) / 2)
    gain, f, k, middle = best
    if not depth or gain <= 1e-6:
        value = rate * float(np.clip(-g / (h + ridge), *bounds))
        total[rows] += value
        nodes.append([0, 0.0, me, me, value])
        return me
    nodes.append([f, cuts[f][k], 0, 0, 0.0])
    below, above = (bounds[0], middle), (middle, bounds[1])
    if monotone[f] == 0:
        below = above = bounds
    elif monotone[f] < 0:
        below, above = above, below
    goes_left = binned[rows, f] <= k
    rest = (monotone, rate, min_rows, ridge)
    nodes[me][2] = _grow(nodes, binned, cuts, grad, hess, rows[goes_left], total, depth - 1, below, *rest)
    nodes[me][3] = _grow(nodes, binned, cuts, grad, hess, rows[~goes_left], total, depth - 1, above, *rest)
    return me
