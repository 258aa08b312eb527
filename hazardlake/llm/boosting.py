"""Histogram gradient-boosted trees for a yes-no label, and isotonic calibration of their scores.

Features are cut into bins once; each level of a tree picks its splits from per-bin sums of gradients. A fitted
model is a few flat arrays, one complete binary tree per row, so that a batch of documents walks all trees at
once. Models are fitted on a bounded sample and travel to the tasks that score the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` of each inner node (a row per tree, children of i at 2i+1 and 2i+2), leaf values, start score."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of label 1 for each row of ``x``."""
        inner = self.feature.shape[1]
        node = np.zeros((len(x), len(self.feature)), np.int64)
        tree, row = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return self.start + self.leaf[tree, node - inner].sum(axis=1)


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
              smoothing: float = 2.0, min_rows: int = 5) -> Trees:
    """Trees fitted to labels ``y`` (0 or 1) by logistic loss. Without rows, or with one label only, they are constant."""
    prior = (y.sum() + 0.5) / (len(y) + 1)
    start, inner = float(np.log(prior / (1 - prior))), 2 ** depth - 1
    n_trees = n_trees if 0 < y.sum() < len(y) else 1
    feature, threshold = np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf)
    leaf = np.zeros((n_trees, inner + 1))
    if n_trees == 1:
        return Trees(feature, threshold, leaf, start)

    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
    score = np.full(len(y), start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            choice = np.zeros((width, 2), np.int64)
            for f, cut in enumerate(cuts):
                slot, shape = (node - first) * bins + binned[:, f], (width, bins)
                sums = [np.bincount(slot, w, width * bins).reshape(shape).cumsum(axis=1) for w in (gradient, weight, None)]
                left, total = [s[:, :len(cut)] for s in sums], [s[:, -1:] for s in sums]
                gain = (left[0] ** 2 / (left[1] + smoothing) + (total[0] - left[0]) ** 2 / (total[1] - left[1] + smoothing)
                        - total[0] ** 2 / (total[1] + smoothing))
                gain[(left[2] < min_rows) | (total[2] - left[2] < min_rows)] = 0
                if gain.shape[1]:
                    at = gain.argmax(axis=1)
                    better = gain[np.arange(width), at] > best
                    best[better] = gain[np.arange(width), at][better]
                    choice[better] = np.stack([np.full(width, f), at], axis=1)[better]
                    threshold[t, first:first + width][better] = cut[at[better]]
            feature[t, first:first + width] = choice[:, 0]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        ends = node - inner
        leaf[t] = rate * np.bincount(ends, gradient, inner + 1) / (np.bincount(ends, weight, inner + 1) + smoothing)
        score += leaf[t, ends]
    return Trees(feature, threshold, leaf, start)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


@dataclass(frozen=True)
class Isotonic:
    """A rising piecewise-linear map from margins to probabilities."""

    margin: np.ndarray
    probability: np.ndarray

    def __call__(self, margin: np.ndarray) -> np.ndarray:
        return np.interp(margin, self.margin, self.probability)


def fit_isotonic(margin: np.ndarray, y: np.ndarray) -> Isotonic:
    """The rising map closest to the labels: neighbours out of order are pooled until none are.

    Each pool gets one smoothing observation of either label at the sigmoid of its margin, so that small samples
    do not give certain answers. Without rows the map is the sigmoid at a few points.
    """
    pools: list[list[float]] = []  # sum of labels, rows, sum of margins
    for i in np.argsort(margin, kind="stable"):
        pools.append([float(y[i]), 1.0, float(margin[i])])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        grid = np.linspace(-6, 6, 25)
        return Isotonic(grid, sigmoid(grid))
    labels, rows, margins = np.array(pools).T
    centre = margins / rows
    return Isotonic(centre, np.maximum.accumulate((labels + sigmoid(centre)) / (rows + 1)))
