"""Gradient boosting of small trees that ask the same question at every node of a level."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    features: list[int]
    cuts: list[float]
    values: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(rows), np.int64)
        for feature, cut in zip(self.features, self.cuts):
            leaf = 2 * leaf + (rows[:, feature] > cut)
        return self.values[leaf]


def fit_trees(rows: np.ndarray, labels: np.ndarray, count: int = 40, depth: int = 3, rate: float = 0.3) -> list[Tree]:
    """Trees whose sum is the log odds of label 1."""
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, 17)[:-1])) for x in rows.T]
    bins = [np.searchsorted(c, x) for c, x in zip(cuts, rows.T)]
    odds, trees = np.zeros(len(rows)), []
    for _ in range(count):
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        slope, weight = labels - p, p * (1 - p)
        leaf, features, chosen = np.zeros(len(rows), np.int64), [], []
        for level in range(depth):
            best = (-1.0, 0, 0)
            for f, b in enumerate(bins):
                width = len(cuts[f]) + 1
                s, w = (np.bincount(leaf * width + b, x, width << level).reshape(-1, width).cumsum(axis=1) for x in (slope, weight))
                gain = (s**2 / (w + 1) + (s[:, -1:] - s) ** 2 / (w[:, -1:] - w + 1)).sum(axis=0)[:-1]
                if gain.max() > best[0]:
                    best = (float(gain.max()), f, int(gain.argmax()))
            features.append(best[1])
            chosen.append(float(cuts[best[1]][best[2]]))
            leaf = 2 * leaf + (bins[best[1]] > best[2])
        values = rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, weight, 1 << depth) + 1)
        trees.append(Tree(features, chosen, values))
        odds += values[leaf]
    return trees


def tree_scores(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(sum(tree(rows) for tree in trees), -30, 30)))
