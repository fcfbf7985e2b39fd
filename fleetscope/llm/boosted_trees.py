"""Gradient-boosted trees for yes-or-no labels on yes-or-no features.

Each level of a tree asks one question of all rows, so a row's leaf is the
number that its answers spell.
"""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.3, ridge: float = 1.0):
        self.trees, self.depth, self.rate, self.ridge = trees, depth, rate, ridge
        self.start = 0.0
        self.questions = np.empty((0, depth), np.int64)
        self.leaves = np.empty((0, 1 << depth))

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        """``x``: rows by questions, true or false; ``y``: labels 0 or 1."""
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        answers, margin = x.astype(np.float32), np.full(len(y), self.start)
        questions, leaves = [], []
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            slope, curve = y - p, p * (1 - p)
            leaf, asked = np.zeros(len(y), np.int64), []
            for level in range(self.depth):
                own = (leaf[:, None] == np.arange(1 << level)).astype(np.float32)
                g, h = (own * slope[:, None].astype(np.float32)).T, (own * curve[:, None].astype(np.float32)).T
                yes, yes_h = g @ answers, h @ answers
                no, no_h = g.sum(axis=1)[:, None] - yes, h.sum(axis=1)[:, None] - yes_h
                gain = (yes ** 2 / (yes_h + self.ridge) + no ** 2 / (no_h + self.ridge)).sum(axis=0)
                asked.append(int(gain.argmax()))
                leaf = 2 * leaf + x[:, asked[-1]]
            size = 1 << self.depth
            value = self.rate * np.bincount(leaf, slope, size) / (np.bincount(leaf, curve, size) + self.ridge)
            margin += value[leaf]
            questions.append(asked)
            leaves.append(value)
        self.questions, self.leaves = np.array(questions), np.array(leaves)
        return self

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds that a row's label is 1."""
        total = np.full(len(x), self.start)
        for asked, value in zip(self.questions, self.leaves):
            leaf = np.zeros(len(x), np.int64)
            for question in asked:
                leaf = 2 * leaf + x[:, question]
            total += value[leaf]
        return total
