"""Gradient-boosted decision trees for two classes, on small tables in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Node:
    """A split (``feature`` < ``threshold`` goes to ``low``), or a leaf without feature."""

    value: float
    feature: int | None = None
    threshold: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(x), self.value)
        goes_low = x[:, self.feature] < self.threshold
        return np.where(goes_low, self.low.predict(x), self.high.predict(x))


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray], depth: int,
          ridge: float, least: int) -> Node:
    """The tree that lowers the loss most, given its first and second derivatives per row."""
    node = Node(float(-slope.sum() / (curve.sum() + ridge)))
    if depth == 0 or len(x) < 2 * least:
        return node
    best, whole = 1e-6, slope.sum() ** 2 / (curve.sum() + ridge)
    for feature, thresholds in enumerate(cuts):
        if not len(thresholds):
            continue
        place = np.searchsorted(thresholds, x[:, feature], side="right")
        sums = [np.cumsum(np.bincount(place, weights, len(thresholds) + 1))[:-1]
                for weights in (slope, curve, np.ones(len(x)))]
        gain = (sums[0] ** 2 / (sums[1] + ridge)
                + (slope.sum() - sums[0]) ** 2 / (curve.sum() - sums[1] + ridge) - whole)
        gain[(sums[2] < least) | (len(x) - sums[2] < least)] = 0
        if gain.max() > best:
            best, node.feature, node.threshold = gain.max(), feature, float(thresholds[gain.argmax()])
    if node.feature is not None:
        low = x[:, node.feature] < node.threshold
        node.low, node.high = (_grow(x[side], slope[side], curve[side], cuts, depth - 1, ridge, least)
                               for side in (low, ~low))
    return node


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 30, depth: int = 3, rate: float = 0.3,
          ridge: float = 1.0, least: int = 5, bins: int = 64) -> tuple[float, list[Node]]:
    """Starting log-odds and trees fitted one after another to what is still wrong."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:], method="midpoint")) if len(x) else
            np.empty(0) for column in x.T]
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    odds, trees = np.full(len(x), start), []
    for _ in range(rounds if 0 < y.sum() < len(y) else 0):
        chance = 1 / (1 + np.exp(-odds))
        tree = _grow(x, chance - y, chance * (1 - chance), cuts, depth, ridge, least)
        tree = _scaled(tree, rate)
        trees.append(tree)
        odds += tree.predict(x)
    return start, trees


def _scaled(node: Node, rate: float) -> Node:
    if node.feature is None:
        return Node(node.value * rate)
    return Node(node.value * rate, node.feature, node.threshold, _scaled(node.low, rate), _scaled(node.high, rate))


def probability(x: np.ndarray, model: tuple[float, list[Node]]) -> np.ndarray:
    start, trees = model
    return 1 / (1 + np.exp(-(start + sum((tree.predict(x) for tree in trees), np.zeros(len(x))))))
