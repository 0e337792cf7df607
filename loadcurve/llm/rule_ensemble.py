"""A sparse ensemble of rules over text statistics, compiled to Spark columns.

Boosted trees are grown on a bounded sample of labelled rows.  Each path from
a root is a rule, a conjunction of comparisons.  A logistic model with an L1
penalty then weighs the rules and drops most.  What is left is one
arithmetic expression over the statistics, which Spark compiles itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcurve.llm.boosted_trees import Node, boost

# A comparison is (feature, below, threshold): below means smaller than the threshold.
Comparison = tuple[int, bool, float]
Rule = tuple[Comparison, ...]


@dataclass
class RuleEnsemble:
    features: list[str]
    bias: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1, from the columns named in ``features``."""
        odds = F.lit(self.bias)
        for rule, weight in self.weights.items():
            holds = F.lit(True)
            for feature, below, threshold in rule:
                column = F.col(self.features[feature])
                holds = holds & ((column < threshold) if below else (column >= threshold))
            odds = odds + F.when(holds, weight).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def tree_rules(node: Node, path: Rule = ()) -> list[Rule]:
    """The path to every node below ``node``."""
    if node.feature is None:
        return [path] if path else []
    low, high = ((*path, (node.feature, below, node.threshold)) for below in (True, False))
    return ([path] if path else []) + tree_rules(node.low, low) + tree_rules(node.high, high)


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(x[:, feature] < threshold) == below for feature, below, threshold in rule])


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 600) -> tuple[float, np.ndarray]:
    """Bias and weights with an L1 penalty, by accelerated proximal gradient steps."""
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    bias, weights = float(np.log(share / (1 - share))), np.zeros(x.shape[1])
    size = 4 / (1 + np.linalg.norm(x, 2) ** 2 / len(x))
    ahead, ahead_bias, pace = weights, bias, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead + ahead_bias))) - y
        moved = ahead - size * (x.T @ error) / len(x)
        new = np.sign(moved) * np.maximum(np.abs(moved) - size * penalty, 0)
        new_bias = ahead_bias - size * error.mean()
        new_pace = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        push = (pace - 1) / new_pace
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias, pace = new, new_bias, new_pace
    return float(bias), weights


def fit_rules(x: np.ndarray, y: np.ndarray, features: list[str], penalty: float = 0.001) -> RuleEnsemble:
    """Fit to rows ``x`` of the columns ``features`` with labels ``y`` of 0 and 1.

    Without rows, or with one label only, the ensemble has no rules and
    scores every row alike.
    """
    if not len(y):
        return RuleEnsemble(features, 0.0, {})
    rules = list(dict.fromkeys(rule for tree in boost(x, y, rounds=20)[1] for rule in tree_rules(tree)))
    if not rules:
        share = np.clip(y.mean(), 0.01, 0.99)
        return RuleEnsemble(features, float(np.log(share / (1 - share))), {})
    bias, weights = lasso_logistic(np.stack([holds(rule, x) for rule in rules], axis=1).astype(float), y, penalty)
    return RuleEnsemble(features, bias, {rule: float(w) for rule, w in zip(rules, weights) if abs(w) > 1e-6})
