"""Gradient-boosted trees over small integer features, with inference as a native Spark expression.

Models are trained on label counts pre-aggregated by Spark, with one row per distinct feature vector.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, from_json, lit, tanh, when

from txlake.llm.spans import let

# Larger feature values are clipped to this value when searching for splits.
MAX_FEATURE_VALUE = 63
_TREES_SCHEMA = (
    "array<struct<features:array<int>,limits:array<int>,leaves:array<double>>>"
)


class FeatureCounts(NamedTuple):
    """Distinct feature vectors, one per row, with the number of positive and negative examples for each."""

    features: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray

    def where(self, mask: np.ndarray) -> FeatureCounts:
        return FeatureCounts(*(column[mask] for column in self))


class Tree(NamedTuple):
    """A complete binary decision tree stored as arrays.

    From node n, a row moves to 2n + 2 if feature ``features[n]`` exceeds threshold ``limits[n]``, otherwise to 2n + 1.
    """

    features: list[int]
    limits: list[int]
    leaves: list[float]

    def nodes(self, rows: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        features = np.array(self.features)
        thresholds = np.array(self.limits)
        node = np.zeros(len(rows), int)
        for _ in range(len(features).bit_length()):
            node = (
                2 * node
                + 1
                + (rows[np.arange(len(rows)), features[node]] > thresholds[node])
            )
        return node - len(features)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _fit_tree(
    rows: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    """Grow a tree level by level using histogram-based splits, second-order gain and an L2 penalty of 1."""
    tree, (_, num_features), num_bins = (
        Tree([], [], []),
        rows.shape,
        MAX_FEATURE_VALUE + 1,
    )
    bin_offsets = np.arange(num_features) * num_bins + np.clip(
        rows, 0, MAX_FEATURE_VALUE
    )
    for level in range(depth):
        indices, shape = (
            tree.nodes(rows)[:, None] * num_features * num_bins + bin_offsets
        ).ravel(), (1 << level, num_features, num_bins)
        g, h = (
            np.bincount(indices, np.repeat(weights, num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weights in (gradients, hessians)
        )
        gains = g**2 / (h + 1) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + 1)
        features, thresholds = np.divmod(
            gains[..., :-1].reshape(1 << level, -1).argmax(axis=1), MAX_FEATURE_VALUE
        )
        tree = Tree(
            [*tree.features, *features.tolist()],
            [*tree.limits, *thresholds.tolist()],
            [],
        )
    g, h = (
        np.bincount(tree.nodes(rows), weights, 1 << depth)
        for weights in (gradients, hessians)
    )
    return tree._replace(leaves=(-rate * g / (h + 1)).tolist())


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of equal-depth trees, with a linear calibration from the margin (sum of leaves) to log odds."""

    trees: tuple[Tree, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, counts: FeatureCounts, trees: int, depth: int, rate: float
    ) -> BoostedTrees:
        """Fit the ensemble using Newton boosting with logistic loss."""
        ensemble = []
        margins = np.zeros(len(counts.features))
        totals = counts.positives + counts.negatives
        for _ in range(trees):
            probs = sigmoid(margins)
            gradients = totals * probs - counts.positives
            hessians = totals * probs * (1 - probs)
            ensemble.append(
                _fit_tree(counts.features, gradients, hessians, depth, rate)
            )
            margins += np.take(ensemble[-1].leaves, ensemble[-1].nodes(counts.features))
        return cls(tuple(ensemble))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            (np.take(tree.leaves, tree.nodes(rows)) for tree in self.trees),
            np.zeros(len(rows)),
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.margins(rows) + self.intercept)

    def calibrated(
        self, held_out: FeatureCounts, num_iterations: int = 500
    ) -> BoostedTrees:
        """Return a copy calibrated by Platt scaling on held-out examples. Label smoothing keeps the slope finite."""
        positives = held_out.positives
        negatives = held_out.negatives
        targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
            negatives.sum() + 2
        )
        totals = positives + negatives
        coefs = np.array([1.0, 0.0])
        inputs = np.column_stack(
            [self.margins(held_out.features), np.ones(len(totals))]
        )
        for _ in range(num_iterations):
            logits = inputs @ coefs
            # Use the curvature of a quadratic upper bound on the loss so that no step can overshoot.
            curvature = (
                totals
                * np.tanh((abs_logits := np.abs(logits) + 1e-9) / 2)
                / (2 * abs_logits)
            )
            coefs -= np.linalg.pinv(inputs.T * curvature @ inputs) @ (
                inputs.T @ (totals * sigmoid(logits) - targets)
            )
        return BoostedTrees(self.trees, *coefs.tolist())

    def probability(self, features: Column) -> Column:
        """Compute ``probabilities`` for a column of feature arrays. The trees are a single literal in the query plan."""
        trees = from_json(
            lit(json.dumps([tree._asdict() for tree in self.trees])), _TREES_SCHEMA
        )
        num_splits = max((len(tree.features) for tree in self.trees), default=0)
        levels = array_repeat(lit(0), num_splits.bit_length())

        def compute_margin(row: Column) -> Column:
            def get_leaf_value(tree: Column) -> Column:
                def descend(node: Column, _: Column) -> Column:
                    return node * 2 + when(
                        row[tree["features"][node]] > tree["limits"][node], 2
                    ).otherwise(1)

                return tree["leaves"][aggregate(levels, lit(0), descend) - num_splits]

            return aggregate(
                trees, lit(0.0), lambda acc, tree: acc + get_leaf_value(tree)
            )

        return (
            1 + tanh((let(features, compute_margin) * self.slope + self.intercept) / 2)
        ) / 2


def find_best_threshold(
    probabilities: np.ndarray, counts: FeatureCounts, recall_weight: float
) -> float:
    """Return the threshold that maximises the F-beta score, or infinity if there are no positive examples.

    ``recall_weight`` is beta. The threshold is the midpoint between two adjacent probabilities.
    """
    if not counts.positives.any():
        return float("inf")
    negated_probs, ranks = np.unique(-probabilities, return_inverse=True)
    true_pos, false_pos = (
        np.bincount(ranks, weights).cumsum()
        for weights in (counts.positives, counts.negatives)
    )
    best_index = np.argmax(
        true_pos / (recall_weight**2 * true_pos[-1] + true_pos + false_pos)
    )
    return float(-np.r_[negated_probs, 0][best_index : best_index + 2].mean())
