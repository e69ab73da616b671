"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal ``depth``, concatenated into flat arrays.

    Within a tree, node ``i`` has children ``2i + 1`` and ``2i + 2``. A row goes right if its
    ``feature`` exceeds the ``threshold``, so NaN goes left. Only leaves have a ``value``.
    """

    depth: int
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability.

        Trees are traversed one level at a time, vectorized over all rows and trees.
        """
        roots = np.arange(0, len(self.value), 2 ** (self.depth + 1) - 1)
        nodes = np.broadcast_to(roots, (len(features), len(roots)))
        for _ in range(self.depth):
            go_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = 2 * nodes - roots + 1 + go_right
        return _sigmoid(self.base + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters; ``ridge`` is the L2 penalty on leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    ridge: float = 1.0
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> Forest:
        """Minimize logistic loss with Newton steps. A model fit on empty input predicts 0.5."""
        edges = np.array([self._edges(column) for column in features.T])
        imputed = np.where(np.isnan(features), -np.inf, features)
        binned = np.column_stack(list(map(np.searchsorted, edges, imputed.T)))
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )

        shape = self.trees, 2 ** (self.depth + 1) - 1
        feature = np.zeros(shape, np.int64)
        threshold = np.zeros(shape)
        value = np.zeros(shape)
        margins = np.full(len(features), base_margin)
        rng = np.random.default_rng(self.seed)
        for tree in range(self.trees):
            sampled_columns = rng.permutation(len(edges))[
                : math.ceil(self.feature_share * len(edges))
            ]
            bins = binned[:, sampled_columns]
            probabilities = _sigmoid(margins)
            derivatives = probabilities - labels, probabilities * (1 - probabilities)
            node_ids = np.zeros(len(features), np.int64)
            for level in range(self.depth):
                column, split_bin = self._best_splits(
                    bins, node_ids, 2**level, *derivatives
                )
                index = tree, slice(2**level - 1, 2 ** (level + 1) - 1)
                feature[index], threshold[index] = (
                    sampled_columns[column],
                    edges[sampled_columns[column], split_bin],
                )
                node_ids = 2 * node_ids + (
                    bins[np.arange(len(features)), column[node_ids]]
                    > split_bin[node_ids]
                )
            gradient, hessian = (
                np.bincount(node_ids, derivative, 2**self.depth)
                for derivative in derivatives
            )
            leaf_values = -self.learning_rate * gradient / (hessian + self.ridge)
            value[tree, 2**self.depth - 1 :] = leaf_values
            margins += leaf_values[node_ids]
        return Forest(
            self.depth, base_margin, feature.ravel(), threshold.ravel(), value.ravel()
        )

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return the upper edge of each bin, padded with infinity.

        Each finite edge is the midpoint between a quantile and the next distinct value.
        """
        values = np.sort(column[np.isfinite(column)])
        edges = np.full(self.bins, np.inf)
        if len(values):
            quantiles = values[
                np.arange(self.bins - 1) * len(values) // (self.bins - 1)
            ]
            quantiles = np.unique(quantiles[quantiles < values[-1]])
            next_values = values[np.searchsorted(values, quantiles, side="right")]
            edges[: len(quantiles)] = (quantiles + next_values) / 2
        return edges

    def _best_splits(
        self,
        bins: np.ndarray,
        node_ids: np.ndarray,
        num_nodes: int,
        *derivatives: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split column and the last bin assigned to its left child.

        Selecting the final bin means the node is not split.
        """
        shape = num_nodes, bins.shape[1], self.bins
        flat_indices = (
            (node_ids[:, None] * shape[1] + np.arange(shape[1])) * self.bins + bins
        ).ravel()
        gradient, hessian = (
            np.bincount(flat_indices, np.repeat(derivative, shape[1]), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for derivative in derivatives
        )
        left_score = gradient**2 / (hessian + self.ridge)
        right_score = (gradient[..., -1:] - gradient) ** 2 / (
            hessian[..., -1:] - hessian + self.ridge
        )
        return np.divmod(
            (left_score + right_score).reshape(num_nodes, -1).argmax(axis=1), self.bins
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
