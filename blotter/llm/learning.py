"""Logistic regression and gradient-boosted trees for bounded-size samples and aggregated counts."""

from dataclasses import dataclass

import numpy as np

# Boosted tree features are integers below this limit, so each value is its own histogram bin.
FEATURE_LEVELS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    pull: float,
    counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Fit logistic regression with Newton's method and return the intercept followed by the feature weights.

    L2 regularisation of strength `pull` shrinks the coefficients towards `prior`, so empty input returns `prior`.
    """
    design = np.column_stack([np.ones(len(labels)), features])

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        log_loss = np.sum(counts * (np.logaddexp(0, margins) - labels * margins))
        return log_loss + pull * np.sum((weights - prior) ** 2) / 2

    weights = np.array(prior, float)
    while True:
        probs = sigmoid(design @ weights)
        gradient = design.T @ (counts * (probs - labels)) + pull * (weights - prior)
        step = np.linalg.solve(
            design.T * (counts * probs * (1 - probs)) @ design
            + pull * np.eye(len(prior)),
            gradient,
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            return weights


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. The root is 1; node n has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by gradient boosting on logistic loss, with second-order gains and an L2 penalty of 1 on leaf values."""
        shape = (n_trees, 2**depth)
        trees = cls(
            np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape)
        )
        bins = np.arange(rows.shape[1]) * FEATURE_LEVELS + rows
        margins = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves
        ):
            probs = sigmoid(margins)
            gradient, hessian = labels - probs, probs * (1 - probs)
            node = np.ones(len(rows), np.int64)
            for width in 2 ** np.arange(depth):
                level = slice(width, 2 * width)
                features[level], thresholds[level] = _find_best_splits(
                    bins, node - width, width, gradient, hessian
                )
                node = _route_to_children(rows, node, features, thresholds)
            leaf = node - len(leaves)
            grad_sum, hess_sum = (
                np.bincount(leaf, values, len(leaves)) for values in (gradient, hessian)
            )
            leaves[:] = learning_rate * grad_sum / (hess_sum + 1)
            margins += leaves[leaf]
        return trees

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        total = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(rows), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = _route_to_children(rows, node, features, thresholds)
            total += leaves[node - len(leaves)]
        return total


def _route_to_children(
    rows: np.ndarray, node: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * node + (rows[np.arange(len(rows)), features[node]] > thresholds[node])


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest split gain for each node in a tree level."""
    shape = (n_nodes, bins.shape[1], FEATURE_LEVELS)
    flat_bins = (bins + node[:, None] * shape[1] * shape[2]).ravel()
    grad_sum, hess_sum = (
        np.bincount(flat_bins, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradient, hessian)
    )
    gain = grad_sum**2 / (hess_sum + 1) + (grad_sum[..., -1:] - grad_sum) ** 2 / (
        hess_sum[..., -1:] - hess_sum + 1
    )
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), FEATURE_LEVELS)
