"""Lightweight NumPy models for the size-limited training samples collected by the classifiers."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


class SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> "SparseMatrix":
        rows, columns = np.nonzero(dense)
        return cls(rows, columns, dense[rows, columns], dense.shape)

    def beside(self, dense: np.ndarray) -> "SparseMatrix":
        """Return a copy with the columns of ``dense`` appended on the right."""
        other = self.of(dense)
        return type(self)(
            np.concatenate([self.rows, other.rows]),
            np.concatenate([self.columns, other.columns + self.shape[1]]),
            np.concatenate([self.values, other.values]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )

    def only_columns(self, column_mask: np.ndarray) -> "SparseMatrix":
        """Return a copy with all columns outside ``column_mask`` set to zero."""
        mask = column_mask[self.columns]
        return type(self)(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


class LinearModel(NamedTuple):
    weights: np.ndarray
    intercept: float

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        return sigmoid(features.times(self.weights) + self.intercept)


def fit_logistic(
    features: SparseMatrix, labels: np.ndarray, penalty: float
) -> LinearModel:
    """Fit logistic regression with an L2 ``penalty``, ignoring rows with a NaN label.

    The intercept is regularized towards a low base rate. This keeps it finite when all labels
    are identical, and makes a model trained without labels predict the negative class.
    """
    mask = ~np.isnan(labels)
    targets = np.nan_to_num(labels)
    prior_mean = np.append(np.zeros(features.shape[1]), -3.0)

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        margin = features.times(params[:-1]) + params[-1]
        error = mask * (sigmoid(margin) - targets)
        offset = params - prior_mean
        loss = (
            mask @ (np.logaddexp(0, margin) - targets * margin)
            + penalty / 2 * offset @ offset
        )
        return (
            loss,
            np.append(features.transposed_times(error), error.sum()) + penalty * offset,
        )

    solution = _minimize_lbfgs(loss_and_grad, prior_mean)
    return LinearModel(solution[:-1], float(solution[-1]))


class Tree(NamedTuple):
    """A complete binary decision tree stored in level order.

    Node ``n`` routes a row to ``2n + 2`` if its feature exceeds the threshold, else to ``2n + 1``.
    """

    features: list[int]
    cuts: list[int]
    leaves: list[float]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        features = np.array(self.features)
        thresholds = np.array(self.cuts)
        node = np.zeros(len(rows), np.int64)
        for _ in range(len(thresholds).bit_length()):
            node = (
                2 * node
                + 1
                + (rows[np.arange(len(rows)), features[node]] > thresholds[node])
            )
        return np.array(self.leaves)[node - len(thresholds)]


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, count: int, depth: int, rate: float
) -> list[Tree]:
    """Fit gradient-boosted trees that predict log-odds, using Newton steps.

    Feature values must be small non-negative integers.
    """
    trees, margin = [], np.zeros(len(rows))
    for _ in range(count):
        probability = sigmoid(margin)
        tree = _fit_tree(
            rows, labels - probability, probability * (1 - probability), depth, rate
        )
        margin += tree.predict(rows)
        trees.append(tree)
    return trees


def _fit_tree(
    rows: np.ndarray, residual: np.ndarray, hessian: np.ndarray, depth: int, rate: float
) -> Tree:
    """Grow a tree level by level, choosing splits from (node, feature, bin) histograms."""
    n_cols = rows.shape[1]
    n_bins = rows.max(initial=0) + 1
    features, thresholds, node = [], [], np.zeros(len(rows), np.int64)
    for level in range(depth):
        shape = (2**level, n_cols, n_bins)
        bin_ids = ((node[:, None] * n_cols + np.arange(n_cols)) * n_bins + rows).ravel()
        resid_sum, hess_sum = (
            np.bincount(bin_ids, np.repeat(x, n_cols), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for x in (residual, hessian)
        )
        right_resid = resid_sum[..., -1:] - resid_sum
        right_hess = hess_sum[..., -1:] - hess_sum
        gain = resid_sum**2 / (hess_sum + 1) + right_resid**2 / (right_hess + 1)
        feature, threshold = np.divmod(
            gain.reshape(shape[0], -1).argmax(axis=1), n_bins
        )
        features += feature.tolist()
        thresholds += threshold.tolist()
        node = 2 * node + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
    resid_sum, hess_sum = (np.bincount(node, x, 2**depth) for x in (residual, hessian))
    return Tree(features, thresholds, (rate * resid_sum / (hess_sum + 1)).tolist())


def _minimize_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 100,
    history_size: int = 10,
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(params)
    history = []
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -grad @ direction <= 1e-6 * (1 + loss):
            break
        while (trial := loss_and_grad(params + direction))[
            0
        ] > loss + 1e-4 * grad @ direction:
            direction = direction / 4
        history = [*history[1 - history_size :], (direction, trial[1] - grad)]
        params, (loss, grad) = params + direction, trial
    return params
