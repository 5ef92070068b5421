"""Sparse logistic regression for a training sample that fits in memory."""

from dataclasses import dataclass

import numpy as np

_RIDGE = 0.05
_MAX_NEWTON_STEPS = 30
_PROXIMAL_GRADIENT_STEPS = 40
_STEP_LENGTHS = (1, 1 / 2, 1 / 8, 1 / 64, 0)
_MIN_NEW_ACTIVE_FEATURES = 50
_TOLERANCE = 0.1


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseMatrix":
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def where(self, mask: np.ndarray) -> "SparseMatrix":
        """Return a matrix of the same shape with only the entries selected by ``mask``."""
        return SparseMatrix(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )

    def only_columns(self, mask: np.ndarray) -> "SparseMatrix":
        """Return the columns selected by ``mask``, reindexed contiguously."""
        subset = self.where(mask[self.columns])
        return SparseMatrix(
            subset.rows,
            np.cumsum(mask)[subset.columns] - 1,
            subset.values,
            (self.shape[0], mask.sum()),
        )

    def with_column(self, values: np.ndarray) -> "SparseMatrix":
        """Return a matrix with ``values`` appended as the last column."""
        n_rows, n_cols = self.shape
        rows = np.append(self.rows, np.arange(n_rows))
        columns = np.append(self.columns, np.full(n_rows, n_cols))
        return SparseMatrix(
            rows, columns, np.append(self.values, values), (n_rows, n_cols + 1)
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_lasso(
    features: SparseMatrix, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weights that minimize the logistic loss with per-feature L1 ``penalties`` and a small ridge term.

    Most weights stay zero, so each step optimizes only an active set: the features already in use, plus those whose
    absolute gradient most exceeds their penalty. Rows with no entries do not affect the fit.
    """
    weights = np.zeros(features.shape[1])
    logits = np.zeros(len(labels))
    for _ in range(_MAX_NEWTON_STEPS):
        grad = features.transposed().times(sigmoid(logits) - labels) + _RIDGE * weights
        violations = np.where(
            weights == 0,
            np.abs(grad) - penalties,
            np.abs(grad + np.copysign(penalties, weights)),
        )
        if violations.max() <= _TOLERANCE:
            break
        active = (weights != 0) | (penalties == 0)
        candidates = np.argsort(-np.where(active, 0, violations), kind="stable")[
            : max(_MIN_NEW_ACTIVE_FEATURES, active.sum())
        ]
        active[candidates[violations[candidates] > 0]] = True
        active_features = features.only_columns(active)
        weights[active] = _newton_step(
            active_features, labels, penalties[active], weights[active]
        )
        logits = active_features.times(weights[active])
    return weights


def _newton_step(
    features: SparseMatrix,
    labels: np.ndarray,
    penalties: np.ndarray,
    initial: np.ndarray,
) -> np.ndarray:
    """Minimize a quadratic approximation of the loss by accelerated proximal gradient, then run a line search."""
    probs = sigmoid(features.times(initial))
    abs_values = np.abs(features.values)
    residuals = probs - labels
    curvature = probs * (1 - probs)
    row_bounds = curvature * np.bincount(features.rows, abs_values, len(labels))
    step_sizes = 1 / (
        np.bincount(
            features.columns, abs_values * row_bounds[features.rows], len(initial)
        )
        + _RIDGE
    )

    current = lookahead = initial
    for i in range(_PROXIMAL_GRADIENT_STEPS):
        grad = (
            features.transposed().times(
                residuals + curvature * features.times(lookahead - initial)
            )
            + _RIDGE * lookahead
        )
        updated = lookahead - step_sizes * grad
        updated = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * penalties, 0
        )
        lookahead, current = updated + i / (i + 3) * (updated - current), updated

    def objective(weights: np.ndarray) -> float:
        logits = features.times(weights)
        loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        return loss + penalties @ np.abs(weights) + _RIDGE / 2 * weights @ weights

    return min(
        (initial + step_length * (current - initial) for step_length in _STEP_LENGTHS),
        key=objective,
    )
