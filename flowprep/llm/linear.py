"""Elastic-net logistic regression on a bounded sparse sample, for the many small fits of cross-validation."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_MAX_SWEEPS = 300
_SWEEP_WEIGHTS = 200
_TOLERANCE = 0.02

# The curvature can't double within a step of this size, so the loss always decreases.
_MAX_STEP = 0.65


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.n_columns
        )

    def where(self, row_mask: np.ndarray) -> SparseMatrix:
        """Return the rows selected by ``row_mask``, reindexed from zero."""
        entry_mask = row_mask[self.rows]
        rows = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        return SparseMatrix(
            rows,
            self.columns[entry_mask],
            self.values[entry_mask],
            int(row_mask.sum()),
            self.n_columns,
        )

    def only(self, column_mask: np.ndarray) -> SparseMatrix:
        """Return a copy with all columns outside ``column_mask`` set to zero."""
        entry_mask = column_mask[self.columns]
        return replace(
            self,
            rows=self.rows[entry_mask],
            columns=self.columns[entry_mask],
            values=self.values[entry_mask],
        )

    def with_column(self, values: np.ndarray) -> SparseMatrix:
        rows = np.append(self.rows, np.arange(self.n_rows))
        columns = np.append(self.columns, np.full(self.n_rows, self.n_columns))
        return SparseMatrix(
            rows,
            columns,
            np.append(self.values, values),
            self.n_rows,
            self.n_columns + 1,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseMatrix, target: np.ndarray, l1: float, l2: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the summed log loss plus the L1 and L2 penalties.

    Features must be in [0, 1]. Uses coordinate descent with Newton steps; each sweep updates only weights that haven't
    converged.
    """
    features = features.with_column(np.ones(features.n_rows))
    penalised = np.arange(features.n_columns) < features.n_columns - 1
    l1s, l2s = l1 * penalised, l2 * penalised
    order = np.argsort(features.columns, kind="stable")
    entries = np.split(order, np.cumsum(np.bincount(features.columns))[:-1])
    weights = np.zeros(features.n_columns)
    logits = np.zeros(features.n_rows)
    for _ in range(_MAX_SWEEPS):
        gradients = features.column_sums(sigmoid(logits) - target) + l2s * weights
        kkt_violations = np.where(
            weights == 0,
            np.abs(gradients) - l1s,
            np.abs(gradients + l1s * np.sign(weights)),
        )
        working_set = np.argsort(-kkt_violations, kind="stable")[
            : min(_SWEEP_WEIGHTS, np.sum(kkt_violations > _TOLERANCE))
        ]
        if not len(working_set):
            break
        for column in working_set.tolist():
            rows = features.rows[entries[column]]
            values = features.values[entries[column]]
            probs = sigmoid(logits[rows])
            weight = weights[column]
            curvature = (values * values) @ (probs * (1 - probs)) + l2s[column] + 1e-12
            newton_weight = (
                weight
                - (values @ (probs - target[rows]) + l2s[column] * weight) / curvature
            )
            step = (
                math.copysign(
                    max(abs(newton_weight) - l1s[column] / curvature, 0), newton_weight
                )
                - weight
            )
            step = max(-_MAX_STEP, min(_MAX_STEP, step))
            weights[column] += step
            logits[rows] += step * values
    return float(weights[-1]), weights[:-1]
