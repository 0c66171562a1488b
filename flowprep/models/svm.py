"""Gaussian (RBF) kernel SVM whose training cost is linear in the number of rows.

An exact solver evaluates the kernel for all pairs of rows. This one approximates it with a fixed number of landmark
rows (the Nystroem method; Williams and Seeger, 2001), minimises the hinge loss over all rows in that feature space
with Newton's method, and converts margins to probabilities with Platt scaling (Platt, 1999).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    struct,
    try_divide,
)

from flowprep.functions.vectors import map_features
from flowprep.models.base import Classifier, Learner, TrainingSet, to_labelled_vectors
from flowprep.models.hinge import minimise_hinge_loss
from flowprep.operators.classes import collect_class_sizes
from flowprep.operators.lottery import StratifiedSampler
from flowprep.operators.scaling import FeatureStats
from flowprep.runtime import checkpoint_dataframe
from flowprep.sources.folders import Folder, log

_MODEL_FILE = "svm.json"

# Tolerance for treating a row as on the margin, since the solver only approximates the optimum.
_MARGIN_TOLERANCE = 1e-2


@dataclass(frozen=True)
class KernelModel(Classifier):
    """Fitted kernel SVM with Platt scaling.

    ``margin = kernel(row, landmarks) . weights + intercept``, and ``logit = slope * margin + offset``.
    """

    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    offset: float = 0.0
    iterations: int = 0
    converged: bool = True

    @property
    def facts(self) -> dict[str, Any]:
        return {"iterations": self.iterations, "converged": self.converged}

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        return (
            gaussian_kernel(matrix, self.landmarks, self.gamma) @ self.weights
            + self.intercept
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Replace ``features`` with ``margin`` and ``probabilities``."""
        attack_probability = 1 / (1 + exp(-(self.slope * col("margin") + self.offset)))
        scored_df = map_features(
            rows, lambda matrix: [self.margins(matrix)], "margin double"
        )
        return scored_df.withColumn(
            "probabilities", array(1 - attack_probability, attack_probability)
        )

    def importances(self, data: TrainingSet) -> None:
        return None

    def save(self, folder: Folder) -> None:
        folder.write_json(
            _MODEL_FILE,
            {name: np.asarray(value).tolist() for name, value in vars(self).items()},
        )


@dataclass(frozen=True)
class KernelSvm(Learner):
    """Binary SVM learner for labels 0 and 1. ``gamma`` is 1 / (n_features * variance of all training values).

    The solver stops once the loss, which starts at 1, is within about ``tolerance`` of its minimum. If it reaches
    ``max_iterations`` first, it logs a warning and marks the model as not converged.
    """

    cost: float = 1.0
    landmarks: int = 512
    tolerance: float = 1e-5
    max_iterations: int = 2_000

    def fit(self, data: TrainingSet) -> KernelModel:
        stats = FeatureStats.measure(data.rows, data.n_features)
        overall_variance = float(stats.variance.mean() + stats.mean.var())
        gamma = 1 / (data.n_features * overall_variance) if overall_variance else 1.0
        with StratifiedSampler(
            data.rows.withColumn("_all", lit(0)), "_all", "landmarks", self.seed
        ) as sampler:
            sampled_df = sampler.mark(
                drawn={0: min(self.landmarks, data.n_rows)}
            ).where("drawn")
        landmarks = np.unique(
            [row.features for row in sampled_df.select("features").collect()], axis=0
        )
        whitening = _inverse_sqrt(gaussian_kernel(landmarks, landmarks, gamma))

        train_df = data.rows.select("label", "features")
        kernel = partial(gaussian_kernel, landmarks=landmarks, gamma=gamma)
        penalty = 1 / (self.cost * data.n_rows)
        weights, intercept, iterations, converged = minimise_hinge_loss(
            train_df, kernel, whitening, penalty, self.tolerance, self.max_iterations
        )
        model = KernelModel(
            gamma,
            landmarks,
            weights,
            intercept,
            iterations=iterations,
            converged=converged,
        )
        if not model.converged:
            log.warning(
                "The support-vector solver has not converged after %d iterations",
                iterations,
            )
        return replace(
            model,
            **_fit_platt_scaling(
                checkpoint_dataframe(model.score(train_df).select("label", "margin"))
            ),
        )

    def load(self, folder: Folder) -> KernelModel:
        params = folder.read_json(_MODEL_FILE).items()
        return KernelModel(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in params
            }
        )


def gaussian_kernel(
    rows: np.ndarray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    """Compute ``exp(-gamma * squared distance)`` between each row and each landmark."""
    # Append the squared norms and a constant column so a single matrix product gives the exponents.
    left = np.column_stack(
        [rows, np.einsum("rf,rf->r", rows, rows), np.ones(len(rows))]
    )
    right = -gamma * np.column_stack(
        [-2.0 * landmarks, np.ones(len(landmarks)), (landmarks**2).sum(axis=1)]
    )
    exponents = left @ right.T
    return np.exp(np.minimum(exponents, 0.0, out=exponents), out=exponents)


def count_support_vectors(train_df: DataFrame) -> DataFrame:
    """Count support vectors per class: the ``(actual, margin)`` training rows on or inside the margin."""
    is_support_vector = (2 * col("actual") - 1) * col("margin") <= 1 + _MARGIN_TOLERANCE
    class_counts = [
        struct(
            lit(label).alias("binary_label"),
            count_if(col("actual") == label).alias("n_train"),
            count_if(is_support_vector & (col("actual") == label)).alias(
                "n_support_vectors"
            ),
        )
        for label in (0, 1)
    ]
    return (
        train_df.agg(array(*class_counts).alias("sides"), count("*").alias("n_rows"))
        .select(inline("sides"), "n_rows")
        .withColumn("share_of_train", try_divide("n_support_vectors", "n_rows"))
        .drop("n_rows")
    )


def _fit_platt_scaling(margins_df: DataFrame) -> dict[str, float]:
    """Fit a sigmoid to ``(label, margin)`` rows and return its ``slope`` and ``offset``.

    Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    """
    class_sizes = collect_class_sizes(margins_df, "label")
    smoothing_expr = (
        f"1D / (2 + IF(label = 1, {class_sizes.get(1, 0)}L, {class_sizes.get(0, 0)}L))"
    )
    targets_expr = f"stack(2, label, 1 - {smoothing_expr}, 1 - label, {smoothing_expr}) AS (label, weight)"
    weighted_df = to_labelled_vectors(
        margins_df.selectExpr("array(margin) AS features", targets_expr), 2
    )
    calibrator = LogisticRegression(weightCol="weight").fit(weighted_df)
    return {
        "slope": max(float(calibrator.coefficients[0]), 0.0),
        "offset": calibrator.intercept,
    }


def _inverse_sqrt(matrix: np.ndarray) -> np.ndarray:
    """Compute the symmetric inverse square root, dropping near-zero eigenvalues caused by redundant landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    above_cutoff = eigenvalues > 1e-10 * eigenvalues[-1]
    return (
        eigenvectors[:, above_cutoff]
        / np.sqrt(eigenvalues[above_cutoff])
        @ eigenvectors[:, above_cutoff].T
    )
