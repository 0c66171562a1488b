"""An interpretable classifier with a single feature-attention layer (based on Arik and Pfister, 2021).

Each row gets an attention mask over its features, and the masked features feed a linear layer. Training uses Rprop
(Riedmiller and Braun, 1993), which updates the weights from only the sign of the full-batch gradient.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowprep.functions.vectors import as_matrix, map_features
from flowprep.models.base import (
    Classifier,
    Learner,
    TrainingSet,
    freeze_imports,
    softmax,
)
from flowprep.operators.partials import aggregate_partitions
from flowprep.operators.scaling import FeatureStats
from flowprep.sources.folders import Folder

_MODEL_FILE = "attention.json"

# Rprop step size multipliers: the first applies while a weight's gradient keeps its sign, the second when it flips.
_FASTER, _SLOWER = 1.2, 0.5


@dataclass(frozen=True)
class AttentionModel(Classifier):
    """``weights`` has one row per feature plus a bias row. Its columns give the mask logits, then the class margins."""

    weights: np.ndarray

    def forward(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the attention masks, masked inputs and class probabilities for a batch."""
        inputs = np.arcsinh(matrix)
        n_features = matrix.shape[1]
        masks = softmax(_add_bias_column(inputs) @ self.weights[:, :n_features])
        masked_inputs = n_features * masks * inputs
        return (
            masks,
            masked_inputs,
            softmax(_add_bias_column(masked_inputs) @ self.weights[:, n_features:]),
        )

    def gradient(self, matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the cross-entropy loss summed over a batch."""
        masks, masked_inputs, errors = self.forward(matrix)
        errors[np.arange(len(labels)), labels] -= 1
        log_mask_grad = masked_inputs * (
            errors @ self.weights[:-1, matrix.shape[1] :].T
        )
        mask_errors = log_mask_grad - masks * log_mask_grad.sum(axis=1, keepdims=True)
        return np.hstack(
            [
                _add_bias_column(np.arcsinh(matrix)).T @ mask_errors,
                _add_bias_column(masked_inputs).T @ errors,
            ]
        )

    def score(self, df: DataFrame) -> DataFrame:
        return map_features(
            df, lambda matrix: [self.forward(matrix)[2]], "probabilities array<double>"
        )

    def importances(self, data: TrainingSet) -> np.ndarray:
        """Return each feature's fraction of a row's absolute masked input, averaged over all rows."""

        def compute_attributions(matrix: np.ndarray) -> list[np.ndarray]:
            magnitudes = np.abs(self.forward(matrix)[1])
            return [magnitudes / magnitudes.sum(axis=1, keepdims=True).clip(1e-30)]

        return FeatureStats.measure(
            map_features(data.rows, compute_attributions, "features array<double>"),
            data.n_features,
        ).mean

    def save(self, folder: Folder) -> None:
        folder.write_json(_MODEL_FILE, self.weights.tolist())

    def _task_gradient(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray | int:
        freeze_imports()
        return sum(
            self.gradient(as_matrix(batch["features"]), batch["label"].to_numpy())
            for batch in batches
        )


@dataclass(frozen=True)
class AttentionLearner(Learner):
    """Starts from uniform attention masks and makes one Rprop update per pass over the data."""

    passes: int = 30
    first_step: float = 0.02

    def fit(self, data: TrainingSet) -> AttentionModel:
        model = AttentionModel(
            np.zeros((data.n_features + 1, data.n_features + data.n_classes))
        )
        step_sizes = np.full_like(model.weights, self.first_step)
        prev_signs = np.zeros_like(model.weights)
        for _ in range(self.passes):
            # Round so that floating-point summation order can't determine the sign of a zero gradient.
            signs = np.sign(
                aggregate_partitions(
                    data.rows.select("label", "features"), model._task_gradient, 0
                ).round(8)
            )
            step_sizes *= np.select(
                [signs * prev_signs > 0, signs * prev_signs < 0],
                [_FASTER, _SLOWER],
                1.0,
            )
            prev_signs = np.where(signs * prev_signs < 0, 0.0, signs)
            model = AttentionModel(model.weights - step_sizes * prev_signs)
        return model

    def load(self, folder: Folder) -> AttentionModel:
        return AttentionModel(np.array(folder.read_json(_MODEL_FILE)))


def _add_bias_column(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])
