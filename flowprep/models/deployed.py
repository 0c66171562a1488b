"""Score raw flows with the saved scaler, clustering, projection and boosted trees, without refitting.

Scoring is one vectorised map per batch of rows. It needs no shuffle and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from flowprep.functions.vectors import map_features
from flowprep.models.base import softmax
from flowprep.models.trees import TreeEnsemble
from flowprep.operators.classes import BINARY_CLASSES, LabelEncoder
from flowprep.operators.embedding import Embedding
from flowprep.runtime import run_concurrently
from flowprep.sources import artifacts
from flowprep.sources.folders import Folder


@dataclass(frozen=True)
class DeployedModel:
    """End-to-end inference pipeline from raw flow features to predictions."""

    embedding: Embedding
    trees: TreeEnsemble
    classes: LabelEncoder

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, name: str) -> DeployedModel:
        """Load the ``binary`` or ``multiclass`` model from the ``saved_*`` tables in ``model_dir``."""
        folder = Folder(spark, model_dir)
        embeddings, trees, label_encoder = run_concurrently(
            spark,
            lambda: artifacts.load_embeddings(folder),
            lambda: artifacts.load_trees(folder, name),
            lambda: (
                BINARY_CLASSES if name == "binary" else artifacts.load_classes(folder)
            ),
        )
        return cls(embeddings[name], trees, label_encoder)

    @property
    def inputs(self) -> tuple[str, ...]:
        """Input column names, in the order the model expects them in ``features``."""
        return self.embedding.scaler.features

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        return self.trees.margins(self.embedding.apply(matrix), len(self.classes.names))

    def detect(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score``, the attack probability, or null if any input is non-finite."""

        def score_batch(matrix: np.ndarray) -> list[np.ndarray]:
            is_finite = np.isfinite(matrix)
            probabilities = softmax(self.margins(np.where(is_finite, matrix, 0.0)))
            return [np.ma.array(probabilities[:, 1], mask=~is_finite.all(axis=1))]

        return map_features(df, score_batch, "score double")

    def classify(self, df: DataFrame) -> DataFrame:
        """Replace finite ``features`` with ``probabilities`` and the predicted ``class_index`` and ``class_name``."""

        def predict_batch(matrix: np.ndarray) -> list[np.ndarray]:
            margins = self.margins(matrix)
            return [margins.argmax(axis=1), softmax(margins)]

        predictions = map_features(
            df, predict_batch, "class_index int, probabilities array<double>"
        )
        return predictions.withColumn("class_name", self.classes.decode("class_index"))
