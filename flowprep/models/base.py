"""The learner and classifier interfaces used by the training jobs."""

from __future__ import annotations

import functools
import gc
from abc import ABC, abstractmethod
from dataclasses import dataclass
from fractions import Fraction
from typing import Any, ClassVar

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowprep.operators.sampling import shuffle_into_partitions
from flowprep.runtime import checkpoint_dataframe
from flowprep.schema import SEED
from flowprep.sources.folders import Folder


@dataclass(frozen=True)
class TrainingSet:
    """Rows of ``(row_id, label, split, features)`` in balanced partitions and a reproducible random order.

    Labels are zero-based. ``split`` is ``train``, or ``validation`` for rows held out for early stopping.
    """

    rows: DataFrame
    n_rows: int
    n_features: int
    n_classes: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        n_rows: int,
        n_features: int,
        n_classes: int,
        seed: int = SEED,
    ) -> TrainingSet:
        """Shuffle and checkpoint the rows, so that training passes neither carry nor recompute their lineage."""
        return cls(
            checkpoint_dataframe(shuffle_into_partitions(df, n_rows, seed)),
            n_rows,
            n_features,
            n_classes,
        )


class Classifier(ABC):
    """A fitted model."""

    @property
    def facts(self) -> dict[str, Any]:
        """Training diagnostics to include in reports."""
        return {}

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` column with ``probabilities``, one per class."""

    @abstractmethod
    def importances(self, data: TrainingSet) -> np.ndarray | None:
        """Return a non-negative importance per feature, or None if the model doesn't support importances."""

    @abstractmethod
    def save(self, folder: Folder) -> None:
        """Save the model so that ``Learner.load`` can restore it with identical predictions."""


@dataclass(frozen=True, kw_only=True)
class Learner(ABC):
    """Hyperparameters for one model type. ``validation_share`` of the training rows are held out for early stopping."""

    seed: int = SEED
    validation_share: ClassVar[Fraction] = Fraction(0)

    @abstractmethod
    def fit(self, data: TrainingSet) -> Classifier:
        """Fit a model on all rows of a non-empty training set."""

    @abstractmethod
    def load(self, folder: Folder) -> Classifier:
        """Load a model fitted by this type of learner."""


def to_labelled_vectors(df: DataFrame, n_classes: int) -> DataFrame:
    """Convert rows to Spark ML input format. The label metadata preserves classes that have no training rows."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    return df.withMetadata("label", label_metadata).withColumn(
        "features", array_to_vector(col("features"))
    )


def predict_class_probabilities(model: Transformer, df: DataFrame) -> DataFrame:
    """Replace ``features`` with the ``probabilities`` predicted by a Spark ML classifier."""
    scored_df = model.transform(
        df.withColumn("features", array_to_vector(col("features")))
    )
    return scored_df.select(
        *df.drop("features").columns,
        vector_to_array(col("probability")).alias("probabilities"),
    )


def softmax(values: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert margins to probabilities along an axis."""
    exp_values = np.exp(values - values.max(axis=axis, keepdims=True))
    return exp_values / exp_values.sum(axis=axis, keepdims=True)


@functools.cache
def freeze_imports() -> None:
    """Exclude a worker's loaded modules from the full GC after each task, which takes longer than a short pass."""
    gc.freeze()
