"""Rank features and convert pairwise feature matrices to long-format DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from flowprep.operators.lookups import create_local_df
from flowprep.operators.moments import Moments
from flowprep.operators.scaling import FeatureStats

TOP_VARIANCE_FEATURES = 15
ATTACK_HEAT_MAP_FEATURES = 25


def argsort_descending(
    values: np.ndarray, absolute: float = 0.0, relative: float = 0.0
) -> np.ndarray:
    """Return the indices of a stable descending sort, treating values within the tolerances as ties."""
    order = np.argsort(-values, kind="stable")
    is_tied = np.isclose(
        values[order][1:], values[order][:-1], rtol=relative, atol=absolute
    )
    return order[np.lexsort((order, np.cumsum(np.r_[False, ~is_tied])))]


def top_variance_indices(
    stats: FeatureStats, top_n: int = TOP_VARIANCE_FEATURES
) -> list[int]:
    """Return the indices of the highest-variance features. Duplicate features tie despite rounding error."""
    return argsort_descending(stats.variance, relative=1e-13)[:top_n].tolist()


def build_matrix_table(
    spark: SparkSession,
    names: Sequence[str],
    indices: Sequence[int] | None = None,
    **matrices: np.ndarray,
) -> DataFrame:
    """Return a row per feature pair and a column per matrix, optionally limited to ``indices``. NaN becomes null."""
    indices = range(len(names)) if indices is None else indices
    rows = [
        (
            names[i],
            names[j],
            *(
                None if np.isnan(matrix[i, j]) else matrix[i, j]
                for matrix in matrices.values()
            ),
        )
        for i in indices
        for j in indices
    ]
    schema = ", ".join(
        [
            "feature_a string",
            "feature_b string",
            *(f"{name} double" for name in matrices),
        ]
    )
    return create_local_df(spark, rows, schema)


def build_correlation_table(
    spark: SparkSession,
    moments: Moments,
    names: Sequence[str],
    indices: Sequence[int] | None = None,
) -> DataFrame:
    """Return pairwise feature correlations for a heat map, optionally limited to ``indices``."""
    return build_matrix_table(spark, names, indices, correlation=moments.correlation())


def build_importance_table(
    spark: SparkSession, names: Sequence[str], weights: np.ndarray
) -> DataFrame:
    """Return each feature's normalised weight (``importance``) and rank (``place``). Ties keep their input order."""
    importances = weights / weights.sum() if weights.any() else weights
    rows = [
        (rank, names[i], importances[i])
        for rank, i in enumerate(argsort_descending(importances), start=1)
    ]
    return create_local_df(spark, rows, "place int, feature string, importance double")
