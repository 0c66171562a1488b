"""PCA with centred scores and deterministic component signs, neither of which Spark's ``PCA`` provides.

The covariance matrix is computed on the executors; only that small matrix is decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from flowprep.functions.vectors import map_features
from flowprep.operators.feature_tables import argsort_descending
from flowprep.operators.lookups import create_local_df
from flowprep.operators.moments import Moments
from flowprep.operators.scaling import Scaler

COMPONENTS = 20
TOP_LOADINGS = 12
_LOADING_TOLERANCE = 1e-9


def component_names(k: int = COMPONENTS) -> tuple[str, ...]:
    """Return the column names of the first ``k`` components: ``PC1``, ``PC2`` and so on."""
    return tuple(f"PC{i}" for i in range(1, k + 1))


@dataclass(frozen=True)
class Projection:
    """An affine projection where component c is the dot product of ``vector - origins[c]`` and ``weights[c]``."""

    origins: np.ndarray
    weights: np.ndarray

    @property
    def names(self) -> tuple[str, ...]:
        return component_names(len(self.weights))

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Project a batch of rows onto the components."""
        offset = ((self.origins[0] - self.origins) * self.weights).sum(axis=1)
        # Unlike a BLAS product, einsum gives each row identical floating-point results regardless of batching.
        return np.einsum("rf,cf->rc", matrix - self.origins[0], self.weights) + offset

    def transform(self, df: DataFrame, scaler: Scaler | None = None) -> DataFrame:
        """Replace the ``features`` column with its component scores, standardising it first if a scaler is given."""
        return map_features(
            df,
            lambda matrix: [self.apply(scaler.apply(matrix) if scaler else matrix)],
            "features array<double>",
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA projection, with the per-component and total sample variance."""

    projection: Projection
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(
        cls, moments: Moments, k: int = COMPONENTS, scaler: Scaler | None = None
    ) -> PrincipalComponents:
        """Compute the top ``k`` principal components from ``moments``, standardising first if a scaler is given.

        Each component's sign is chosen so that its largest-magnitude loading is positive.
        """
        covariance = moments.covariance()
        origin = moments.mean
        if scaler:
            covariance = covariance / np.outer(scaler.scale, scaler.scale)
            origin = scaler.apply(origin)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        variances = np.maximum(eigenvalues[::-1], 0.0)
        weights = np.array(
            [
                axis * np.sign(axis[_argsort_by_magnitude(axis)[0]])
                for axis in eigenvectors.T[::-1][:k]
            ]
        )
        projection = Projection(np.tile(origin, (len(weights), 1)), weights)
        return cls(projection, variances[:k], np.cumsum(variances)[-1])

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        """Return each component's explained variance, ratio and cumulative ratio. Ratios are null if the total is 0."""

        def variance_ratio(variance: float) -> float | None:
            return variance / self.total_variance if self.total_variance else None

        rows = [
            (i + 1, variance, variance_ratio(variance), variance_ratio(cumulative))
            for i, (variance, cumulative) in enumerate(
                zip(self.variances, np.cumsum(self.variances), strict=True)
            )
        ]
        return create_local_df(
            spark,
            rows,
            "component int, variance double, ratio double, cumulative_ratio double",
        )

    def loadings(self, spark: SparkSession, feature_names: Sequence[str]) -> DataFrame:
        """Return every signed loading with its rank (``place``) by magnitude within the component."""
        rows = [
            (component, rank, feature_names[i], axis[i])
            for component, axis in enumerate(self.projection.weights, start=1)
            for rank, i in enumerate(_argsort_by_magnitude(axis), start=1)
        ]
        return create_local_df(
            spark, rows, "component int, place int, feature string, loading double"
        )


def _argsort_by_magnitude(loadings: np.ndarray) -> np.ndarray:
    return argsort_descending(np.abs(loadings), absolute=_LOADING_TOLERANCE)


def main_plane(
    df: DataFrame, moments: Moments, scaler: Scaler | None = None
) -> DataFrame:
    """Replace ``features`` with the first two component scores, ``pc1`` and ``pc2``, for a scatter plot."""
    projection = PrincipalComponents.of(moments, 2, scaler).projection
    projected_df = projection.transform(df, scaler)
    return projected_df.selectExpr(
        "*", "features[0] AS pc1", "features[1] AS pc2"
    ).drop("features")
