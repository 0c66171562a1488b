"""Compute feature covariance and correlation matrices in a single pass.

Each partition is reduced to one centred scatter matrix, and a second stage merges the matrices (Chan, Golub and
LeVeque, 1979). The data collected to the driver scales with the number of features, not rows or partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowprep.functions.vectors import as_matrix
from flowprep.operators.partials import aggregate_partitions
from flowprep.operators.scaling import FeatureStats


@dataclass(frozen=True)
class Moments:
    """Mergeable first and second moments of a set of feature vectors."""

    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        dim: int,
        transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> Moments:
        """Compute the moments of ``features`` after an optional ``transform``. ``dim`` is the output vector length."""

        def summarise(batches: Iterator[pa.RecordBatch]) -> Moments:
            return sum(
                (cls.of(transform(as_matrix(batch["features"]))) for batch in batches),
                cls.empty(dim),
            )

        return aggregate_partitions(df.select("features"), summarise, cls.empty(dim))

    @classmethod
    def empty(cls, dim: int) -> Moments:
        return cls(0, np.zeros(dim), np.zeros(dim), np.zeros(dim), np.zeros((dim, dim)))

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of one batch of rows."""
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        return cls(
            len(matrix),
            mean,
            matrix.min(axis=0),
            matrix.max(axis=0),
            centred.T @ centred,
        )

    @classmethod
    def from_record(cls, record: Mapping) -> Moments:
        """Deserialise a record produced by ``to_record``."""
        mean, low, high, scatter = (
            np.array(record[name]) for name in ("mean", "low", "high", "scatter")
        )
        return cls(
            record["count"], mean, low, high, scatter.reshape(len(mean), len(mean))
        )

    def to_record(self) -> dict:
        """Serialise the moments to a dict, flattening arrays to lists."""
        arrays = {
            name: getattr(self, name).ravel().tolist()
            for name in ("mean", "low", "high", "scatter")
        }
        return {"count": self.count, **arrays}

    def __add__(self, other: Moments) -> Moments:
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant features."""
        return self.low < self.high

    def spread(self) -> FeatureStats:
        """Return the mean and population variance of each feature."""
        variance = np.where(self.varies, np.diag(self.scatter), 0.0) / max(
            self.count, 1
        )
        return FeatureStats(
            self.count, np.where(self.varies, self.mean, self.low), variance
        )

    def covariance(self) -> np.ndarray:
        """Return the sample covariance matrix. Entries for constant features are exactly 0."""
        return np.where(np.outer(self.varies, self.varies), self.scatter, 0.0) / max(
            self.count - 1, 1
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix. Entries for constant features are NaN, including on the diagonal."""
        norm = np.where(self.varies, np.sqrt(np.diag(self.scatter)), np.nan)
        correlation = np.clip(self.scatter / np.outer(norm, norm), -1.0, 1.0)
        np.fill_diagonal(correlation, np.where(self.varies, 1.0, np.nan))
        return correlation
