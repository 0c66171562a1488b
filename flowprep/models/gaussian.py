"""Gaussian models fitted from moments in a single pass, with incremental updates that need no historical data.

Flow features span many orders of magnitude, so both models log-scale them with arcsinh.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowprep.functions.vectors import map_features
from flowprep.operators.moments import Moments
from flowprep.runtime import run_concurrently
from flowprep.sources.folders import Folder

# Added to the covariance diagonal, since constant and duplicate features make the matrix singular.
_RIDGE = 1e-2


@dataclass(frozen=True)
class TrafficProfile:
    """Multivariate Gaussian over the log-scaled features of one traffic class."""

    moments: Moments

    @classmethod
    def fit(cls, df: DataFrame, n_features: int) -> TrafficProfile:
        return cls(Moments.measure(df, n_features, np.arcsinh))

    @classmethod
    def load(cls, folder: Folder, name: str) -> TrafficProfile:
        return cls(Moments.from_record(folder.read_json(f"{name}.json")))

    def save(self, folder: Folder, name: str) -> None:
        folder.write_json(f"{name}.json", self.moments.to_record())

    def __add__(self, other: TrafficProfile) -> TrafficProfile:
        return TrafficProfile(self.moments + other.moments)

    def distances(self, matrix: np.ndarray) -> np.ndarray:
        """Return the Mahalanobis distance of each row from the profile."""
        whitened = np.einsum(
            "rf,wf->rw",
            np.arcsinh(matrix) - self.moments.mean,
            np.linalg.inv(self._root()),
        )
        return np.sqrt(np.einsum("rw,rw->r", whitened, whitened))

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``anomaly_score``, the Mahalanobis distance from the profile."""
        return map_features(
            df, lambda matrix: [self.distances(matrix)], "anomaly_score double"
        )

    def _root(self) -> np.ndarray:
        return np.linalg.cholesky(
            self.moments.covariance() + _RIDGE * np.eye(len(self.moments.mean))
        )


@dataclass(frozen=True)
class IncrementalDetector:
    """Linear discriminant classifier built from a benign and an attack profile.

    Each update only merges the batch's moments, so the model is independent of how the rows are batched.
    """

    benign: TrafficProfile
    attack: TrafficProfile

    @classmethod
    def blank(cls, n_features: int) -> IncrementalDetector:
        return cls(
            TrafficProfile(Moments.empty(n_features)),
            TrafficProfile(Moments.empty(n_features)),
        )

    @classmethod
    def load(cls, folder: Folder) -> IncrementalDetector:
        return cls(
            TrafficProfile.load(folder, "benign"), TrafficProfile.load(folder, "attack")
        )

    def save(self, folder: Folder) -> None:
        self.benign.save(folder, "benign")
        self.attack.save(folder, "attack")

    def learn(self, batch_df: DataFrame) -> IncrementalDetector:
        """Return a new detector updated with a batch of ``(binary_label, features)`` rows."""
        n_features = len(self.benign.moments.mean)
        is_attack = col("binary_label") == 1
        benign, attack = run_concurrently(
            batch_df.sparkSession,
            lambda: TrafficProfile.fit(batch_df.where(~is_attack), n_features),
            lambda: TrafficProfile.fit(batch_df.where(is_attack), n_features),
        )
        return IncrementalDetector(self.benign + benign, self.attack + attack)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score``, the attack probability."""
        benign = self.benign.moments
        attack = self.attack.moments
        pooled_cov = (benign.scatter + attack.scatter) / max(
            benign.count + attack.count, 1
        )
        mean_diff = (attack.mean - benign.mean) * bool(benign.count and attack.count)
        weights = np.linalg.solve(
            pooled_cov + _RIDGE * np.eye(len(pooled_cov)), mean_diff
        )
        intercept = (
            np.log((attack.count + 1) / (benign.count + 1))
            - weights @ (attack.mean + benign.mean) / 2
        )

        def score_batch(matrix: np.ndarray) -> list[np.ndarray]:
            return [
                np.exp(
                    -np.logaddexp(
                        0,
                        -np.einsum("rf,f->r", np.arcsinh(matrix), weights) - intercept,
                    )
                )
            ]

        return map_features(df, score_batch, "score double")
