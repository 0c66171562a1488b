"""K-means clustering that provides the cluster ID as an additional feature."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowprep.schema import SEED

CLUSTERS = {"binary": 6, "multiclass": 10}
MAX_ITERATIONS = 300


@dataclass(frozen=True)
class ClusteringModel:
    """K-means centres in the standardised feature space. A cluster's ID is its row index in ``centres``."""

    centres: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, k: int, seed: int = SEED) -> ClusteringModel:
        """Fit k-means on ``features`` until convergence. Fewer than ``k`` distinct rows give fewer clusters."""
        # Each initialisation step finds at least one new candidate centre. Only the row solver handles fewer than k.
        kmeans = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=MAX_ITERATIONS, solver="row"
        )
        vectors = df.select(array_to_vector(col("features")).alias("features"))
        return cls(np.array(kmeans.fit(vectors).clusterCenters()))

    def nearest(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest cluster ID and Euclidean distance to its centre. Ties go to the lowest ID."""
        deltas = (matrix - centre for centre in self.centres)
        squared_distances = np.array(
            [np.einsum("rf,rf->r", delta, delta) for delta in deltas]
        )
        return squared_distances.argmin(axis=0), np.sqrt(squared_distances.min(axis=0))

    def append_number(self, matrix: np.ndarray) -> np.ndarray:
        """Return the matrix with the nearest cluster ID appended as an unscaled column."""
        return np.column_stack([matrix, self.nearest(matrix)[0]])
