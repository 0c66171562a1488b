"""Per-feature statistics and z-scores.

Spark's ``StandardScaler`` divides by the sample standard deviation and cannot be rebuilt from saved parameters, so
the scaler here is a pair of plain vectors fitted in one ``Summarizer`` pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    expr,
    inline,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from flowprep.functions.names import name_array
from flowprep.functions.vectors import double_array_literal, double_literal


@dataclass(frozen=True)
class Scaler:
    """Standardises the named features as ``(value - mean) / scale``."""

    features: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, feature_names: Sequence[str]) -> Scaler:
        """Fit a scaler on the ``features`` column, whose elements correspond to ``feature_names``."""
        return FeatureStats.measure(df, len(feature_names)).scaler(feature_names)

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardise the ``features`` column.

        The expression is unrolled because a higher-order array function would be interpreted and several times slower.
        """
        z_scores = ", ".join(
            f"(features[{i}] - {double_literal(mean)}) / {double_literal(scale)}"
            for i, (mean, scale) in enumerate(zip(self.mean, self.scale, strict=True))
        )
        return df.withColumn("features", expr(f"array({z_scores})"))

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Standardise a batch of rows inside a task."""
        return (matrix - self.mean) / self.scale


@dataclass(frozen=True)
class FeatureStats:
    """The mean and population variance of each feature. A constant feature has a variance of exactly 0."""

    count: int
    mean: np.ndarray
    variance: np.ndarray

    @classmethod
    def measure(cls, df: DataFrame, n_features: int) -> FeatureStats:
        """Compute statistics for the ``features`` column in one pass."""
        metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
        summary = metrics.summary(array_to_vector(col("features")))
        # Group by a constant so that empty input returns no rows; a global Summarizer aggregation would fail on it.
        summary_rows = (
            df.groupBy(lit("all"))
            .agg(summary.alias("summary"))
            .select("summary.*")
            .collect()
        )
        if not summary_rows:
            return cls(0, np.zeros(n_features), np.zeros(n_features))
        count, *vectors = summary_rows[0]
        mean, sample_variance, minimum, maximum = (
            vector.toArray() for vector in vectors
        )
        is_constant = minimum == maximum
        return cls(
            count,
            np.where(is_constant, minimum, mean),
            np.where(is_constant, 0.0, sample_variance * (count - 1) / count),
        )

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(self.variance)

    def scaler(self, feature_names: Sequence[str]) -> Scaler:
        """Build a scaler from the population standard deviation. Constant features get scale 1 and map to 0."""
        return Scaler(
            tuple(feature_names),
            self.mean,
            np.where(self.variance > 0, self.deviation, 1.0),
        )


def summarize_features_by_class(
    df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return ``n_rows``, ``minimum``, ``maximum`` and ``mean`` for each ``class_name`` and feature."""
    features_df = df.where(lit(bool(feature_names))).withColumn(
        "features", col("features").cast("array<double>")
    )
    summary = Summarizer.metrics("count", "min", "max", "mean").summary(
        array_to_vector(col("features"))
    )
    metric_aliases = {"min": "minimum", "max": "maximum", "mean": "mean"}
    metric_cols = (
        vector_to_array(col(f"summary.{metric}")).alias(name)
        for metric, name in metric_aliases.items()
    )
    per_feature = inline(
        arrays_zip(name_array(feature_names).alias("feature"), *metric_cols)
    )
    class_stats_df = features_df.groupBy("class_name").agg(summary.alias("summary"))
    exploded_df = class_stats_df.select(
        "class_name", col("summary.count").alias("n_rows"), per_feature
    )
    return exploded_df.select(
        "class_name", "feature", "n_rows", *metric_aliases.values()
    )


def compute_drift(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Return each feature's statistics and its ``shift`` from the fitted mean, in units of the scaler's scale.

    This is a single aggregation, so it also supports streaming DataFrames.
    """
    is_constant = F.min("value") == F.max("value")
    stats_df = (
        df.select(posexplode("features").alias("place", "value"))
        .groupBy("place")
        .agg(
            F.count("*").alias("n_events"),
            when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
            when(is_constant, 0.0).otherwise(stddev_pop("value")).alias("deviation"),
        )
    )
    index = col("place")
    shift = (
        col("mean") - double_array_literal(scaler.mean)[index]
    ) / double_array_literal(scaler.scale)[index]
    feature_name = lit(list(scaler.features))[index]
    return stats_df.select(
        feature_name.alias("feature"),
        "n_events",
        "mean",
        "deviation",
        shift.alias("shift"),
    )
