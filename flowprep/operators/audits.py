"""Model-agnostic audits for label conflicts, feature drift and score calibration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    log,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from flowprep.functions.vectors import as_matrix, map_features
from flowprep.runtime import ship_package

# Maximum absolute value of a magnitude bin, so that each fits in a signed byte.
MAX_MAGNITUDE = 127


def compute_label_agreement(df: DataFrame, class_col: str = "class_name") -> DataFrame:
    """Count distinct ``features`` vectors, duplicate rows and label conflicts per class.

    ``n_repeated`` counts rows that share their vector with any other row, and ``n_conflicting`` those that share it
    with a row of another class. ``n_outvoted`` counts rows whose class is not the most frequent for their vector, with
    ties going to the first class by name. Only 128-bit hashes are shuffled, and duplicates are pre-aggregated, so a
    frequent vector reduces to one row per class.
    """
    hash_cols = (
        xxhash64("features").alias("high"),
        xxhash64(lit(1), "features").alias("low"),
    )
    window = Window.partitionBy("high", "low")
    counts_df = df.groupBy(*hash_cols, class_col).agg(count("*").alias("n_own"))
    counts_df = counts_df.withColumns(
        {
            "n_alike": F.sum("n_own").over(window),
            "place": row_number().over(window.orderBy(desc("n_own"), class_col)),
        }
    )
    conditions = {
        "n_repeated": "n_alike > 1",
        "n_conflicting": "n_alike > n_own",
        "n_outvoted": "place > 1",
    }
    aggs = (
        expr(f"sum(IF({condition}, n_own, 0)) AS {name}")
        for name, condition in conditions.items()
    )
    return counts_df.groupBy(class_col).agg(
        F.sum("n_own").alias("n_flows"), count("*").alias("n_distinct"), *aggs
    )


def with_magnitude_bins(df: DataFrame) -> DataFrame:
    """Replace finite ``features`` with ``magnitudes``, their signed log2 bins.

    Zero maps to bin 0, absolute values up to 1 to bin 1, up to 3 to bin 2, up to 7 to bin 3, and so on. These fixed
    bins suit long-tailed distributions and need no pass over the data to compute their edges.
    """

    def bin_features(matrix: np.ndarray) -> list[np.ndarray]:
        return [
            (
                np.sign(matrix)
                * np.ceil(np.log2(1 + np.abs(matrix))).clip(max=MAX_MAGNITUDE)
            ).astype(np.int8)
        ]

    return map_features(df, bin_features, "magnitudes array<tinyint>")


def compute_feature_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute row counts and drift metrics between two DataFrames for each feature index (``place``) in ``magnitudes``.

    ``psi`` is the population stability index, with a pseudocount of 0.5 added to each bin present in either input.
    ``max_gap`` is the largest difference between the cumulative distributions (the Kolmogorov-Smirnov statistic over
    the bins). Both are null if either input is empty.
    """
    counts = _count_rows_per_bin(before, "before").unionByName(
        _count_rows_per_bin(after, "after"), allowMissingColumns=True
    )
    count_cols = ("before", "after")
    bins_df = (
        counts.fillna(0)
        .groupBy("place", "bin")
        .agg(*(F.sum(column).alias(column) for column in count_cols))
    )
    feature_window = Window.partitionBy("place")

    def smoothed_fraction(column: str) -> Column:
        return (col(column) + 0.5) / F.sum(col(column) + 0.5).over(feature_window)

    def cdf(column: str) -> Column:
        return try_divide(
            F.sum(column).over(feature_window.orderBy("bin")),
            F.sum(column).over(feature_window),
        )

    expected, actual = map(smoothed_fraction, count_cols)
    drift_cols = {
        "term": (actual - expected) * log(actual / expected),
        "gap": F.abs(cdf("after") - cdf("before")),
    }
    return (
        bins_df.withColumns(drift_cols)
        .groupBy("place")
        .agg(
            *(F.sum(column).alias(f"n_{column}") for column in count_cols),
            when(count("gap") > 0, F.sum("term")).alias("psi"),
            F.max("gap").alias("max_gap"),
        )
    )


def compute_calibration_bins(predictions: DataFrame, n_bins: int) -> DataFrame:
    """Compute the mean score, positive rate and Brier score per model and equal-width score bin (``band``).

    Rows without an ``actual`` or a score in [0, 1] are excluded. A score of 1 falls in the last bin.
    """
    is_attack = (col("actual") == 1).cast("int")
    score = col("score")
    score_bin = least(floor(score * n_bins) + 1, lit(n_bins)).cast("int")
    return (
        predictions.where(col("actual").isNotNull() & score.between(0, 1))
        .groupBy("model", score_bin.alias("band"))
        .agg(
            count("*").alias("n_rows"),
            avg(score).alias("mean_score"),
            avg(is_attack).alias("attack_share"),
            avg((score - is_attack) ** 2).alias("brier"),
        )
    )


def _count_rows_per_bin(df: DataFrame, count_col: str) -> DataFrame:
    """Count rows by feature index and bin within each partition."""
    ship_package(df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = 0
        for batch in filter(len, batches):
            columns = as_matrix(batch["magnitudes"]).T.astype(np.int16) + MAX_MAGNITUDE
            totals += np.array(
                [
                    np.bincount(column, minlength=2 * MAX_MAGNITUDE + 1)
                    for column in columns
                ]
            )
        if np.any(totals):
            feature_indices, bins = totals.nonzero()
            yield pa.record_batch(
                {
                    "place": feature_indices,
                    "bin": bins,
                    count_col: totals[feature_indices, bins],
                }
            )

    return df.select("magnitudes").mapInArrow(
        count_partition, f"place bigint, bin bigint, {count_col} bigint"
    )
