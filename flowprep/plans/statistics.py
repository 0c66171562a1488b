"""Feature statistics and standardisation for valid flows, both labelled and unlabelled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, posexplode

from flowprep.functions.vectors import assemble_features, expand_features
from flowprep.operators.cleaning import filter_attacks, select_valid_flows
from flowprep.operators.feature_tables import (
    ATTACK_HEAT_MAP_FEATURES,
    TOP_VARIANCE_FEATURES,
    build_correlation_table,
    build_matrix_table,
    top_variance_indices,
)
from flowprep.operators.lookups import create_local_df
from flowprep.operators.moments import Moments
from flowprep.operators.quantiles import approx_feature_quantiles
from flowprep.operators.scaling import Scaler, FeatureStats
from flowprep.runtime import run_concurrently, prepare_job_folder
from flowprep.schema import FEATURES
from flowprep.sources import artifacts
from flowprep.sources.tables import read_table


def fit_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each feature's mean and population standard deviation. Both are null if no flows are valid."""
    stats = FeatureStats.measure(
        select_valid_flows(read_table(spark, data_dir, "flows")), len(FEATURES)
    )
    scaler = stats.scaler(FEATURES)
    artifacts.save_scaler(
        prepare_job_folder(spark, "fit_scaler", output_dir) / "models", scaler
    )
    values = np.column_stack([stats.mean, stats.deviation, scaler.scale])
    rows = [
        (name, index + 1, stats.count, *(values[index] if stats.count else [None] * 3))
        for index, name in enumerate(FEATURES)
    ]
    schema = "feature string, feature_no int, n_rows bigint, mean double, deviation double, scale double"
    return create_local_df(spark, rows, schema)


def standardize_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the z-scores of every valid flow to the ``flows`` output table and save the scaler."""
    output_folder = prepare_job_folder(spark, "standardize_flows", output_dir)
    flows = select_valid_flows(read_table(spark, data_dir, "flows"))
    scaler = Scaler.fit(flows, FEATURES)
    scaled_flows, _ = run_concurrently(
        spark,
        lambda: output_folder.write_table(
            "flows", expand_features(scaler.transform(flows), FEATURES)
        ),
        lambda: artifacts.save_scaler(output_folder / "models", scaler),
    )
    return scaled_flows.select(
        "row_id", "label", assemble_features(FEATURES).alias("z")
    )


def top_variance_features(
    spark: SparkSession, data_dir: str, top: int = TOP_VARIANCE_FEATURES
) -> DataFrame:
    """Rank the ``top`` features by sample variance. The result is empty with fewer than two valid flows."""
    stats = FeatureStats.measure(
        select_valid_flows(read_table(spark, data_dir, "flows")), len(FEATURES)
    )
    top_indices = top_variance_indices(stats, top) if stats.count > 1 else []
    rows = [
        (rank, FEATURES[index], stats.variance[index] * stats.count / (stats.count - 1))
        for rank, index in enumerate(top_indices, start=1)
    ]
    return create_local_df(spark, rows, "place int, feature string, variance double")


def top_variance_correlation(
    spark: SparkSession, data_dir: str, top: int = TOP_VARIANCE_FEATURES
) -> DataFrame:
    """Compute pairwise correlations of the highest-variance features."""
    moments = Moments.measure(
        select_valid_flows(read_table(spark, data_dir, "flows")), len(FEATURES)
    )
    return build_correlation_table(
        spark, moments, FEATURES, top_variance_indices(moments.spread(), top)
    )


def attack_feature_correlation(
    spark: SparkSession, data_dir: str, first: int = ATTACK_HEAT_MAP_FEATURES
) -> DataFrame:
    """Compute pairwise correlations of the leading ``first`` features over the attack flows."""
    attacks = select_valid_flows(filter_attacks(read_table(spark, data_dir, "flows")))
    moments = Moments.measure(
        attacks.select(F.slice("features", 1, first).alias("features")), first
    )
    return build_correlation_table(spark, moments, FEATURES[:first])


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample covariance and the correlation of every pair of features."""
    moments = Moments.measure(
        select_valid_flows(read_table(spark, data_dir, "flows")), len(FEATURES)
    )
    covariance = (
        moments.covariance()
        if moments.count > 1
        else np.full_like(moments.scatter, np.nan)
    )
    return build_matrix_table(
        spark, FEATURES, covariance=covariance, correlation=moments.correlation()
    )


def approx_feature_bins(
    spark: SparkSession, data_dir: str, bins: int = 256
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each feature."""
    quantiles = approx_feature_quantiles(
        select_valid_flows(read_table(spark, data_dir, "flows")),
        np.arange(1, bins) / bins,
    )
    bin_edges = quantiles.select(
        get(lit(list(FEATURES)), "place").alias("feature"), posexplode("quantiles")
    )
    return bin_edges.selectExpr("feature", "pos + 1 AS cut_no", "col AS cut_value")
