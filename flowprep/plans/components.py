"""K-means clustering and PCA jobs over the valid flows."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from flowprep.functions.labels import class_name, exact_attack_flag
from flowprep.functions.vectors import map_features, assemble_features, expand_features
from flowprep.operators.cleaning import filter_attacks, select_valid_flows
from flowprep.operators.clustering import CLUSTERS, ClusteringModel
from flowprep.operators.lookups import create_local_df
from flowprep.operators.moments import Moments
from flowprep.operators.projection import (
    COMPONENTS,
    TOP_LOADINGS,
    PrincipalComponents,
    main_plane,
)
from flowprep.operators.sampling import shuffle_into_partitions
from flowprep.operators.scaling import Scaler, FeatureStats
from flowprep.runtime import checkpoint_dataframe, run_concurrently, prepare_job_folder
from flowprep.schema import FEATURES, MODEL_INPUTS, SEED
from flowprep.sources import artifacts
from flowprep.sources.tables import read_table


def cluster_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fit k-means on ports, protocol and features for each of the two PCA-based models.

    Saves the scaler and the centroids, and writes the standardised ``flows`` with their cluster IDs.
    """
    output = prepare_job_folder(spark, "cluster_flows", output_dir)
    flows = select_valid_flows(
        read_table(spark, data_dir, "flows"), MODEL_INPUTS, keep=["row_id"]
    )
    cluster_cols = [f"cluster_{k}" for k in CLUSTERS.values()]
    cluster_schema = ", ".join(f"{name} int" for name in cluster_cols)
    stats = FeatureStats.measure(flows, len(MODEL_INPUTS))
    output.report(n_flows=stats.count)
    if not stats.count:
        return create_local_df(spark, [], f"row_id bigint, {cluster_schema}")

    scaler = stats.scaler(MODEL_INPUTS)
    scaled = checkpoint_dataframe(
        shuffle_into_partitions(scaler.transform(flows), stats.count, seed)
    )
    clusterings = run_concurrently(
        spark,
        *(partial(ClusteringModel.fit, scaled, k, seed) for k in CLUSTERS.values()),
    )

    def assign_clusters(matrix: np.ndarray) -> list[np.ndarray]:
        return [matrix, *(clustering.nearest(matrix)[0] for clustering in clusterings)]

    clustered = map_features(
        scaled, assign_clusters, f"features array<double>, {cluster_schema}"
    )
    written, *_ = run_concurrently(
        spark,
        lambda: output.write_table("flows", expand_features(clustered, MODEL_INPUTS)),
        lambda: artifacts.save_scaler(output / "models", scaler),
        lambda: artifacts.save_clusterings(
            output / "models", dict(zip(CLUSTERS, clusterings, strict=True))
        ),
    )
    return written.select("row_id", *cluster_cols)


def pca_explained_variance(
    spark: SparkSession, data_dir: str, count: int = COMPONENTS
) -> DataFrame:
    """Return the variance explained by each leading principal component of the standardised flows."""
    _, pca = _fit_scaler_and_pca(
        select_valid_flows(read_table(spark, data_dir, "flows")), count
    )
    return pca.explained_variance(spark)


def pca_top_loadings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = COMPONENTS,
    top: int = TOP_LOADINGS,
) -> DataFrame:
    """Return the top features by loading for each component, and write the full ``loadings`` table."""
    _, pca = _fit_scaler_and_pca(
        select_valid_flows(read_table(spark, data_dir, "flows")), count
    )
    loadings = pca.loadings(spark, FEATURES)
    prepare_job_folder(spark, "pca_top_loadings", output_dir).write_table(
        "loadings", loadings
    )
    return loadings.where(loadings.place <= top)


def pca_project(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = COMPONENTS,
) -> DataFrame:
    """Write each valid flow's leading principal components to ``flows``, and save the scaler and the projection."""
    output = prepare_job_folder(spark, "pca_project", output_dir)
    flows = select_valid_flows(read_table(spark, data_dir, "flows"))
    scaler, pca = _fit_scaler_and_pca(flows, count)
    projection = pca.projection
    written, *_ = run_concurrently(
        spark,
        lambda: output.write_table(
            "flows",
            expand_features(projection.transform(flows, scaler), projection.names),
        ),
        lambda: artifacts.save_scaler(output / "models", scaler),
        lambda: artifacts.save_projections(output / "models", {"features": projection}),
    )
    return written.select(
        "row_id", "label", assemble_features(projection.names).alias("pcs")
    )


def pca_scatter_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project unscaled valid flows onto their first two principal components, labelled benign or attack."""
    flows = select_valid_flows(read_table(spark, data_dir, "flows"))
    projected = main_plane(flows, Moments.measure(flows, len(FEATURES)))
    return projected.select(
        "row_id", "pc1", "pc2", exact_attack_flag().alias("binary_label")
    )


def pca_scatter_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the attack flows and project them onto their first two principal components, labelled by class."""
    attacks = select_valid_flows(filter_attacks(read_table(spark, data_dir, "flows")))
    moments = Moments.measure(attacks, len(FEATURES))
    projected = main_plane(attacks, moments, moments.spread().scaler(FEATURES))
    return projected.select("row_id", class_name().alias("class_name"), "pc1", "pc2")


def _fit_scaler_and_pca(
    flows: DataFrame, count: int
) -> tuple[Scaler, PrincipalComponents]:
    """Fit the scaler and PCA in a single pass, since both derive from the same moments."""
    moments = Moments.measure(flows, len(FEATURES))
    scaler = moments.spread().scaler(FEATURES)
    return scaler, PrincipalComponents.of(moments, count, scaler)
