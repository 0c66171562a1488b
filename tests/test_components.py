"""Tests for moments, PCA and clustering against NumPy results computed on the full matrix."""

import numpy as np
import pandas as pd
import pytest

from flowprep.operators.clustering import ClusteringModel
from flowprep.operators.moments import Moments
from flowprep.operators.scaling import FeatureStats
from flowprep.plans import components
from flowprep.schema import FEATURES, MODEL_INPUTS
from flowprep.sources import artifacts
from flowprep.sources.folders import Folder
from tests.support import (
    collect_by_row_id,
    to_matrix,
    read_valid_flows,
    compute_z_scores,
)


def compute_principal_axes(features, n_components):
    """Return the top sign-normalised principal axes and all variances, using an SVD of the centred matrix."""
    _, singular_values, axes = np.linalg.svd(
        features - features.mean(axis=0), full_matrices=False
    )
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    )
    return (axes * signs)[:n_components], singular_values**2 / (len(features) - 1)


def assert_projected(actual, features, n_components):
    expected = (features - features.mean(axis=0)) @ compute_principal_axes(
        features, n_components
    )[0].T
    assert (np.abs(actual - expected) <= 1e-6 * expected.std(axis=0)).all()


def test_variance_is_stable_for_large_offsets_and_zero_for_constants(spark):
    df = spark.range(1_000, numPartitions=7).selectExpr(
        "array(1e9 + id % 10, double(id % 10), 0.1D) AS features"
    )
    moments = Moments.measure(df, 3)
    for stats in (moments.spread(), FeatureStats.measure(df, 3)):
        np.testing.assert_allclose(stats.variance, [8.25, 8.25, 0.0], rtol=1e-7)
        assert stats.mean[2] == 0.1
    assert moments.correlation()[0, 1] == pytest.approx(1.0)
    assert np.isnan(moments.correlation()[2]).all()


def test_explained_variance(spark, odd_tables):
    _, variances = compute_principal_axes(
        compute_z_scores(to_matrix(read_valid_flows(odd_tables))), 20
    )
    actual = (
        components.pca_explained_variance(spark, odd_tables)
        .toPandas()
        .sort_values("component")
    )
    np.testing.assert_allclose(actual.variance, variances[:20])
    np.testing.assert_allclose(actual.ratio, variances[:20] / variances.sum())
    np.testing.assert_allclose(actual.cumulative_ratio, actual.ratio.cumsum())


def test_top_loadings_rank_duplicate_features_in_schema_order(
    spark, odd_tables, output
):
    axes, _ = compute_principal_axes(
        compute_z_scores(to_matrix(read_valid_flows(odd_tables))), 20
    )
    actual = (
        components.pca_top_loadings(spark, odd_tables, output)
        .toPandas()
        .sort_values(["component", "place"])
    )
    order = np.argsort(-np.abs(axes).round(9), axis=1, kind="stable")[:, :12]
    assert list(actual.feature) == [FEATURES[index] for index in order.ravel()]
    np.testing.assert_allclose(
        actual.loading, np.take_along_axis(axes, order, axis=1).ravel(), atol=1e-9
    )
    assert len(pd.read_parquet(output / "loadings")) == 20 * len(FEATURES)


def test_projection_matches_numpy_and_reloaded_model(spark, odd_tables, output):
    features = to_matrix(read_valid_flows(odd_tables))
    actual = np.stack(
        collect_by_row_id(components.pca_project(spark, odd_tables, output)).pcs
    )
    assert_projected(actual, compute_z_scores(features), 20)
    models_folder = Folder(spark, str(output / "models"))
    reloaded = artifacts.load_projections(models_folder)["features"].apply(
        artifacts.load_scaler(models_folder).apply(features)
    )
    np.testing.assert_allclose(reloaded, actual, atol=1e-12)


def test_binary_scatter_is_unscaled(spark, odd_tables):
    flows = read_valid_flows(odd_tables)
    scatter = collect_by_row_id(components.pca_scatter_binary(spark, odd_tables))
    assert scatter.binary_label.to_dict() == flows.exact.to_dict()
    assert_projected(to_matrix(scatter, ["pc1", "pc2"]), to_matrix(flows), 2)


def test_attack_scatter_ignores_benign_flows(spark, odd_tables):
    attacks = read_valid_flows(odd_tables).query("exact == 1")
    scatter = collect_by_row_id(components.pca_scatter_attacks(spark, odd_tables))
    assert scatter.class_name.to_dict() == attacks.class_name.to_dict()
    assert_projected(
        to_matrix(scatter, ["pc1", "pc2"]), compute_z_scores(to_matrix(attacks)), 2
    )


def test_clustering_converges_with_low_inertia(spark, plain_tables, output):
    features = compute_z_scores(
        to_matrix(read_valid_flows(plain_tables, MODEL_INPUTS), MODEL_INPUTS)
    )
    actual = collect_by_row_id(components.cluster_flows(spark, plain_tables, output))
    saved_models = artifacts.load_clusterings(Folder(spark, str(output / "models")))
    for model_name, k, max_inertia_ratio in (
        ("binary", 6, 0.75),
        ("multiclass", 10, 0.68),
    ):
        cluster_ids = actual[f"cluster_{k}"].to_numpy()
        assert set(cluster_ids) == set(range(k))
        centroids = np.array(
            [
                features[cluster_ids == cluster_id].mean(axis=0)
                for cluster_id in range(k)
            ]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
        assert ((features - centroids[cluster_ids]) ** 2).sum() <= max_inertia_ratio * (
            features**2
        ).sum()
        assert np.array_equal(
            saved_models[model_name].nearest(features)[0], cluster_ids
        )


@pytest.mark.parametrize("n_distinct", [1, 2, 6])
def test_one_cluster_per_distinct_row_when_at_most_k_are_distinct(spark, n_distinct):
    df = spark.range(60).selectExpr(
        f"array(pow(100, id % {n_distinct}), 1D) AS features"
    )
    centroids = ClusteringModel.fit(df, 6).centres
    assert sorted(centroids[:, 0]) == pytest.approx(100.0 ** np.arange(n_distinct))


def test_nearest_breaks_ties_by_lowest_cluster_id():
    cluster_ids, distances = ClusteringModel(
        np.array([[9.0, 9.0], [3.0, 4.0], [-3.0, 4.0]])
    ).nearest(np.zeros((1, 2)))
    assert (cluster_ids[0], distances[0]) == (1, 5.0)
