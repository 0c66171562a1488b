"""Test each learner on small synthetic datasets: holdout accuracy, save/load round trips, and degenerate inputs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from flowprep.models.attention import AttentionLearner, AttentionModel
from flowprep.models.catalogue import DETECTORS
from flowprep.models.gaussian import TrafficProfile
from flowprep.models.svm import KernelSvm, gaussian_kernel, count_support_vectors
from flowprep.operators.moments import Moments
from tests.support import collect_by_row_id, make_training_set


def make_ring_dataset(seed, n_rows=800):
    """Generate a binary dataset where class 1 lies outside a circle in the first two features.

    The third feature is noise and the fourth is constant.
    """
    features = np.random.default_rng(seed).normal(size=(n_rows, 4)) * [1, 1, 1, 0]
    return features, (np.hypot(features[:, 0], features[:, 1]) > 1.2).astype(int)


def probabilities(model, dataset):
    return np.stack(collect_by_row_id(model.score(dataset.rows)).probabilities)


def test_svm_approximates_exact_kernel_solution(spark):
    features, labels = make_ring_dataset(2, 150)
    signs = 2 * labels - 1
    kernel = gaussian_kernel(features, features, 1 / (4 * features.var()))
    # Solve the dual by coordinate ascent. A large constant in the kernel approximates an unregularised intercept.
    gram = np.outer(signs, signs) * (kernel + 30)
    alphas = np.zeros(len(features))
    for i in np.tile(np.arange(len(features)), 1_500):
        alphas[i] = min(max(alphas[i] + (1 - gram[i] @ alphas) / gram[i, i], 0), 1)

    dataset = make_training_set(spark, features, labels, 2)
    model = KernelSvm().fit(dataset)
    assert model.facts["converged"] and model.gamma == pytest.approx(
        1 / (4 * features.var())
    )
    squared_norm = (
        model.weights
        @ gaussian_kernel(model.landmarks, model.landmarks, model.gamma)
        @ model.weights
    )
    loss = squared_norm / 2 + np.maximum(1 - signs * model.margins(features), 0).sum()
    assert loss == pytest.approx(alphas.sum() - alphas @ gram @ alphas / 2, rel=0.01)
    counts = count_support_vectors(
        model.score(dataset.rows).withColumnRenamed("label", "actual")
    ).collect()
    for row in counts:
        assert row.n_support_vectors == pytest.approx(
            (alphas[labels == row.binary_label] > 0).sum(), abs=2
        )


def test_svm_reports_non_convergence_at_max_iterations(spark, caplog):
    model = KernelSvm(landmarks=32, max_iterations=3).fit(
        make_training_set(spark, *make_ring_dataset(0), 2)
    )
    assert (
        model.facts == {"iterations": 3, "converged": False}
        and "not converged" in caplog.text
    )


def test_svm_landmark_sampling_is_independent_of_partitioning(spark):
    learner = KernelSvm(landmarks=32, max_iterations=1)
    serial, parallel = (
        learner.fit(make_training_set(spark, *make_ring_dataset(0), 2, partitions=n))
        for n in (1, 4)
    )
    assert len(serial.landmarks) == 32 and np.array_equal(
        serial.landmarks, parallel.landmarks
    )


def test_saved_detector_forest_respects_min_split_rows(spark, folder):
    rng = np.random.default_rng(0)
    dataset = make_training_set(
        spark, rng.normal(size=(400, 4)), rng.integers(2, size=400), 2
    )

    def get_min_split_size(**overrides):
        replace(DETECTORS["forest"], trees=6, **overrides).fit(dataset).save(folder)
        nodes = pd.DataFrame(list(pd.read_parquet(folder.path("trees/data")).nodeData))
        return nodes.query("leftChild >= 0").rawCount.min()

    assert (get_min_split_size(min_split_rows=2), get_min_split_size()) == (4, 5)


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, (5, 7))
    inputs = rng.normal(size=(9, 4))
    labels = rng.integers(3, size=9)

    def loss(perturbed_weights):
        return -np.log(
            AttentionModel(perturbed_weights).forward(inputs)[2][range(9), labels]
        ).sum()

    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_grad = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(
        AttentionModel(weights).gradient(inputs, labels).ravel(),
        numerical_grad,
        atol=1e-6,
    )


def test_attention_ranks_informative_feature_first_regardless_of_partitioning(
    spark, folder
):
    features, _ = make_ring_dataset(4)
    labels = (features[:, 1] > 0).astype(int)
    learner = AttentionLearner(passes=8)
    single_partition, multi_partition = (
        make_training_set(spark, features, labels, 2, partitions=n) for n in (1, 4)
    )
    learner.fit(multi_partition).save(folder)
    model = learner.load(folder)
    np.testing.assert_allclose(model.weights, learner.fit(single_partition).weights)
    assert (
        probabilities(model, single_partition).argmax(axis=1) == labels
    ).mean() > 0.9
    importances = model.importances(multi_partition)
    assert importances.argmax() == 1 and importances[3] == 0


def test_profile_distance_matches_log_scale_mahalanobis_distance():
    features = np.random.default_rng(0).lognormal(3, 2, size=(200, 3))
    log_features = np.arcsinh(features)
    centred = log_features - log_features.mean(axis=0)
    expected = np.sqrt(
        (
            centred @ np.linalg.inv(np.cov(log_features.T) + 0.01 * np.eye(3)) * centred
        ).sum(axis=1)
    )
    profile = TrafficProfile(Moments.of(log_features[:70])) + TrafficProfile(
        Moments.of(log_features[70:])
    )
    np.testing.assert_allclose(profile.distances(features), expected)
