"""Tests for the SVM solver's convergence speed and optimality on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from flowprep.models import svm
from tests.support import make_training_set


@pytest.fixture(scope="module")
def fitted(spark):
    """Return features, labels with a noisy circular boundary, and an SVM fitted on two partitions (max 60 passes)."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6_000, 4))
    labels = (
        np.hypot(features[:, 0], features[:, 1]) + rng.normal(0, 0.2, len(features))
        > 1.5
    ).astype(int)
    return (
        features,
        labels,
        svm.KernelSvm(landmarks=64, max_iterations=60).fit(
            make_training_set(spark, features, labels, 2)
        ),
    )


def test_solver_converges_within_max_iterations(fitted):
    *_, model = fitted
    assert model.converged


def test_support_vectors_determine_solution(fitted):
    features, labels, model = fitted
    signs = 2 * labels - 1
    kernel = svm.gaussian_kernel(features, model.landmarks, model.gamma)
    margins = signs * model.margins(features)
    margin_gradients = signs * np.vstack([kernel.T, np.ones(len(features))])
    penalty_gradient = np.append(
        svm.gaussian_kernel(model.landmarks, model.landmarks, model.gamma)
        @ model.weights,
        0,
    )
    # At the optimum, dual coefficients are 1 inside the margin, between 0 and 1 on it, and 0 elsewhere.
    residual = penalty_gradient - margin_gradients[:, margins < 0.99].sum(axis=1)
    on_margin = np.abs(margins - 1) <= 0.01
    smoothing_widths = np.geomspace(1e-5, 1e-3, 2_000)[:, None]
    dual_coefficients = (
        1 + np.tanh((1 - margins[on_margin]) / (2 * smoothing_widths))
    ) / 2
    assert (
        np.abs(dual_coefficients @ margin_gradients[:, on_margin].T - residual)
        .max(axis=1)
        .min()
        < 1
    )
