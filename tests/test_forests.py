"""Tests for trees and forests on synthetic data, against brute-force and Spark ML results."""

import uuid
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from flowprep.models.trees import TreeEnsemble
from tests.support import collect_by_row_id


def make_dataset(n_rows=600):
    """Generate features with ten distinct values each, and noisy labels for three imbalanced classes."""
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(n_rows, 7)).astype(float)
    return features, np.digitize(
        features[:, 0] + features[:, 3] + rng.normal(0, 2, n_rows), [10, 14]
    )


def probabilities(scored_df):
    return np.stack(collect_by_row_id(scored_df).probabilities)


def test_rows_are_routed_only_to_requested_nodes():
    rng = np.random.default_rng(0)
    ensemble = TreeEnsemble.planted(np.zeros(1, int), np.uint8)
    frontier = ensemble.roots
    for feature in range(8):
        ensemble = ensemble.split(
            frontier,
            np.full(len(frontier), feature),
            rng.integers(8, 24, len(frontier)),
            1.0,
        )
        frontier = ensemble.children[frontier].ravel()
    bins = rng.integers(32, size=(8, 5_000), dtype=np.uint8)
    sample_mask = rng.random(5_000) < 0.6
    rows_by_leaf = ensemble.deal(
        bins, sample_mask, 0, ensemble.leading_to(frontier[::5])
    )
    leaves = next(ensemble.leaves(bins))
    assert sorted(rows_by_leaf) == list(frontier[::5])
    for leaf, row_indices in rows_by_leaf.items():
        assert np.array_equal(
            row_indices, np.flatnonzero(sample_mask & (leaves == leaf))
        )
