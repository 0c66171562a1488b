"""Tests for distributed boosting against a reference implementation that tries every split of the sampled rows."""

from dataclasses import replace

import numpy as np
import pytest

from flowprep.models import boosting
from flowprep.models.base import softmax
from flowprep.models.boosting import BoostedTrees, compute_bin_edges
from flowprep.models.catalogue import ATTACK_CLASSIFIERS, DETECTORS
from flowprep.models.histograms import LeafRegularisation
from flowprep.operators.lottery import ticket
from tests.support import collect_by_row_id, make_training_set

LEARNER = BoostedTrees(
    "multiclass",
    iterations=3,
    max_depth=2,
    row_share=1,
    feature_share=1,
    learning_rate=0.3,
    penalty=LeafRegularisation(l1=0.1),
)


def make_dataset(n_classes, n_rows=900):
    """Generate features with ten distinct values each, and noisy labels that depend on three of the features."""
    rng = np.random.default_rng(n_classes)
    features = rng.integers(10, size=(n_rows, 7)).astype(float)
    score = (
        (features[:, 0] > 4) * 2
        + (features[:, 3] > 6)
        + (features[:, 6] > 2) * 0.7
        + rng.normal(0, 0.5, n_rows)
    )
    return features, np.searchsorted(
        np.quantile(score, np.arange(1, n_classes) / n_classes), score
    )


def compute_gradient_and_hessian(margins, labels, class_index):
    prob = softmax(margins)[:, class_index]
    return prob - (labels == class_index), prob * (1 - prob) * (
        1 if margins.shape[1] == 2 else 2
    )


def newton_step(gradient, hessian, row_mask, penalty=LEARNER.penalty):
    gradient_sum = gradient[row_mask].sum()
    return (
        -np.sign(gradient_sum)
        * max(abs(gradient_sum) - penalty.l1, 0)
        / (hessian[row_mask].sum() + penalty.l2)
    )


def split_gain(gradient, hessian, row_mask, left_mask, penalty=LEARNER.penalty):
    def loss_reduction(mask):
        return newton_step(gradient, hessian, mask, penalty) ** 2 * (
            hessian[mask].sum() + penalty.l2
        )

    child_masks = (row_mask & left_mask, row_mask & ~left_mask)
    return (
        sum(map(loss_reduction, child_masks)) - loss_reduction(row_mask)
        if min(hessian[mask].sum() for mask in child_masks) >= 1 - 1e-9
        else 0
    )


def enumerate_split_masks(features):
    return [
        column < threshold for column in features.T for threshold in np.unique(column)
    ]


def fit_reference_tree(features, gradient, hessian, row_mask, depth):
    """Fit a tree by exhaustive search and return the leaf value for each row in ``row_mask``, or 0 for other rows."""
    left_mask = max(
        enumerate_split_masks(features),
        key=lambda mask: split_gain(gradient, hessian, row_mask, mask),
    )
    if not depth or split_gain(gradient, hessian, row_mask, left_mask) <= 0:
        return row_mask * newton_step(gradient, hessian, row_mask)
    return sum(
        fit_reference_tree(features, gradient, hessian, row_mask & mask, depth - 1)
        for mask in (left_mask, ~left_mask)
    )


@pytest.mark.parametrize("n_classes", [2, 3])
def test_matches_reference_boosting_without_overlap(spark, n_classes):
    features, labels = make_dataset(n_classes)
    margins = np.zeros((len(features), n_classes))
    all_rows = np.ones(len(features), bool)
    for _ in range(LEARNER.iterations):
        derivatives = {
            class_index: compute_gradient_and_hessian(margins, labels, class_index)
            for class_index in range(n_classes == 2, n_classes)
        }
        for class_index, (gradient, hessian) in derivatives.items():
            margins[:, class_index] += 0.3 * fit_reference_tree(
                features, gradient, hessian, all_rows, LEARNER.max_depth
            )
    model = replace(LEARNER, overlap=False).fit(
        make_training_set(spark, features, labels, n_classes)
    )
    np.testing.assert_allclose(model.margins(features), margins, atol=1e-4)


@pytest.mark.parametrize(
    ("shipped", "n_classes"),
    [(DETECTORS["boosted"], 2), (ATTACK_CLASSIFIERS["boosted"], 3)],
)
def test_catalogue_settings_choose_best_split_over_all_sampled_rows(
    spark, shipped, n_classes
):
    features, labels = make_dataset(n_classes, 500)
    learner = replace(shipped, iterations=13)
    data = make_training_set(spark, features, labels, n_classes, partitions=3)
    trees = learner.fit(data).trees
    iteration_states = learner.saplings(n_classes, features.shape[1])
    keys = collect_by_row_id(
        data.rows.withColumn("key", ticket("boost", learner.seed, "row_id"))
    ).key.to_numpy()
    margins = [np.zeros((len(features), n_classes))]
    completion_passes = []

    def check_subtree(node, row_mask, depth, iteration, class_index, split_masks):
        """Assert that every split in the subtree is optimal, and return the pass in which it finishes growing."""
        # Iteration i grows depth d in pass i + d, using margins from the iterations completed in earlier passes.
        derivatives = compute_gradient_and_hessian(
            margins[sum(pass_no < iteration + depth for pass_no in completion_passes)],
            labels,
            class_index,
        )
        best_gain = max(
            split_gain(*derivatives, row_mask, mask, learner.penalty)
            for mask in split_masks
        )
        if trees.is_leaf[node]:
            assert best_gain < 1e-5
            return iteration + depth
        left_mask = features[:, trees.feature[node]] < trees.threshold[node]
        assert split_gain(
            *derivatives, row_mask, left_mask, learner.penalty
        ) == pytest.approx(best_gain, abs=1e-5)
        children = zip(
            trees.children[node], (row_mask & left_mask, row_mask & ~left_mask)
        )
        splittable = [
            child
            for child in children
            if depth + 1 < learner.max_depth
            and derivatives[1][child[1]].sum() >= 2 - 1e-9
        ]
        return max(
            (
                check_subtree(*child, depth + 1, iteration, class_index, split_masks)
                for child in splittable
            ),
            default=iteration + depth,
        )

    fitted_trees = zip(trees.roots, trees.classes, trees.leaves(features.T.copy()))
    for iteration, state in enumerate(iteration_states):
        sample_mask = np.isin(
            np.arange(len(keys)), state.sample(keys, learner.row_share)
        )
        next_margins = margins[-1].copy()
        passes = completion_passes[-1:]
        for allowed_features, (root, class_index, leaves) in zip(
            state.allowed_features, fitted_trees
        ):
            passes.append(
                check_subtree(
                    root,
                    sample_mask,
                    0,
                    iteration,
                    class_index,
                    enumerate_split_masks(features[:, allowed_features]),
                )
            )
            for leaf in np.unique(leaves):
                step = newton_step(
                    *compute_gradient_and_hessian(margins[-1], labels, class_index),
                    sample_mask & (leaves == leaf),
                    learner.penalty,
                )
                assert trees.value[leaf] == pytest.approx(
                    learner.learning_rate * step, abs=1e-7
                )
            next_margins[:, class_index] += trees.value[leaves]
        margins.append(next_margins)
        completion_passes.append(max(passes) + 1)
    assert trees.depths.max() > 4


def test_leaf_values_with_overlap_are_newton_steps_given_all_earlier_trees(spark):
    features, labels = make_dataset(2)
    trees = (
        replace(LEARNER, iterations=36, max_depth=3)
        .fit(make_training_set(spark, features, labels, 2))
        .trees
    )
    assert len(trees.roots) == 36 and trees.depths.max() == 3
    margins = np.zeros((len(features), 2))
    for leaves in trees.leaves(features.T.copy()):
        gradient, hessian = compute_gradient_and_hessian(margins, labels, 1)
        for leaf in np.unique(leaves):
            assert trees.value[leaf] == pytest.approx(
                0.3 * newton_step(gradient, hessian, leaves == leaf), abs=1e-4
            )
        margins[:, 1] += trees.value[leaves]


def test_model_is_independent_of_partition_count(spark):
    features, labels = make_dataset(3)
    learner = replace(LEARNER, row_share=0.8, feature_share=0.5)
    data = make_training_set(spark, features, labels, 3)
    baseline = learner.fit(data)
    repartitioned = learner.fit(replace(data, rows=data.rows.repartition(4)))
    assert np.array_equal(repartitioned.margins(features), baseline.margins(features))
    is_internal = ~baseline.trees.is_leaf
    assert all(
        len(set(baseline.trees.feature[is_internal & (baseline.trees.tree_of == tree)]))
        <= 3
        for tree in range(9)
    )


def test_cache_eviction_between_passes_does_not_change_model(spark, monkeypatch):
    features, labels = make_dataset(2)
    learner = replace(LEARNER, iterations=14, row_share=0.8)
    data = make_training_set(spark, features, labels, 2)
    baseline = learner.fit(data)
    original_grow = BoostedTrees._grow

    def evict_cache_and_grow(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_grow(*args)

    monkeypatch.setattr(boosting, "CHECKPOINT_INTERVAL", 8)
    monkeypatch.setattr(BoostedTrees, "_grow", evict_cache_and_grow)
    assert np.array_equal(
        learner.fit(data).margins(features), baseline.margins(features)
    )


def test_each_iteration_subsamples_rows_independently():
    keys = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    first, second, _ = (
        set(state.sample(keys, 0.8)) for state in LEARNER.saplings(2, 1)
    )
    assert [len(first), len(first & second)] == pytest.approx([40_000, 32_000], abs=500)


def test_skewed_feature_still_uses_all_bins(spark):
    edges = compute_bin_edges(
        spark.range(1_000).selectExpr(
            "array(double(greatest(id, 800)), 1D) AS features"
        ),
        8,
    )
    assert (
        np.isfinite(edges).sum(axis=1).tolist() == [7, 0]
        and (np.diff(edges[0]) > 15).all()
    )


def test_trees_with_thousands_of_nodes_fit_training_data(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6_000, 6))
    labels = rng.integers(8, size=6_000)
    model = replace(LEARNER, max_depth=14).fit(
        make_training_set(spark, features, labels, 8)
    )
    assert model.trees.n_nodes > 5_000
    assert (model.margins(features).argmax(axis=1) == labels).mean() > 0.4
