"""Test that splits cover every row, are disjoint and have exactly the allocated sizes."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowprep.operators.splitting import (
    DEFAULT_TEST_FRACTION,
    allocate_train_counts,
    stratified_split,
)
from flowprep.plans import sampling
from tests.support import (
    collect_by_row_id,
    to_matrix,
    summary,
    read_valid_flows,
    compute_z_scores,
)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.text(max_size=2), st.integers(1, 10**13), min_size=1),
    st.fractions(0, 1, max_denominator=9),
)
def test_train_counts_sum_to_target_and_are_proportional_within_one_row(
    class_counts, test_fraction
):
    total = sum(class_counts.values())
    train_counts = allocate_train_counts(class_counts, test_fraction)
    assert sum(train_counts.values()) == total - math.ceil(test_fraction * total)
    assert all(
        abs(train_counts[name] - Fraction(n * sum(train_counts.values()), total)) < 1
        for name, n in class_counts.items()
    )


def test_allocation_uses_largest_remainder_and_breaks_ties_by_name():
    assert allocate_train_counts({"a": 6, "b": 3, "c": 1}, DEFAULT_TEST_FRACTION) == {
        "a": 5,
        "b": 2,
        "c": 1,
    }
    assert allocate_train_counts({"a": 1, "Z": 1, "b": 1}, DEFAULT_TEST_FRACTION) == {
        "Z": 1,
        "a": 1,
        "b": 0,
    }


def count_rows_per_class(assignments, split):
    return (assignments.split == split).groupby(assignments.class_name).sum().to_dict()


def test_stratified_split(spark, odd_tables, output):
    flows = read_valid_flows(odd_tables, labelled=True)
    class_counts = flows.class_name.value_counts()
    train_counts = allocate_train_counts(class_counts.to_dict(), DEFAULT_TEST_FRACTION)
    assignments = collect_by_row_id(
        sampling.split_stratified(spark, odd_tables, output)
    )
    assert assignments.class_name.to_dict() == flows.class_name.to_dict()
    assert set(assignments.split) == {"train", "test"}
    assert count_rows_per_class(assignments, "train") == train_counts
    assert list(assignments.n_class_train) == list(
        assignments.class_name.map(train_counts)
    )
    assert summary(output)["classes_below_two_flows"] == sorted(
        class_counts[class_counts < 2].index
    )
    test = pd.read_parquet(output / "sets" / "split=test").sort_values("row_id")
    assert np.array_equal(
        to_matrix(test), to_matrix(flows[assignments.split == "test"])
    )


def test_three_way_split_applies_holdout_fraction_twice(spark, odd_tables):
    train_val_counts = allocate_train_counts(
        read_valid_flows(odd_tables, labelled=True).class_name.value_counts().to_dict(),
        DEFAULT_TEST_FRACTION,
    )
    train_counts = allocate_train_counts(train_val_counts, DEFAULT_TEST_FRACTION)
    validation_counts = {
        name: train_val_counts[name] - train_counts[name] for name in train_val_counts
    }
    assignments = collect_by_row_id(sampling.split_three_way(spark, odd_tables))
    assert count_rows_per_class(assignments, "train") == train_counts
    assert count_rows_per_class(assignments, "validation") == validation_counts
    assert list(assignments.n_class_validation) == list(
        assignments.class_name.map(validation_counts)
    )


def test_random_split_has_exact_sizes(spark, odd_tables):
    flows = read_valid_flows(odd_tables, labelled=True)
    assignments = collect_by_row_id(sampling.split_random(spark, odd_tables))
    n_test = math.ceil(len(flows) / 5)
    assert assignments.label.to_dict() == flows.label.to_dict()
    assert assignments.split.value_counts().to_dict() == {
        "train": len(flows) - n_test,
        "test": n_test,
    }


def test_train_fitted_set_has_no_test_data_leakage(spark, odd_tables, output):
    flows = read_valid_flows(odd_tables, labelled=True)
    prepared = collect_by_row_id(
        sampling.prepare_train_fitted_set(spark, odd_tables, output)
    )
    is_train = prepared.split == "train"
    assert (~is_train).sum() == math.ceil(len(flows) / 5)
    np.testing.assert_allclose(
        np.stack(prepared.z),
        compute_z_scores(to_matrix(flows), to_matrix(flows[is_train])),
        atol=1e-9,
    )
    assert set(prepared.n_copies[~is_train | (prepared.binary_label == 0)]) == {1}
    assert prepared[is_train].groupby("binary_label").n_copies.sum().nunique() == 1
    assert (
        pd.read_parquet(output / "train").row_id.value_counts().to_dict()
        == prepared.n_copies[is_train].to_dict()
    )


def test_null_class_raises_instead_of_dropping_row(spark):
    df = spark.range(5).selectExpr("id AS row_id", "nullif(id, 3) AS kind")
    with pytest.raises(ValueError, match="null in 1 rows"):
        stratified_split(df, "kind")
