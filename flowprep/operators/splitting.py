"""Split rows into train, validation and test sets of exact sizes, without shuffling them."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from flowprep.operators.lottery import StratifiedSampler
from flowprep.schema import SEED

DEFAULT_TEST_FRACTION = Fraction(1, 5)
DEFAULT_VALIDATION_FRACTION = Fraction(1, 4)


class Split(NamedTuple):
    """A DataFrame with a ``split`` column, and the row count per class in each split."""

    rows: DataFrame
    sizes: dict[str, dict[Hashable, int]]

    def count(self, *splits: str) -> int:
        """Return the row count of the named splits, or of all splits if none are given."""
        return sum(sum(self.sizes[split].values()) for split in splits or self.sizes)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Split:
        """Apply a column-level transformation, keeping the split sizes unchanged."""
        return Split(transform(self.rows), self.sizes)


def allocate_train_counts(
    class_sizes: Mapping[Hashable, int], holdout_fraction: Fraction
) -> dict[Hashable, int]:
    """Return the training row count per class after holding out ``holdout_fraction`` of all rows, rounded up.

    Uses the largest remainder method: each class gets its proportional share rounded down, and the remaining rows
    go to the classes with the largest remainders. Ties go to the lowest class label.
    """
    n_total = sum(class_sizes.values())
    n_train = n_total - math.ceil(Fraction(str(holdout_fraction)) * n_total)
    if not n_train:
        return dict.fromkeys(class_sizes, 0)
    train_counts = {
        label: n_train * size // n_total for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(n_train * class_sizes[label] % n_total), label),
    )
    for label in labels_by_remainder[: n_train - sum(train_counts.values())]:
        train_counts[label] += 1
    return train_counts


def stratified_split(
    df: DataFrame,
    class_col: str,
    test_fraction: Fraction = DEFAULT_TEST_FRACTION,
    validation_fraction: Fraction = Fraction(0),
    seed: int = SEED,
) -> Split:
    """Hold out ``test_fraction`` of the rows, then ``validation_fraction`` of the rest, both stratified by class."""
    with StratifiedSampler(df, class_col, "split", seed) as sampler:
        if None in sampler.sizes:
            raise ValueError(
                f"Cannot stratify by {class_col}: it is null in {sampler.sizes[None]} rows"
            )
        train_val_counts = allocate_train_counts(sampler.sizes, test_fraction)
        train_counts = allocate_train_counts(train_val_counts, validation_fraction)
        split_expr = (
            when(col("in_train"), "train")
            .when(col("is_seen"), "validation")
            .otherwise("test")
        )
        split_df = (
            sampler.mark(in_train=train_counts, is_seen=train_val_counts)
            .withColumn("split", split_expr)
            .drop("in_train", "is_seen")
        )
        split_sizes = {
            "train": train_counts,
            "validation": {
                label: train_val_counts[label] - train_counts[label]
                for label in train_val_counts
            },
            "test": {
                label: size - train_val_counts[label]
                for label, size in sampler.sizes.items()
            },
        }
        return Split(split_df, split_sizes)


def random_split(
    df: DataFrame, test_fraction: Fraction = DEFAULT_TEST_FRACTION, seed: int = SEED
) -> Split:
    """Hold out ``test_fraction`` of the rows without stratification."""
    split = stratified_split(
        df.withColumn("_all", lit(0)), "_all", test_fraction, seed=seed
    )
    return split.map(lambda split_df: split_df.drop("_all"))
