"""Rebalance classes to exact row counts: undersample, oversample, cap and shuffle."""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, when

from flowprep.operators.classes import build_class_lookup, with_class_values
from flowprep.operators.lookups import broadcast_if_small
from flowprep.operators.lottery import StratifiedSampler, ticket
from flowprep.runtime import MIN_ROWS_PER_TASK, compute_task_count
from flowprep.schema import BENIGN, SEED

ROWS_PER_SIDE = 5_000
ATTACK_ROWS = 20_000
BENIGN_PER_ATTACK = Fraction(6, 5)
CLASS_CAP = 60_000

_BROADCAST_POOL_ROWS = 50_000


class RebalanceResult(NamedTuple):
    """The rebalanced rows, with the class sizes before and after rebalancing."""

    rows: DataFrame
    before: dict[Hashable, int]
    after: dict[Hashable, int]

    @property
    def size(self) -> int:
        """The total row count after rebalancing."""
        return sum(self.after.values())

    @property
    def oversampled(self) -> list[Hashable]:
        """The classes whose row count increased."""
        return [
            label
            for label, size in self.after.items()
            if size > self.before.get(label, 0)
        ]


def balance_binary_classes(
    df: DataFrame, class_col: str, rows_per_class: int = ROWS_PER_SIDE, seed: int = SEED
) -> RebalanceResult:
    """Sample ``rows_per_class`` rows each from classes 0 and 1 without replacement, capped at the minority class size.

    Adds ``draw_no``, the 1-based sample index within each class, and ``n_available``, the original class size.
    """
    with StratifiedSampler(df, class_col, "balance sides", seed) as sampler:
        quotas = dict.fromkeys(
            (0, 1),
            min(rows_per_class, sampler.sizes.get(0, 0), sampler.sizes.get(1, 0)),
        )
        sampled_df = sampler.draw(quotas).withColumnRenamed("rank", "draw_no")
        return RebalanceResult(
            with_class_values(sampled_df, class_col, n_available=sampler.sizes),
            sampler.sizes,
            quotas,
        )


def balance_attacks(
    df: DataFrame, class_col: str, total_rows: int = ATTACK_ROWS, seed: int = SEED
) -> RebalanceResult:
    """Sample an equal share of ``total_rows``, rounded down, from every class except ``BENIGN``.

    Only classes smaller than their quota are sampled with replacement, flagged by ``with_replacement``. Also adds
    ``draw_no``, the 1-based sample index within each class, and ``n_available``, the original class size.
    """
    with StratifiedSampler(df, class_col, "balance attacks", seed) as sampler:
        attack_sizes = {
            label: size
            for label, size in sampler.sizes.items()
            if label not in (None, BENIGN)
        }
        quota = total_rows // len(attack_sizes) if attack_sizes else 0
        pool_df = sampler.draw(
            {label: min(quota, size) for label, size in attack_sizes.items()}
        )
    lookup_rows = [
        (label, index, size) for index, (label, size) in enumerate(attack_sizes.items())
    ]
    random_rank = (
        pmod(ticket("draw again", seed, class_col, "draw_no"), "n_available") + 1
    )
    sample_keys_df = (
        df.sparkSession.range(quota * len(attack_sizes))
        .selectExpr(f"id DIV {quota} AS _place", f"id % {quota} + 1 AS draw_no")
        .join(
            build_class_lookup(
                pool_df, class_col, lookup_rows, "_place", "n_available"
            ),
            "_place",
        )
        .withColumn("with_replacement", col("n_available") < quota)
        .withColumn(
            "rank", when(col("with_replacement"), random_rank).otherwise(col("draw_no"))
        )
    )
    return RebalanceResult(
        pool_df.join(sample_keys_df, [class_col, "rank"]).drop("rank", "_place"),
        sampler.sizes,
        dict.fromkeys(attack_sizes, quota),
    )


def cut_benign(
    df: DataFrame, benign_per_attack: Fraction = BENIGN_PER_ATTACK, seed: int = SEED
) -> RebalanceResult:
    """Flag as ``kept`` all attacks and up to ``benign_per_attack`` benign rows per attack, using ``binary_label``."""
    with StratifiedSampler(df, "binary_label", "cut benign", seed) as sampler:
        n_benign, n_attacks = (sampler.sizes.get(label, 0) for label in (0, 1))
        quotas = {
            0: min(n_benign, math.floor(benign_per_attack * n_attacks)),
            1: n_attacks,
        }
        return RebalanceResult(
            sampler.mark(kept=quotas), {0: n_benign, 1: n_attacks}, quotas
        )


def cap_per_class(
    df: DataFrame, class_col: str, cap: int = CLASS_CAP, seed: int = SEED
) -> RebalanceResult:
    """Flag as ``kept`` a random sample of ``cap`` rows per class, or the whole class if it is smaller."""
    with StratifiedSampler(df, class_col, "cap", seed) as sampler:
        quotas = {label: min(size, cap) for label, size in sampler.sizes.items()}
        return RebalanceResult(sampler.mark(kept=quotas), sampler.sizes, quotas)


def oversample(
    df: DataFrame, class_col: str = "binary_label", seed: int = SEED
) -> RebalanceResult:
    """Oversample every class with replacement to the majority class size, keeping all original rows.

    The result has one row per copy. ``copy_no`` is 0 for original rows and numbers the extra copies in each class.
    """
    with StratifiedSampler(df, class_col, "oversample", seed) as sampler:
        majority_size = max(sampler.sizes.values(), default=0)
        minority_sizes = {
            label: size for label, size in sampler.sizes.items() if size < majority_size
        }
        result_df = df.withColumn("copy_no", lit(0).cast("long"))
        sample_key_dfs = [
            df.sparkSession.range(1, majority_size - size + 1).select(
                lit(label).alias(class_col),
                (
                    pmod(ticket("extra copy", seed, lit(label), "id"), lit(size)) + 1
                ).alias("rank"),
                col("id").alias("copy_no"),
            )
            for label, size in minority_sizes.items()
        ]
        if sample_key_dfs:
            pool_df = sampler.draw(minority_sizes)
            # Each row of a small pool is sampled many times, so broadcast the pool to avoid a skewed shuffle join.
            if sum(minority_sizes.values()) <= _BROADCAST_POOL_ROWS:
                pool_df = broadcast_if_small(pool_df) or pool_df
            extra_copies_df = pool_df.join(
                reduce(DataFrame.union, sample_key_dfs), [class_col, "rank"]
            )
            result_df = result_df.unionByName(extra_copies_df.drop("rank"))
        return RebalanceResult(
            result_df, sampler.sizes, dict.fromkeys(sampler.sizes, majority_size)
        )


def count_oversampled_copies(
    df: DataFrame,
    oversampled_classes: Sequence[Hashable],
    class_col: str = "binary_label",
) -> DataFrame:
    """Return the original rows of an oversampled dataset, each with its total occurrence count as ``n_copies``.

    Only ``oversampled_classes`` are joined to their counts, so the majority class is never shuffled.
    """
    copy_counts_df = (
        df.where("copy_no > 0")
        .groupBy("row_id")
        .agg((count("*") + 1).alias("n_copies"))
    )
    originals_df = df.where("copy_no = 0").drop("copy_no")
    is_oversampled = col(class_col).isin(*oversampled_classes)
    joined_df = originals_df.where(is_oversampled).join(
        copy_counts_df, "row_id", "left"
    )
    return joined_df.unionByName(
        originals_df.where(~is_oversampled), allowMissingColumns=True
    ).fillna(1, ["n_copies"])


def add_shuffle_index(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``shuffle_no``, a random permutation of 1 to the row count, and sort by it."""
    with StratifiedSampler(
        df.withColumn("_all", lit(0)), "_all", "shuffle", seed
    ) as sampler:
        return (
            sampler.draw(sampler.sizes, in_order=True)
            .drop("_all")
            .withColumnRenamed("rank", "shuffle_no")
        )


def shuffle_into_partitions(
    df: DataFrame, n_rows: int, seed: int = SEED, min_rows: int = MIN_ROWS_PER_TASK
) -> DataFrame:
    """Repartition about ``n_rows`` rows evenly, in a random order that is reproducible across clusters."""
    shuffle_key = ticket("mix", seed, "row_id")
    return df.repartition(
        compute_task_count(n_rows, min_rows), shuffle_key
    ).sortWithinPartitions(shuffle_key)
