"""Exact, deterministic stratified sampling that stays parallel under heavy class skew.

Every row gets a seeded 64-bit hash of its ``row_id``, stored in ``_ticket``. A sample of n rows from a class takes its
n lowest hashes. The result depends only on the rows and the seed, not on row order, partitioning or task retries.

The cutoff (the n-th lowest hash) is found without a full sort. Hashes are uniform, so it lies in a narrow range derived
from the class size; one pass counts the hashes below that range and lists the few inside it. Rows are then selected
by comparing their hash with the cutoff, which avoids shuffling the wide rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Hashable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, when, xxhash64

from flowprep.operators.classes import (
    collect_class_sizes,
    build_class_lookup,
    with_class_values,
)
from flowprep.schema import SEED

Quotas = Mapping[Hashable, int]

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_BAND_DEVIATIONS = 6.0
_MIN_BUCKET_ROWS = 8_192
_MAX_BUCKETS = 200_000


def ticket(purpose: str, seed: int, *keys: Column | str) -> Column:
    """Return a seeded, uniform 64-bit hash of the keys. ``purpose`` salts it so different uses are independent."""
    return xxhash64(lit(f"{purpose}:{seed}"), *keys)


class StratifiedSampler:
    """Sample ``rows`` stratified by ``class_col``. Each row must have a unique ``row_id``.

    Use as a context manager: it caches only the class and hash columns, and the DataFrames it returns don't depend
    on that cache.
    """

    def __init__(self, rows: DataFrame, class_col: str, purpose: str, seed: int = SEED):
        self.by = class_col
        self.purpose = purpose
        self.seed = seed
        self._rows = rows.withColumn("_ticket", ticket(purpose, seed, "row_id"))
        self._tickets = self._rows.select(class_col, "_ticket")

    def __enter__(self) -> StratifiedSampler:
        self._tickets.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._tickets.unpersist()

    @cached_property
    def sizes(self) -> dict[Hashable, int]:
        """Row count per class. Rows with a null class are counted under None and cannot be sampled."""
        return collect_class_sizes(self._tickets, self.by)

    def mark(self, **quotas: Quotas) -> DataFrame:
        """Add a boolean column per keyword argument that flags exactly the requested number of rows per class.

        A smaller quota flags a subset of a larger one. Classes missing from the quotas are excluded.
        """
        cutoffs = self._find_tickets(
            {pair for quota in quotas.values() for pair in quota.items()}
        )
        limits = {
            f"_{name}": {label: cutoffs[label, n] for label, n in quota.items()}
            for name, quota in quotas.items()
        }
        flags = {
            name: col(f"_{name}").isNotNull() & (col("_ticket") <= col(f"_{name}"))
            for name in quotas
        }
        return (
            with_class_values(self._rows, self.by, **limits)
            .withColumns(flags)
            .drop("_ticket", *limits)
        )

    def draw(self, quotas: Quotas, in_order: bool = False) -> DataFrame:
        """Sample exactly the quota of each class, adding a random 1-based ``rank`` within the class.

        Large samples are ranked in buckets, each offset by the row count of the preceding buckets. ``in_order``
        range-partitions the buckets, so the same shuffle also leaves each class sorted by rank.
        """
        cutoffs = self._find_tickets(set(quotas.items()))
        limits = {label: cutoffs[label, n] for label, n in quotas.items() if n}
        rows_per_bucket = max(_MIN_BUCKET_ROWS, sum(quotas.values()) / _MAX_BUCKETS)
        buckets_per_class = {
            label: math.ceil(quotas[label] / rows_per_bucket) for label in limits
        }

        def sample_and_bucket(rows: DataFrame) -> DataFrame:
            # This filter depends only on row_id, so it is pushed down ahead of any expensive row parsing.
            rows = rows.where(col("_ticket") <= max(limits.values(), default=_LOWEST))
            return (
                with_class_values(
                    rows, self.by, _limit=limits, _buckets=buckets_per_class
                )
                .where(col("_ticket") <= col("_limit"))
                .withColumn("_bucket", pmod("_ticket", "_buckets"))
            )

        sampled_df = sample_and_bucket(self._rows)
        if any(count > 1 for count in buckets_per_class.values()):
            sampled_df = sampled_df.join(
                self._bucket_offsets(sample_and_bucket(self._tickets)),
                [self.by, "_bucket"],
            )
        else:
            sampled_df = sampled_df.withColumn("_offset", lit(0).cast("long"))
        if in_order:
            sampled_df = sampled_df.repartitionByRange("_bucket")
        rank_in_bucket = row_number().over(
            Window.partitionBy(self.by, "_bucket").orderBy("_ticket")
        )
        return sampled_df.select(
            *self._rows.drop("_ticket").columns,
            (col("_offset") + rank_in_bucket).alias("rank"),
        )

    def _bucket_offsets(self, drawn: DataFrame) -> DataFrame:
        """Return each bucket's row offset within its class; at most ``_MAX_BUCKETS`` rows plus one per class."""
        running_totals: Counter = Counter()
        offsets = []
        for label, bucket, count in sorted(
            drawn.groupBy(self.by, "_bucket").count().collect()
        ):
            offsets.append((label, bucket, running_totals[label]))
            running_totals[label] += count
        return build_class_lookup(drawn, self.by, offsets, "_bucket", "_offset")

    def _find_tickets(
        self, requests: set[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], int | None]:
        """Return the inclusive hash cutoff that selects n rows for each (class, n), or None where n is 0."""
        for label, n in requests:
            if not 0 <= n <= self.sizes.get(label, 0):
                raise ValueError(
                    f"Cannot draw {n} of the {self.sizes.get(label, 0)} rows of class {label!r}"
                )
        cutoffs = {
            (label, n): _HIGHEST if n else None
            for label, n in requests
            if n in (0, self.sizes.get(label))
        }
        n_std = _BAND_DEVIATIONS
        while missing := requests - cutoffs.keys():
            cutoffs.update(self._search_bands(missing, n_std))
            n_std *= 8
        return cutoffs

    def _search_bands(
        self, requests: set[tuple[Hashable, int]], n_std: float
    ) -> dict[tuple[Hashable, int], int]:
        """Find the requested cutoffs that fall in their search ranges. A range holds about sqrt(class size) hashes."""
        bounds = [
            (label, n, *_order_statistic_bounds(n, self.sizes[label], n_std))
            for label, n in requests
        ]
        cumulative_window = Window.partitionBy(self.by, "_n").orderBy(
            col("_inside").asc_nulls_first()
        )
        cutoff_rows = (
            self._tickets.join(
                build_class_lookup(
                    self._tickets, self.by, bounds, "_n", "_low", "_high"
                ),
                self.by,
            )
            .where(col("_ticket") <= col("_high"))
            .groupBy(
                self.by,
                "_n",
                when(col("_ticket") >= col("_low"), col("_ticket")).alias("_inside"),
            )
            .agg(F.count("*").alias("_count"))
            .withColumn("_reached", F.sum("_count").over(cumulative_window))
            .where("_inside IS NOT NULL AND _reached >= _n AND _reached - _count < _n")
            .select(self.by, "_n", "_inside", "_reached")
            .collect()
        )
        if any(cumulative_count != n for _, n, _, cumulative_count in cutoff_rows):
            raise ValueError("An exact draw needs a unique row_id")
        return {(label, n): cutoff for label, n, cutoff, _ in cutoff_rows}


def _order_statistic_bounds(n: int, size: int, n_std: float) -> tuple[int, int]:
    """Return the range expected to contain the n-th lowest of ``size`` uniform hashes."""
    margin = n_std * (math.sqrt(n * (1 - n / size)) + 1)
    low, high = (_LOWEST + int(2**64 * (n + sign * margin) / size) for sign in (-1, 1))
    return max(low, _LOWEST), min(high, _HIGHEST)
