"""Tests that exact stratified sampling matches a full sort by sampling key, regardless of partitioning or skew."""

import numpy as np
import pytest

from flowprep.operators import lottery
from flowprep.operators.lottery import StratifiedSampler, ticket

QUOTAS = {"common": 9_000, "rare": 7, "single": 1}


@pytest.fixture(scope="module")
def rows(spark):
    kind_expr = "CASE WHEN id = 0 THEN 'single' WHEN id < 20 THEN 'rare' ELSE 'common' END AS kind"
    return spark.range(30_000, numPartitions=5).selectExpr("id AS row_id", kind_expr)


@pytest.fixture(scope="module")
def lowest_tickets(rows):
    sorted_rows = (
        rows.withColumn("ticket", ticket("test", 1, "row_id"))
        .toPandas()
        .sort_values("ticket")
    )
    return set(
        sorted_rows[
            sorted_rows.groupby("kind").cumcount() < sorted_rows.kind.map(QUOTAS)
        ].row_id
    )


def sample_row_ids(rows, quotas=QUOTAS, seed=1):
    with StratifiedSampler(rows, "kind", "test", seed) as sampler:
        return set(sampler.mark(won=quotas).where("won").toPandas().row_id)


def test_marks_lowest_sampling_keys_regardless_of_partitioning(rows, lowest_tickets):
    assert sample_row_ids(rows) == sample_row_ids(rows.repartition(3)) == lowest_tickets


def test_widens_search_band_when_it_misses_cutoff_key(
    rows, lowest_tickets, monkeypatch
):
    monkeypatch.setattr(lottery, "_BAND_DEVIATIONS", 0.02)
    assert sample_row_ids(rows) == lowest_tickets


def test_sample_ranks_each_class_from_one_across_buckets(rows, lowest_tickets):
    with StratifiedSampler(rows, "kind", "test", 1) as sampler:
        sample = sampler.draw(QUOTAS).toPandas()
    assert set(sample.row_id) == lowest_tickets
    assert {
        stratum: sorted(ranks) for stratum, ranks in sample.groupby("kind")["rank"]
    } == {stratum: list(range(1, quota + 1)) for stratum, quota in QUOTAS.items()}


def test_samples_are_uniform_over_ids_and_independent_across_seeds(
    rows, lowest_tickets
):
    decile_counts = np.bincount(np.array(list(lowest_tickets)) // 3_000)
    assert np.abs(decile_counts - 900).max() < 125
    assert len(sample_row_ids(rows, seed=2) & lowest_tickets) == pytest.approx(
        2_700, abs=200
    )


def test_zero_quota_marks_no_rows(rows):
    assert sample_row_ids(rows, {"common": 0, "single": 1}) == {0}


def test_raises_when_quota_exceeds_class_size(rows):
    with pytest.raises(ValueError, match="Cannot draw 20 of the 19 rows"):
        sample_row_ids(rows, {"rare": 20})


def test_raises_on_duplicate_row_ids_at_cutoff(rows):
    with pytest.raises(ValueError, match="unique row_id"):
        sample_row_ids(rows.union(rows), {"rare": 7})
