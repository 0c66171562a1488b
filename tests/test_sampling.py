"""Test that the rebalancing jobs produce exact target counts and write the sampled rows."""

import numpy as np
import pandas as pd
import pytest

from flowprep.operators.sampling import count_oversampled_copies, oversample
from flowprep.plans import sampling
from tests.support import (
    collect_by_row_id,
    to_matrix,
    setting,
    summary,
    read_valid_flows,
)


def assert_written(output, row_ids, flows):
    written = pd.read_parquet(output / "flows")
    assert sorted(written.row_id) == sorted(row_ids)
    assert np.array_equal(to_matrix(written), to_matrix(flows.loc[written.row_id]))
    assert list(written.label) == list(flows.label[written.row_id])


@pytest.mark.parametrize(("per_side", "short_sides"), [(40, []), (5_000, [0, 1])])
def test_balanced_sample_has_equal_class_counts(
    spark, odd_tables, output, per_side, short_sides
):
    flows = read_valid_flows(odd_tables)
    class_counts = flows.exact.value_counts()
    sampled = sampling.sample_balanced_binary(
        spark, odd_tables, output, per_side
    ).toPandas()
    assert sampled.row_id.is_unique
    assert list(sampled.binary_label) == list(flows.exact[sampled.row_id])
    assert list(sampled.n_available) == list(class_counts[sampled.binary_label])
    expected_ranks = list(range(1, min(per_side, class_counts.min()) + 1))
    assert [sorted(ranks) for _, ranks in sampled.groupby("binary_label").draw_no] == [
        expected_ranks,
        expected_ranks,
    ]
    assert summary(output)["short_sides"] == short_sides
    assert_written(output, sampled.row_id, flows)


def test_only_attack_classes_below_target_are_sampled_with_replacement(
    spark, odd_tables, output
):
    flows = read_valid_flows(odd_tables).query("exact == 1")
    class_counts = flows.class_name.value_counts()
    target = 400 // len(class_counts)
    sampled = sampling.balance_attack_classes(
        spark, odd_tables, output, total=400
    ).toPandas()
    assert list(sampled.class_name) == list(flows.class_name[sampled.row_id])
    assert set(sampled.class_name) == set(class_counts.index)
    for name, group in sampled.groupby("class_name"):
        assert sorted(group.draw_no) == list(range(1, target + 1))
        assert set(group.n_available) == {class_counts[name]}
        assert (
            set(group.with_replacement)
            == {class_counts[name] < target}
            == {not group.row_id.is_unique}
        )
    assert summary(output)["oversampled"] == sorted(
        class_counts[class_counts < target].index
    )
    assert_written(output, sampled.row_id, flows)


def test_downsample_benign_keeps_every_attack(spark, odd_tables, output):
    flows = read_valid_flows(odd_tables, labelled=True)
    result = collect_by_row_id(sampling.downsample_benign(spark, odd_tables, output))
    n_attacks = flows.caseless.sum()
    assert result.binary_label.to_dict() == flows.caseless.to_dict()
    assert result.groupby("binary_label").kept.sum().to_dict() == {
        0: 6 * n_attacks // 5,
        1: n_attacks,
    }
    assert summary(output)["after"] == {"0": 6 * n_attacks // 5, "1": n_attacks}
    assert_written(output, result.index[result.kept], flows)


def test_cap_classes_limits_rows_per_raw_label(spark, odd_tables, output):
    flows = read_valid_flows(odd_tables, labelled=True)
    label_counts = flows.label.value_counts()
    result = collect_by_row_id(sampling.cap_classes(spark, odd_tables, output, cap=10))
    assert result.n_class.to_dict() == flows.label.map(label_counts).to_dict()
    assert (
        result.groupby("label").kept.sum().to_dict()
        == label_counts.clip(upper=10).to_dict()
    )
    assert_written(output, result.index[result.kept], flows)


def test_oversampling_balances_classes_and_keeps_every_flow(spark, odd_tables, output):
    flows = read_valid_flows(odd_tables, labelled=True)
    result = collect_by_row_id(sampling.oversample_minority(spark, odd_tables, output))
    n_majority = flows.caseless.value_counts().max()
    assert result.binary_label.to_dict() == flows.caseless.to_dict()
    assert result.n_copies.min() == 1
    assert list(result.groupby("binary_label").n_copies.sum()) == [
        n_majority,
        n_majority,
    ]
    assert_written(output, result.index.repeat(result.n_copies), flows)


def test_extra_copies_are_sampled_independently(spark):
    df = spark.range(50_000).selectExpr(
        "id AS row_id", "int(id < 10000) AS binary_label"
    )
    extra_copies = (
        count_oversampled_copies(oversample(df).rows, [1])
        .where("binary_label = 1")
        .toPandas()
        .n_copies
        - 1
    )
    assert extra_copies.mean() == 3
    assert extra_copies.var() == pytest.approx(3, rel=0.1)


def test_single_class_input_is_not_oversampled(spark):
    df = spark.range(5).selectExpr("id AS row_id", "0 AS binary_label")
    result = oversample(df)
    assert (
        list(
            count_oversampled_copies(result.rows, result.oversampled)
            .toPandas()
            .n_copies
        )
        == [1] * 5
    )


def test_shuffle_is_permutation_uncorrelated_with_row_ids(spark, odd_tables, output):
    n_flows = len(pd.read_parquet(f"{odd_tables}/flows.parquet"))
    shuffle_indices = collect_by_row_id(
        sampling.shuffle_flows(spark, odd_tables, output)
    ).shuffle_no
    assert sorted(shuffle_indices) == list(range(1, n_flows + 1))
    assert abs(np.corrcoef(shuffle_indices, range(n_flows))[0, 1]) < 5 / np.sqrt(
        n_flows
    )
    assert pd.read_parquet(output / "flows").shuffle_no.is_monotonic_increasing


@pytest.mark.parametrize("partitions", [5, 8])
def test_shuffle_order_is_preserved_across_output_files(
    spark, tmp_path, output, partitions
):
    pd.DataFrame({"row_id": range(50_000)}).to_parquet(tmp_path / "flows.parquet")
    with (
        setting(spark, "spark.sql.shuffle.partitions", partitions),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        sampling.shuffle_flows(spark, str(tmp_path), output)
    parts = [
        pd.read_parquet(file, columns=["shuffle_no"])
        for file in sorted((output / "flows").glob("*.parquet"))
    ]
    assert len(parts) > 2 and list(pd.concat(parts).shuffle_no) == list(
        range(1, 50_001)
    )
