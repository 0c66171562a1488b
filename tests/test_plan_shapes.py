"""Test the query plan properties that determine whether the jobs scale."""

import re

import pytest

from flowprep.operators.cleaning import select_labelled_flows
from flowprep.operators.sampling import cut_benign, add_shuffle_index
from flowprep.operators.splitting import stratified_split
from flowprep.plans import cleaning, curves, evaluation, scoring
from flowprep.sources.captures import (
    LATIN_1,
    parse_file_headers,
    parse_header_names,
    read_capture_lines,
    parse_typed_rows,
)
from flowprep.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+)", plan)


def test_splitting_and_downsampling_do_not_shuffle(spark, plain_tables, plan_of):
    flows = select_labelled_flows(read_table(spark, plain_tables, "flows"))
    for df in (stratified_split(flows, "class_name").rows, cut_benign(flows).rows):
        plan = plan_of(df)
        assert not find_shuffles(plan)
        assert "PushedFilters: [IsNotNull(" in plan


def test_capture_parsing_does_not_shuffle(spark, plain_tables, plan_of):
    lines = read_capture_lines(spark, plain_tables)
    assert not find_shuffles(
        plan_of(parse_typed_rows(lines, parse_file_headers(lines)))
    )


def test_header_filter_is_pushed_down_when_encoding_is_known(
    spark, plain_tables, capsys
):
    parse_header_names(read_capture_lines(spark, plain_tables), LATIN_1).explain(
        "formatted"
    )
    assert re.search(r"PushedFilters: .*EqualTo\(line_no,1\)", capsys.readouterr().out)


def test_labelling_prunes_scan_to_two_columns(spark, plain_tables, plan_of):
    assert "ReadSchema: struct<row_id:bigint,label:string>" in plan_of(
        cleaning.binary_labels(spark, plain_tables)
    )


@pytest.mark.parametrize(
    "job",
    [
        curves.roc_micro,
        curves.auc_one_vs_rest,
        evaluation.missed_attacks_by_class,
        scoring.assign_saved_clusters,
    ],
)
def test_plan_has_no_single_partition_exchange_cross_join_or_python_udf(
    spark, plain_tables, plan_of, job
):
    plan = plan_of(job(spark, plain_tables))
    assert set(find_shuffles(plan)) == {"hashpartitioning"}
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_shuffle_index_avoids_partition_skew_for_single_large_class(spark):
    indexed_df = add_shuffle_index(
        spark.range(600_000).withColumnRenamed("id", "row_id")
    )
    partition_ids = (
        indexed_df.selectExpr("spark_partition_id() AS task", "shuffle_no")
        .toPandas()
        .task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.4
