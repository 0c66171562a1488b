"""Test job folders, size limits and artifact persistence."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowprep.models.deployed import DeployedModel
from flowprep.operators.classes import LabelEncoder, with_class_values
from flowprep.operators.lookups import collect_bounded, collect_if_small, join_lookup
from flowprep.plans import cleaning, evaluation, statistics
from flowprep.runtime import checkpoint_dataframe, prepare_job_folder, get_shared_folder
from flowprep.sources import artifacts
from flowprep.sources.csv_sets import read_csv_set, write_csv_set
from flowprep.sources.folders import Folder
from tests.support import summary


def test_checkpoints_and_default_outputs_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = checkpoint_dataframe(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert prepare_job_folder(spark, "job").location.startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_job_only_reuses_its_own_folder(spark, tmp_path, output):
    assert prepare_job_folder(spark, "first", output) == prepare_job_folder(
        spark, "first", output
    )
    for job, existing_path in (("second", output), ("first", tmp_path)):
        with pytest.raises(FileExistsError):
            prepare_job_folder(spark, job, existing_path)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_collect_if_small_enforces_byte_and_row_limits(spark):
    df = spark.range(3).selectExpr(
        "id", "array(struct(repeat('x', 1000), 1)) AS nested"
    )
    assert collect_if_small(df, 3, 4_000)["id"].to_pylist() == [0, 1, 2]
    assert (
        collect_if_small(df, 3, 3_000) is None
        and collect_if_small(df, 2, 4_000) is None
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_returns_same_rows_with_and_without_broadcast(spark, how):
    df = spark.range(900).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    expected = set(df.join(lookup_df, "key", how).collect())
    for limit in (40, 39):
        assert (
            set(join_lookup(df, lookup_df, "key", how, broadcast_rows=limit).collect())
            == expected
        )


def test_with_class_values_drops_unmapped_classes(spark):
    df = spark.range(4).selectExpr("string(nullif(id, 3)) AS name")
    values = {"0": -(2**63), "1": None}
    assert (
        dict(with_class_values(df, "name", value={**values, None: 5}).collect())
        == values
    )


def test_read_csv_set_rejects_schema_mismatch(spark, folder):
    write_csv_set(folder, "set", spark.range(3).selectExpr("id AS a", "id AS b"))
    with pytest.raises(Exception, match="CSV header does not conform|FAILED_READ_FILE"):
        read_csv_set(folder, "set", "b bigint, a bigint").collect()


def test_scaler_round_trips_exactly(spark, odd_tables, output):
    fitted = statistics.fit_scaler(spark, odd_tables, output).toPandas()
    loaded = artifacts.load_scaler(Folder(spark, str(output / "models")))
    assert loaded.features == tuple(fitted.feature)
    assert np.array_equal([loaded.mean, loaded.scale], fitted[["mean", "scale"]].T)


def test_saved_label_encoder_decodes_every_label(spark, odd_tables, output):
    encoded_df = cleaning.encode_labels(spark, odd_tables, output)
    encoder = artifacts.load_classes(Folder(spark, str(output / "models")))
    assert (
        encoded_df.where(encoder.decode("class_index") == encoded_df.class_name).count()
        == encoded_df.count()
    )


def test_class_mapping_file_format(folder):
    artifacts.save_classes(folder, LabelEncoder(("Beacon", "Port Sweep")))
    assert folder.read_text("class_mapping.txt") == "0 : Beacon\n1 : Port Sweep\n"


def test_trees_round_trip_and_value_at_threshold_takes_upper_branch(
    spark, plain_tables, folder
):
    trees = DeployedModel.load(spark, plain_tables, "multiclass").trees
    artifacts.save_trees(folder, "copy", trees)
    features = np.random.default_rng(0).normal(size=(50, 20))
    assert np.array_equal(
        artifacts.load_trees(folder, "copy").margins(features, 15),
        trees.margins(features, 15),
    )
    stump = trees.planted(np.array([0]), float).split(np.array([0]), 0, 2.5, 1.0)
    assert list(next(stump.leaves(np.array([[2.4, 2.5]])))) == [1, 2]


def test_load_trees_rejects_cyclic_tree_or_missing_model(spark, plain_tables, tmp_path):
    table = pq.read_table(Path(plain_tables, "saved_trees.parquet"))
    tree = next(row for row in table.to_pylist() if row["model"] == "binary")
    tree["nodes"][0]["below"] = 0
    pq.write_table(
        pa.Table.from_pylist([tree], table.schema), tmp_path / "saved_trees.parquet"
    )
    for model, expected_error in (("binary", "later node"), ("other", "holds nothing")):
        with pytest.raises(ValueError, match=expected_error):
            artifacts.load_trees(Folder(spark, str(tmp_path)), model)


def test_clean_flows_reports_removed_row_count(spark, odd_tables, output):
    n_before = len(pq.read_table(f"{odd_tables}/flows.parquet"))
    n_after = cleaning.clean_flows(spark, odd_tables, output).count()
    assert summary(output) == {
        "rows_before": n_before,
        "rows_removed": n_before - n_after,
        "rows_after": n_after,
    }
    assert "source_ip" not in pq.read_table(output / "flows").column_names


def test_text_report_lists_classes_in_numeric_order_before_averages(
    spark, plain_tables, output
):
    evaluation.classification_report(spark, plain_tables, output)
    (report,) = (output / "text" / "model=forest").glob("*.txt")
    header, *lines = [line.split() for line in report.read_text().splitlines() if line]
    assert header == ["precision", "recall", "f1", "support"]
    assert [line[0] for line in lines[-3:]] == ["accuracy", "macro", "weighted"]
    assert lines[:-3] == sorted(lines[:-3], key=lambda line: int(line[0]))
