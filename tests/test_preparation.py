"""Test the preparation jobs by reading their CSV output with pandas and matching rows to the source captures."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from flowprep.plans import captures_sql, preparation
from flowprep.schema import FEATURES
from flowprep.sources import artifacts
from flowprep.sources.folders import Folder
from tests.support import to_matrix, read_csv_set, run_sql, summary, write_files


@pytest.fixture(scope="module")
def capture_rows(odd_tables):
    sql = f"""
        WITH {captures_sql.TYPED_ROWS_CTES}
        SELECT coalesce(label, 'nan') AS name, features, is_valid,
               file_name IN (SELECT file_name FROM headers WHERE clean_name = 'Label') AS has_label
        FROM typed
    """
    return run_sql(sql, odd_tables).to_pandas()


def assert_drawn_from(spark, output, written, candidates):
    """Assert that every written row matches a standardised candidate row."""
    scaled = artifacts.load_scaler(Folder(spark, str(output / "models"))).apply(
        np.stack(candidates.features)
    )
    assert set(map(tuple, to_matrix(written))) <= set(map(tuple, scaled))


def assert_standardised(stats, n_rows):
    np.testing.assert_allclose(np.stack(stats.z_sums).sum(axis=0), 0, atol=1e-6)
    assert set(np.stack(stats.z_squares).sum(axis=0).round(5)) <= {0, n_rows}


def read_sets(folder):
    train, test, combined = (
        read_csv_set(folder / "sets" / name) for name in ("train", "test", "combined")
    )
    assert Counter(map(tuple, combined.to_numpy())) == Counter(
        map(tuple, pd.concat([train, test]).to_numpy())
    )
    assert len(test) == math.ceil(len(combined) / 5)
    return test, combined


def test_prepare_binary_set(spark, odd_tables, capture_rows, output):
    stats = preparation.prepare_binary_set(
        spark, odd_tables, output, per_side=31
    ).toPandas()
    source = capture_rows.query("has_label")
    rows_by_class = [
        source.query("is_valid and name == 'BENIGN'"),
        source.query("is_valid and name != 'BENIGN'"),
    ]
    counts = stats.set_index(["split", "binary_label"]).n_rows.to_dict()
    assert counts == {
        ("train", 0): 25,
        ("train", 1): 24,
        ("test", 0): 6,
        ("test", 1): 7,
    }
    assert list(stats.n_clean) == [
        len(rows_by_class[label]) for label in stats.binary_label
    ]
    assert_standardised(stats, 62)

    _, combined = read_sets(output)
    assert list(combined.columns) == [*FEATURES, "Binary_Label"]
    assert combined.Binary_Label.diff().abs().sum() > 15
    for label, candidates in enumerate(rows_by_class):
        assert_drawn_from(
            spark, output, combined[combined.Binary_Label == label], candidates
        )
    n_invalid = (~source.is_valid).sum()
    assert summary(output) == {
        "files_skipped": 1,
        "rows_read": len(source),
        "rows_invalid": n_invalid,
        "rows_drawn": 62,
    }
    assert (output / "models" / "feature_names.txt").read_text().split() == list(
        FEATURES
    )
    table_counts = {
        table.name: len(pd.read_parquet(table))
        for table in (output / "tables").iterdir()
    }
    assert table_counts == {
        "skipped_files": 1,
        "class_counts": 2,
        "correlations": 225,
        "main_plane": 62,
    }


def test_prepare_attack_set(spark, odd_tables, capture_rows, output):
    stats = (
        preparation.prepare_attack_set(spark, odd_tables, output, total=200)
        .toPandas()
        .sort_values("class_index")
    )
    attacks = capture_rows.query("is_valid and name != 'BENIGN'")
    class_counts = attacks.name.value_counts().sort_index()
    per_class = 200 // len(class_counts)
    assert list(zip(stats.class_name, stats.n_clean, strict=True)) == list(
        class_counts.items()
    )
    assert set(stats.n_train + stats.n_test) == {per_class}
    assert stats.n_test.is_monotonic_increasing and np.ptp(stats.n_test) <= 1
    assert_standardised(stats, per_class * len(class_counts))

    _, combined = read_sets(output)
    for index, name in enumerate(class_counts.index):
        assert_drawn_from(
            spark,
            output,
            combined[combined.Label == index],
            attacks[attacks.name == name],
        )
    mapping = (output / "models" / "class_mapping.txt").read_text()
    assert mapping == "".join(
        f"{index} : {name}\n" for index, name in enumerate(class_counts.index)
    )
    assert summary(output)["oversampled"] == list(
        class_counts.index[class_counts < per_class]
    )
    assert summary(output)["rows_benign"] == (capture_rows.name == "BENIGN").sum()


def test_discovers_features_from_other_exporter_and_overwrites_sets_on_rerun(
    spark, tmp_path, output
):
    # The rows and IP addresses are synthetic.
    rows = "".join(
        f"192.0.2.{n},{n},{n * n},{'BENIGN' if n % 3 else 'Probe'}\n" for n in range(60)
    )
    landing = write_files(
        tmp_path / "captures",
        {"day.csv": f"Source IP, Flow Bytes/s,Avg. Gap, Label\n{rows}"},
    )
    for per_class in (20, 5):
        preparation.prepare_binary_set(
            spark, landing, output, per_class, discover_features=True
        )
        _, combined = read_sets(output)
        assert list(combined.columns) == ["flow_bytes/s", "avg__gap", "Binary_Label"]
        assert len(combined) == 2 * per_class
