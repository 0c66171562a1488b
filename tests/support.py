"""Helpers for building test inputs, and for computing and comparing expected results without Spark."""

import json
import math
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from flowprep.models.base import TrainingSet
from flowprep.runtime import checkpoint_dataframe
from flowprep.schema import FEATURES, TABLE_SCHEMAS


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.from_arrow(pq.read_table(path)).create(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the query's columns, types and rows, ignoring row order (float tolerance 1e-9)."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [_normalize_arrow_type(field.type) for field in actual.schema] == [
        _normalize_arrow_type(field.type) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    sorted_rows = (
        sorted((list(row.values()) for row in table.to_pylist()), key=_row_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _normalize_arrow_type(arrow_type):
    return [arrow_type.value_type] if hasattr(arrow_type, "value_type") else arrow_type


def _row_sort_key(row):
    """Return a sort key with non-float values first, so rounding errors cannot reorder rows that differ in them."""
    cells = [
        cell
        for value in row
        for cell in (value if isinstance(value, list) else [value])
    ]
    doubles = [cell for cell in cells if isinstance(cell, float)]
    return [repr(cell) for cell in cells if not isinstance(cell, float)], np.nan_to_num(
        doubles
    ).tolist()


def _is_close(found, wanted):
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted


def read_valid_flows(data_dir, input_cols=FEATURES, labelled=False):
    """Read flows with finite inputs, indexed by ``row_id``, and add ``class_name`` and both attack flags."""
    flows = (
        pd.read_parquet(Path(data_dir, "flows.parquet"))
        .set_index("row_id")
        .sort_index()
    )
    flows = flows[np.isfinite(to_matrix(flows, input_cols)).all(axis=1)]
    if labelled:
        flows = flows[flows.label.notna()]
    class_names = flows.label.str.strip().fillna("nan")
    is_attack = flows.label.fillna("").map(
        lambda label: label.encode().lower() != b"benign"
    )
    return flows.assign(
        class_name=class_names,
        exact=(class_names != "BENIGN").astype(int),
        caseless=is_attack.astype(int),
    )


def to_matrix(pdf, columns=FEATURES):
    return pdf[list(columns)].to_numpy(float)


def compute_z_scores(values, fit_values=None):
    reference = values if fit_values is None else fit_values
    return (values - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(axis=0), 1.0
    )


def collect_by_row_id(df):
    """Collect a DataFrame with one row per flow to pandas, sorted by ``row_id`` to match ``read_valid_flows``."""
    return df.toPandas().set_index("row_id", verify_integrity=True).sort_index()


def make_training_set(
    spark, features, labels, n_classes, split="train", partitions=None
):
    """Build a ``TrainingSet`` from a feature matrix and labels, repartitioning it if ``partitions`` is given."""
    columns = {
        "row_id": range(len(features)),
        "label": labels,
        "split": split,
        "features": features.tolist(),
    }
    df = spark.createDataFrame(pa.Table.from_pandas(pd.DataFrame(columns)))
    data = TrainingSet.of(df, *features.shape, n_classes)
    return (
        replace(data, rows=checkpoint_dataframe(data.rows.repartition(partitions)))
        if partitions
        else data
    )


def reference_roc_auc(is_positive, scores):
    """Compute ROC AUC over all pairs as the probability that a positive scores higher than a negative."""
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores)
    return (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2


def f1_score(actual, predicted):
    return (
        2
        * ((actual == 1) & (predicted == 1)).sum()
        / ((actual == 1).sum() + (predicted == 1).sum())
    )


def read_csv_set(folder):
    parts = [
        pd.read_csv(file, float_precision="round_trip")
        for file in sorted(Path(folder).glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def summary(folder):
    return json.loads(Path(folder, "summary.json").read_text())


def read_archived_captures(data_dir):
    """Reconstruct each file's bytes from the ``capture_lines`` table in ``data_dir``, keyed by file name."""
    lines = pd.read_parquet(Path(data_dir, "capture_lines.parquet")).sort_values(
        "line_no"
    )
    return {
        name: b"".join(line + b"\n" for line in group)
        for name, group in lines.groupby("file_name").raw_line
    }


def write_files(folder, files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


@contextmanager
def setting(spark, key, value):
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
