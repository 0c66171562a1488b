"""Tests for ingesting capture files from directories on disk. All file contents are synthetic."""

import math
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import col
from flowprep.plans import captures, captures_sql
from flowprep.sources import capture_files as capture_file_reader
from flowprep.sources.captures import (
    LATIN_1,
    parse_complete_records,
    parse_file_headers,
    read_capture_lines,
    parse_typed_rows,
)
from flowprep.sources.tables import read_table
from tests.odd_tables import INFINITE_FIELDS, MISSING_FIELDS, NUMBER_FIELDS, TEXT_FIELDS
from tests.support import (
    assert_matches_sql,
    read_archived_captures,
    setting,
    summary,
    write_files,
)


def read_rows(spark, tmp_path, files, features=("a", "b")):
    lines_df = read_capture_lines(spark, write_files(tmp_path, files))
    return (
        parse_typed_rows(lines_df, parse_file_headers(lines_df), features)
        .orderBy("file_name", "label")
        .collect()
    )


def test_directory_ingest_matches_archive_when_files_span_partitions(
    spark, odd_tables, tmp_path, output
):
    files = read_archived_captures(odd_tables)
    landing_dir = write_files(tmp_path / "captures", files)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "9000"):
        flows_df = captures.ingest_capture_files(spark, landing_dir, output)
        manifest_df = captures.capture_file_manifest(spark, landing_dir)
        assert_matches_sql(flows_df, captures_sql.INGEST_CAPTURE_FILES, odd_tables)
        assert_matches_sql(manifest_df, captures_sql.CAPTURE_FILE_MANIFEST, odd_tables)
    file_stats = pd.read_parquet(output / "files")
    assert set(file_stats.file_name) == {
        name for name in files if name.endswith(".csv")
    }
    assert summary(output)["n_rows"] == file_stats.n_rows.sum() == flows_df.count()


def test_line_numbering_tolerates_parallelism_change_and_raises_on_split_change(
    spark, tmp_path
):
    landing_dir = write_files(
        tmp_path, {"numbers.csv": "".join(f"{number}\n" for number in range(1, 2_001))}
    )
    with setting(spark, "spark.sql.files.openCostInBytes", "1"):
        lines_df = read_capture_lines(spark, landing_dir)
        with setting(spark, "spark.sql.leafNodeDefaultParallelism", "3"):
            assert lines_df.where("line_no = int(string(raw_line))").count() == 2_000
        with setting(spark, "spark.sql.files.maxPartitionBytes", "77"), pytest.raises(
            Exception, match="changed while"
        ):
            lines_df.collect()


def test_columns_are_resolved_by_name_across_encodings_and_line_endings(
    spark, tmp_path
):
    files = {
        "1 plain.csv": "A,B,Label\n1,2,x\n",
        "2 reordered.csv": " Label , B,A \r\nx,2,1\r\n",
        "3 marked.csv": b"\xef\xbb\xbfA,B,Label\n1,2,caf\xc3\xa9",
        "4 latin.csv": b"A\xa0,B,Label\n1,2,caf\xe9 \x96\n",
        "5 empty.csv": "",
    }
    rows = read_rows(spark, tmp_path, files)
    assert [row.features for row in rows] == [[1, 2]] * 4
    assert [row.label for row in rows] == ["x", "x", "caf\xe9", "caf\xe9 \x96"]


def test_only_finite_decimal_numbers_are_valid(spark, tmp_path):
    fields = NUMBER_FIELDS + INFINITE_FIELDS + TEXT_FIELDS + MISSING_FIELDS
    lines = "".join(f"{field},1,{index:03}\n" for index, field in enumerate(fields))
    rows = read_rows(spark, tmp_path, {"numbers.csv": f"A,B,Label\n{lines}"})
    assert [row.features[0] for row in rows] == [
        float(field) if field in NUMBER_FIELDS else None for field in fields
    ]
    assert [row.is_valid for row in rows] == [
        field in NUMBER_FIELDS for field in fields
    ]


def test_complete_records_require_every_column_and_compare_numbers_by_value(
    spark, tmp_path
):
    files = {
        "whole.csv": "A,Note,Label\n1,7,x\n1.0,7.00,x\n1,seven, y \n1,,x\n1,inf,x\ninf,7,x\n1,7,\n1,7\n",
        "narrow.csv": "A,Label\n1,x\n",
    }
    lines_df = read_capture_lines(spark, write_files(tmp_path, files))
    records = (
        parse_complete_records(
            lines_df, parse_file_headers(lines_df, LATIN_1), ["A"], ["Note"]
        )
        .drop("row_id")
        .collect()
    )
    assert sorted(map(tuple, records)) == [
        (" y ", [1], ["seven"]),
        ("x", [1], ["7.0"]),
        ("x", [1], ["7.0"]),
    ]


def test_build_flow_table_nulls_and_reports_unparseable_values(spark, tmp_path, output):
    rows = "7/3/2024 3:05,12,.5, x \n31/02/2024 10:00:00,1.5,inf,y\n2024,1e30,1,z\n,,-1e999,z2\n,3,abc,z3\n,4,NaN,z4\n"
    landing_dir = write_files(
        tmp_path / "captures",
        {"day.csv": f"Timestamp,Duration Us,Gap Mean,Label\n{rows}"},
    )
    captures.build_flow_table(spark, landing_dir, output)
    flows_df = read_table(spark, str(output), "flows").orderBy("label")
    *other_rows, nan_row = flows_df.select(
        "started_at", "duration_us", "gap_mean", "label"
    ).collect()
    assert other_rows == [
        (datetime(2024, 3, 7, 3, 5), 12, 0.5, " x "),
        (None, None, math.inf, "y"),
        (None, None, 1.0, "z"),
        (None, None, -math.inf, "z2"),
        (None, 3, None, "z3"),
    ]
    assert math.isnan(nan_row.gap_mean)
    assert summary(output) == {"values_nulled": {"duration_us": 2, "gap_mean": 1}}


def test_build_flow_table_raises_without_known_features(spark, tmp_path):
    with pytest.raises(ValueError, match="names a known feature"):
        captures.build_flow_table(
            spark, write_files(tmp_path, {"day.csv": "Octets,Label\n1,x\n"})
        )


def test_cleaning_supports_arbitrary_case_sensitive_feature_names(
    spark, tmp_path, output
):
    files = {
        "1.csv": "Flow ID, a.b/s ,A.B/S,class_name,class_name,Label\nf,1,2,3,4, x\nf,1,inf,3,4,x\nf,5,6,7,8,\n",
        "2.csv": "Label,class_name,A.B/S,class_name,a.b/s\nx,13,12,14,11\n",
        "lacking.csv": "a.b/s,Label\n1,x\n",
        "unlabelled.csv": "Other\n1\n",
    }
    actual = captures.clean_any_captures(
        spark, write_files(tmp_path / "captures", files), output
    ).collect()
    feature_names = ["a.b/s", "A.B/S", "class_name", "class_name.1"]
    assert set(actual) == {
        *(
            ("x", name, 2, minimum, minimum + 10, minimum + 5)
            for minimum, name in enumerate(feature_names, start=1)
        ),
        *(
            ("nan", name, 1, value, value, value)
            for value, name in enumerate(feature_names, start=5)
        ),
    }
    assert list(pd.read_parquet(output / "features").feature) == feature_names
    assert summary(output) == {"files_skipped": 1, "rows_read": 5, "rows_invalid": 2}


@pytest.mark.parametrize("split_bytes", [7, 1_000])
def test_hidden_files_are_read_like_regular_files(
    spark, tmp_path, monkeypatch, split_bytes
):
    content = b"\xef\xbb\xbfA,B\r\n1,2\n\n3,a long field \xe9\r\n123456\n5,6"
    monkeypatch.setattr(capture_file_reader, "HIDDEN_SPLIT_BYTES", split_bytes)
    landing_dir = write_files(
        tmp_path,
        dict.fromkeys(["plain.csv", "_site.csv", ".site.csv", "_SUCCESS"], content),
    )
    lines = (
        read_capture_lines(spark, landing_dir)
        .toPandas()
        .pivot(index="line_no", columns="file_name", values="raw_line")
    )
    assert lines.to_dict("list") == dict.fromkeys(
        ["plain.csv", "_site.csv", ".site.csv"], content[3:].splitlines()
    )


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        captures.cleaning_audit(spark, str(tmp_path / "nowhere"))


def test_parses_numbers_only_for_matching_labels_without_dropping_rows(spark, tmp_path):
    lines_df = read_capture_lines(
        spark,
        write_files(tmp_path, {"a.csv": b"a,Label\n1,BENIGN\n2,Flood\nx,Sweep\n"}),
    )
    parsed_df = parse_typed_rows(
        lines_df,
        parse_file_headers(lines_df),
        ["a"],
        numbers_if=col("label") != "BENIGN",
    )
    actual = sorted(parsed_df.select("label", "features", "is_valid").collect())
    assert actual == [
        ("BENIGN", None, None),
        ("Flood", [2.0], True),
        ("Sweep", [None], False),
    ]
