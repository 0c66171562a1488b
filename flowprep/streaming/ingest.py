"""Incrementally ingest capture files from a landing folder into a cleaned flow table.

A capture may arrive as a single file or as part files written in parallel. Part files go in
``_DELIVERY/file_name=NAME/``, and their names must sort in line order. Once all parts are written, a ``*.ready``
marker file containing the line ``_DELIVERY`` signals that the delivery is complete.
"""

from __future__ import annotations

import hashlib
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructType

from flowprep.functions.labels import class_name
from flowprep.functions.vectors import expand_features
from flowprep.operators.lookups import collect_bounded
from flowprep.runtime import checkpoint_dataframe, prepare_job_folder
from flowprep.schema import FEATURES
from flowprep.sources.capture_files import (
    HIDDEN_CAPTURE_GLOB,
    read_hidden_file_lines,
    add_source_metadata,
    add_line_numbers,
)
from flowprep.sources.captures import parse_file_headers, is_csv, parse_typed_rows
from flowprep.sources.folders import Folder
from flowprep.sources.tables import FILES_PER_BATCH, create_file_stream_reader
from flowprep.streaming.sinks import AppendTable, run_stream

READY_SUFFIX = ".ready"
MAX_READY_MARKERS = 100_000

_FLOWS_SCHEMA = ", ".join(
    ["file_name string", *(f"{name} double" for name in FEATURES), "class_name string"]
)
_FILE_STATS_SCHEMA = "file_name string, skipped boolean, n_rows bigint, n_loaded bigint, n_invalid bigint"


def watch_capture_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each file that lands in ``data_dir`` exactly once. Files must appear atomically, e.g. via rename.

    Valid rows of labelled CSV files are appended to ``flows``, and load statistics for every file to ``files``.
    Returns the row count and total duration loaded so far per file and class.
    """
    output = prepare_job_folder(spark, "watch_capture_folder", output_dir)
    landing = Folder(spark, str(data_dir))
    markers = output / "announced"
    flows_table = AppendTable(output / "flows", StructType.fromDDL(_FLOWS_SCHEMA))
    file_stats_table = AppendTable(
        output / "files", StructType.fromDDL(_FILE_STATS_SCHEMA)
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = add_line_numbers(_expand_ready_markers(batch_df, landing))
        headers_df = checkpoint_dataframe(
            parse_file_headers(lines_df).withColumn(
                "skipped", ~(is_csv() & col("has_label"))
            )
        )
        valid_df = parse_typed_rows(lines_df, headers_df.where("NOT skipped")).where(
            "is_valid"
        )
        clean_df = valid_df.select(
            "file_name", "features", class_name().alias("class_name")
        )
        loaded_df = flows_table.append(expand_features(clean_df, FEATURES), batch_id)
        file_stats_table.append(
            _compute_file_load_stats(headers_df, loaded_df), batch_id
        )

    markers.write_lines("_landing", [landing.location])
    _mark_hidden_files_ready(landing, markers)
    reader = create_file_stream_reader(spark, files_per_batch)
    landing_df, markers_df = (
        add_source_metadata(reader.text(folder.location))
        for folder in (landing, markers)
    )
    run_stream(
        landing_df.union(markers_df),
        output,
        ingest_batch,
        "append",
        every,
        partial(_mark_hidden_files_ready, landing, markers),
    )
    aggregations = (
        count("*").alias("n_rows"),
        F.sum("duration_us").alias("total_duration_us"),
    )
    return flows_table.read().groupBy("file_name", "class_name").agg(*aggregations)


def _mark_hidden_files_ready(landing: Folder, notices: Folder) -> None:
    """Write one ready marker for each capture that the file stream ignores as a hidden file."""
    for name in landing.file_sizes(HIDDEN_CAPTURE_GLOB):
        marker_name = hashlib.sha256(name.encode()).hexdigest() + READY_SUFFIX
        if not notices.exists(marker_name):
            notices.publish_lines(marker_name, [name])


def _expand_ready_markers(lines_df: DataFrame, landing: Folder) -> DataFrame:
    """Replace each ready marker in a batch with the lines of the file or delivery it references."""
    is_marker = col("part").endswith(READY_SUFFIX)
    markers_df = (
        lines_df.where(is_marker)
        .selectExpr("string(raw_line) AS name")
        .where("name != ''")
    )
    ready_names = {
        row.name
        for row in collect_bounded(
            markers_df, MAX_READY_MARKERS, "announcements in one batch"
        )
    }
    hidden_files = {
        name: size
        for name, size in landing.file_sizes(HIDDEN_CAPTURE_GLOB).items()
        if name in ready_names
    }
    part_reader = landing.spark.read.schema("value string, file_name string")
    deliveries = (landing / name for name in sorted(ready_names - hidden_files.keys()))
    non_empty = (
        folder
        for folder in deliveries
        if any(name.startswith("file_name=") for name in folder.names())
    )
    source_dfs = [
        add_source_metadata(part_reader.text(folder.location)) for folder in non_empty
    ]
    if hidden_files:
        source_dfs.append(read_hidden_file_lines(landing, hidden_files))
    return reduce(DataFrame.union, source_dfs, lines_df.where(~is_marker))


def _compute_file_load_stats(headers_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    counts_df = loaded_df.groupBy("file_name").agg(count("*").alias("n_loaded"))
    stats_df = (
        headers_df.select("file_name", "skipped", "n_rows")
        .join(counts_df, "file_name", "left")
        .fillna(0)
    )
    return stats_df.withColumn("n_invalid", expr("IF(skipped, 0, n_rows - n_loaded)"))
