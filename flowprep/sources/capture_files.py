"""Read raw lines from the capture files in a folder, including hidden files that Spark's readers skip."""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from flowprep.operators.lookups import join_lookup
from flowprep.runtime import pin_file_splits, ship_package
from flowprep.sources.folders import Folder

CSV_SUFFIX = ".csv"

# Spark's file sources skip files whose names start with an underscore or a dot.
HIDDEN_CAPTURE_GLOB = f"[_.]*{CSV_SUFFIX}"

HIDDEN_SPLIT_BYTES = 32 << 20

_SOURCE_LINES_SCHEMA = (
    "file_name string, part string, split_start bigint, raw_line binary"
)


def read_folder_lines(folder: Folder, suffix: str = CSV_SUFFIX) -> DataFrame:
    """Read and number the lines of files whose names end in ``suffix`` and of all hidden CSV files."""
    lines = add_source_metadata(
        folder.spark.read.text(str(folder.location), pathGlobFilter=f"*{suffix}")
    )
    if hidden_file_sizes := folder.file_sizes(HIDDEN_CAPTURE_GLOB):
        lines = lines.union(read_hidden_file_lines(folder, hidden_file_sizes))
    return add_line_numbers(lines)


def add_source_metadata(text: DataFrame) -> DataFrame:
    """Return the undecoded lines of a batch or streaming text source with capture name, part file and split offset.

    Each file is treated as one capture, unless a ``file_name`` partition column names the capture it belongs to.
    """
    # Metadata file names are URL-path encoded, so escape "+" to stop it being decoded as a space.
    decoded_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return text.select(
        "file_name" if "file_name" in text.columns else decoded_name.alias("file_name"),
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").cast("binary").alias("raw_line"),
    )


def read_hidden_file_lines(folder: Folder, file_sizes: Mapping[str, int]) -> DataFrame:
    """Read hidden files into the ``add_source_metadata`` schema. Each task reads the lines that start in its split."""
    ship_package(folder.spark)
    folder_uri = folder.uri("")
    split_size = HIDDEN_SPLIT_BYTES
    splits = [
        (name, start)
        for name, size in sorted(file_sizes.items())
        for start in range(0, size, split_size)
    ]

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(folder_uri)
        for name, start in (
            splits[split_id]
            for batch in batches
            for split_id in batch["id"].to_pylist()
        ):
            with io.BufferedReader(
                filesystem.open_input_file(f"{path}/{name}")
            ) as file:
                if start:
                    file.seek(start)
                    file.readline()
                remaining_bytes = start + split_size - file.tell()
                content = (
                    file.read(remaining_bytes) + file.readline()
                    if remaining_bytes >= 0
                    else b""
                )
            if lines := (
                content if start else content.removeprefix(codecs.BOM_UTF8)
            ).splitlines():
                names = pa.repeat(name, len(lines))
                starts = pa.repeat(start, len(lines))
                yield pa.record_batch(
                    {
                        "file_name": names,
                        "part": names,
                        "split_start": starts,
                        "raw_line": lines,
                    }
                )

    return folder.spark.range(0, len(splits), 1, max(1, len(splits))).mapInArrow(
        read_splits, _SOURCE_LINES_SCHEMA
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file, using cumulative split line counts to avoid shuffling the lines.

    The counts are computed in a separate scan. A later scan fails if it finds that the splits have changed.
    """
    pin_file_splits(lines.sparkSession)
    indexed_lines = lines.withColumns(
        {
            "counter": monotonically_increasing_id(),
            "split": concat_ws("/", "file_name", "part", "split_start"),
        }
    )
    split_stats = indexed_lines.groupBy(
        "split", "file_name", "part", "split_start"
    ).agg(F.min("counter").alias("first"), count("*").alias("n_lines"))
    offset = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("part", "split_start")
    ) - col("n_lines")
    split_offsets = split_stats.select(
        "split", "first", "n_lines", offset.alias("n_earlier")
    )
    line_no = """IF(
        counter - first BETWEEN 0 AND n_lines - 1,
        n_earlier + counter - first + 1,
        raise_error(file_name || ' or the spark.sql.files settings changed while the file was being read')
    ) AS line_no"""
    return join_lookup(indexed_lines, split_offsets, "split", "left").selectExpr(
        "file_name", line_no, "raw_line"
    )
