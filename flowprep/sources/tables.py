"""Read the Parquet tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from flowprep.runtime import apply_defaults
from flowprep.schema import TABLE_SCHEMAS
from flowprep.sources.folders import Folder

FILES_PER_BATCH = 10_000

# By default, a file stream ignores files over a week older than the newest one, which would skip backfills.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``, which may be a single file or a folder."""
    apply_defaults(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        Folder(spark, data_dir).path(f"{name}.parquet")
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader that processes every new file, regardless of modification time."""
    apply_defaults(spark)
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the table ``<name>.parquet`` as a stream that picks up newly added files."""
    folder = Folder(spark, data_dir)
    entry = f"{name}.parquet"
    # A file stream requires a folder or a glob, so wrap a single file name in braces to make it a glob.
    path = folder.path(f"{{{entry}}}" if folder.is_file(entry) else entry)
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(path)
    )
