"""Lossless CSV datasets for passing features and labels from preprocessing to training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from flowprep.sources.folders import Folder

# RFC 4180 quoting without whitespace trimming. An explicit line separator preserves quoted carriage returns.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
_ROWS_PER_FILE = 250_000


def write_csv_set(folder: Folder, name: str, df: DataFrame) -> None:
    """Write a DataFrame as CSV files with headers, overwriting any existing dataset."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(folder.path(name))


def read_csv_set_header(folder: Folder, name: str) -> list[str]:
    """Return the column names of a CSV dataset."""
    return folder.spark.read.options(**_CSV_OPTIONS).csv(folder.path(name)).columns


def read_csv_set(folder: Folder, name: str, schema: StructType | str) -> DataFrame:
    """Read a CSV dataset, failing on malformed rows or a header that does not match the schema.

    CSV does not distinguish empty strings from nulls; both are read as empty strings.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(folder.path(name), multiLine=has_strings)
    return df.fillna("") if has_strings else df
