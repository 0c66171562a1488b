"""Create small DataFrames, collect them with size limits, and join lookup tables to large DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from flowprep.functions.names import quoted

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 128 * 2**20
SALT_BUCKETS = 64


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow produces a local relation that needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating if there are more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows:,} {description}")
    return rows


def collect_if_small(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table | None:
    """Collect as an Arrow table, or return None if over either limit. Size is checked before rows reach the driver."""
    row_bytes = sum(
        _estimate_arrow_bytes(F.col(quoted(field.name)), field.dataType)
        for field in df.schema
    )
    global_window = Window.partitionBy()
    within_limits = (count("*").over(global_window) <= max_rows) & (
        F.sum(row_bytes).over(global_window) <= max_bytes
    )
    table = (
        df.limit(max_rows + 1)
        .withColumn("_fits", within_limits)
        .where("_fits")
        .drop("_fits")
        .toArrow()
    )
    return table if table.num_rows or df.isEmpty() else None


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Return a copy of ``df`` with a broadcast hint, or None if it exceeds ``max_rows`` or ``MAX_BROADCAST_BYTES``."""
    table = collect_if_small(df, max_rows, MAX_BROADCAST_BYTES)
    return (
        None
        if table is None
        else broadcast(df.sparkSession.createDataFrame(table, df.schema))
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a lookup table with unique keys to a large DataFrame whose join key may be skewed.

    Use a broadcast join if the lookup is small enough. Otherwise fall back to a salted shuffle join, which spreads
    each key across multiple partitions.
    """
    if (broadcast_df := broadcast_if_small(lookup_df, broadcast_rows)) is not None:
        return df.join(broadcast_df, join_key, how)
    salted_df = df.withColumn("_salt", pmod(F.hash("*"), lit(SALT_BUCKETS)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def _estimate_arrow_bytes(col: Column, dtype: DataType) -> Column:
    """Estimate an upper bound on a value's size in Arrow, in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        return 8 + coalesce(octet_length(col), lit(0))
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_arrow_bytes(col[field.name], field.dataType) for field in dtype),
            lit(0),
        )
    if isinstance(dtype, ArrayType):
        n_bytes = aggregate(
            col,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_arrow_bytes(x, dtype.elementType),
        )
        return 8 + coalesce(n_bytes, lit(0))
    return lit(8)
