"""Helpers for the ``features`` array column, which passes a flow's numeric features between operators.

A single array column keeps query plans smaller than 80 named columns would, and converts to NumPy without a copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flowprep.functions.names import quoted
from flowprep.runtime import ship_package


def assemble_features(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into a single ``features`` array of doubles."""
    return expr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)})"
    ).alias("features")


def expand_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand the ``features`` array into named columns at the same position in the schema."""
    feature_exprs = [f"features[{i}] AS {quoted(name)}" for i, name in enumerate(names)]
    features_index = df.columns.index("features")
    columns = [quoted(name) for name in df.columns]
    return df.selectExpr(
        *columns[:features_index], *feature_exprs, *columns[features_index + 1 :]
    )


def double_literal(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"double('{float(value)!r}')"


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of doubles."""
    return expr(f"array({', '.join(map(double_literal, values))})")


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list. Nulls become NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def as_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to a list array."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def map_features(
    df: DataFrame,
    func: Callable[[np.ndarray], Sequence[np.ndarray]],
    result_ddl: str,
    min_rows: int = 1,
) -> DataFrame:
    """Apply ``func`` to each batch's feature matrix, replacing ``features`` with the columns in ``result_ddl``.

    This needs no shuffle, so it also works on streaming DataFrames. To amortize per-call overhead, batches within
    a task are coalesced until they reach ``min_rows`` rows.
    """
    ship_package(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, min_rows):
            results = func(as_matrix(batch["features"]))
            batch = batch.drop_columns("features")
            for name, arrow_type, values in zip(
                result_schema.names, arrow_types, results, strict=True
            ):
                batch = batch.append_column(name, as_arrow(values).cast(arrow_type))
            yield batch

    passthrough_fields = [field for field in df.schema if field.name != "features"]
    return df.mapInArrow(
        map_batches, StructType(passthrough_fields + result_schema.fields)
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            batch = pa.concat_batches(buffer) if len(buffer) > 1 else batch
            buffer = []
            yield batch
    if buffer:
        yield pa.concat_batches(buffer)
