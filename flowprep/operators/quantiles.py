"""Approximate quantiles of every feature, computed with a two-level merge of sketches instead of a global sort.

A sketch holds values at evenly spaced ranks, each weighted by the number of rows it represents. Merging sketches
is order-independent, so the result is deterministic for a given partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from flowprep.functions.vectors import as_matrix
from flowprep.runtime import ship_package

# Sketches are compressed to this size twice. Each pass adds a relative rank error of at most 1 / _SKETCH_POINTS.
_SKETCH_POINTS = 4_096

# Each task sketches about ROWS_PER_CHUNK rows at a time. The first merge level combines FAN_IN tasks per group.
ROWS_PER_CHUNK = 100_000
FAN_IN = 512

_SKETCH_SCHEMA = "place bigint, values array<double>, counts array<bigint>"


def approx_feature_quantiles(
    df: DataFrame,
    probabilities: Iterable[float],
    rows_per_chunk: int = ROWS_PER_CHUNK,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the requested ``quantiles`` for each index (``place``) of ``features``, without interpolation."""
    ship_package(df.sparkSession)
    probs = np.fromiter(probabilities, float)

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, rows_per_chunk):
            for feature_index in range(chunk[0].shape[1]):
                values = np.sort(
                    np.concatenate([matrix[:, feature_index] for matrix in chunk])
                )
                yield _compress_sketch(
                    feature_index, values, np.arange(1, len(values) + 1)
                )

    def merge_and_compress(sketches: pa.Table) -> pa.Table:
        return pa.table(
            _compress_sketch(sketches["place"][0].as_py(), *_merge_sketches(sketches))
        )

    def compute_quantiles(sketches: pa.Table) -> pa.Table:
        values, ranks = _merge_sketches(sketches)
        quantiles = values[np.searchsorted(ranks, probs * ranks[-1])]
        return pa.table(
            {"place": sketches["place"][:1].cast(pa.int32()), "quantiles": [quantiles]}
        )

    sketches = df.select("features").mapInArrow(build_sketches, _SKETCH_SCHEMA)
    bucketed_df = sketches.withColumn("branch", floor(spark_partition_id() / fan_in))
    merged_df = bucketed_df.groupBy("place", "branch").applyInArrow(
        merge_and_compress, _SKETCH_SCHEMA
    )
    return merged_df.groupBy("place").applyInArrow(
        compute_quantiles, "place int, quantiles array<double>"
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], rows_per_chunk: int
) -> Iterator[list[np.ndarray]]:
    chunk: list[np.ndarray] = []
    for batch in filter(len, batches):
        chunk.append(as_matrix(batch["features"]))
        if sum(map(len, chunk)) >= rows_per_chunk:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _merge_sketches(sketches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the values of all sketches in ascending order, with their cumulative row counts."""
    values, counts = (
        sketches[name].combine_chunks().flatten().to_numpy()
        for name in ("values", "counts")
    )
    order = values.argsort()
    return values[order], counts[order].cumsum()


def _compress_sketch(
    feature_index: int, values: np.ndarray, ranks: np.ndarray
) -> pa.RecordBatch:
    indices = np.unique(
        np.searchsorted(
            ranks, np.arange(_SKETCH_POINTS + 1) / _SKETCH_POINTS * ranks[-1]
        )
    )
    return pa.record_batch(
        {
            "place": [feature_index],
            "values": [values[indices]],
            "counts": [np.diff(ranks[indices], prepend=0)],
        }
    )
