"""Block storage of training rows for multi-pass learners, and histogram aggregation over those blocks.

A block is one DataFrame row whose binary columns pack a few thousand training rows, which avoids per-row conversion
on each pass. For the same reason, a histogram is shuffled as a single row rather than one row per cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from flowprep.functions.vectors import as_matrix
from flowprep.models.base import TrainingSet, freeze_imports
from flowprep.runtime import MAX_ROWS_PER_TASK, ship_package, compute_task_count

_BLOCK_SCHEMA = "keys binary, labels binary, bins binary, margins binary"
_HISTOGRAM_SCHEMA = "key bigint, size bigint, filled binary, sums binary"

_ROWS_PER_BLOCK = 2_500
_HISTOGRAMS_PER_BATCH = 32

# Rows are repartitioned in small chunks to keep the partitions balanced.
_ROWS_PER_CHUNK = 100


class Block(NamedTuple):
    """Rows with a random key and a label each. ``bins`` has shape (features, rows) and ``margins`` (classes, rows)."""

    keys: np.ndarray
    labels: np.ndarray
    bins: np.ndarray
    margins: np.ndarray

    @classmethod
    def join(cls, batches: Iterable[pa.RecordBatch]) -> Block | None:
        """Concatenate all blocks in a partition, or return None if it is empty."""
        freeze_imports()
        blocks = [cls._read(**row) for batch in batches for row in batch.to_pylist()]
        return (
            cls(*(np.concatenate(column, axis=-1) for column in zip(*blocks)))
            if blocks
            else None
        )

    @classmethod
    def _read(cls, keys: bytes, labels: bytes, bins: bytes, margins: bytes) -> Block:
        n_rows = len(keys) // 8
        return cls(
            np.frombuffer(keys, np.uint64),
            np.frombuffer(labels, np.int32),
            np.frombuffer(bins, np.uint8).reshape(-1, n_rows),
            np.frombuffer(margins).reshape(-1, n_rows),
        )

    def as_rows(self, size: int = _ROWS_PER_BLOCK) -> Iterator[pa.RecordBatch]:
        """Serialize this block to DataFrame rows that each pack up to ``size`` training rows."""
        starts = range(0, len(self.keys), size)
        blocks_per_batch = math.ceil(_ROWS_PER_BLOCK / size)
        for offset in range(0, len(starts), blocks_per_batch):
            batch_starts = starts[offset : offset + blocks_per_batch]
            columns = (
                [
                    values[..., start : start + size].copy().tobytes()
                    for start in batch_starts
                ]
                for values in self
            )
            yield pa.record_batch(dict(zip(self._fields, columns)))


def choose_task_count(data: TrainingSet) -> int:
    """Return the fewest tasks that use all cores and fit in memory, since each shuffles its own partial histograms.

    Histograms hold integers, so the task count doesn't affect the fitted model.
    """
    cores = data.rows.sparkSession.sparkContext.defaultParallelism
    return min(
        compute_task_count(data.n_rows),
        cores * math.ceil(data.n_rows / MAX_ROWS_PER_TASK / cores),
    )


def compute_bin_indices(matrix: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return bin indices of shape (features, rows): the number of a feature's sorted edges at or below each value.

    The binary search is vectorized across rows, which is several times faster than ``searchsorted``.
    """
    n_edges = edges.shape[1]
    n_steps = n_edges.bit_length()
    padded_edges = np.pad(
        edges, ((0, 0), (1, 2**n_steps - 1 - n_edges)), constant_values=np.inf
    )
    bins = np.zeros((len(edges), len(matrix)), np.min_scalar_type(n_edges))
    for feature_bins, values, lower_bounds in zip(
        bins, map(np.ascontiguousarray, matrix.T), padded_edges
    ):
        for bit in reversed(range(n_steps)):
            feature_bins += (step := bins.dtype.type(2**bit))
            feature_bins -= (values < lower_bounds.take(feature_bins)).view(
                np.uint8
            ) * step
    return np.minimum(bins, n_edges, out=bins)


def build_binned_blocks(
    data: TrainingSet, key: Column, edges: np.ndarray, n_margins: int = 0
) -> DataFrame:
    """Pack all rows into blocks with zero margins. A value's bin is the number of its feature's edges at or below it."""

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch["key"].to_numpy()
            labels = batch["label"].to_numpy().astype(np.int32)
            bins = compute_bin_indices(as_matrix(batch["features"]), edges)
            yield from Block(keys, labels, bins, np.zeros((0, len(batch)))).as_rows(
                _ROWS_PER_CHUNK
            )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if block := Block.join(batches):
            yield from block._replace(
                margins=np.zeros((n_margins, len(block.keys)))
            ).as_rows()

    ship_package(data.rows.sparkSession)
    chunks = data.rows.select(key.alias("key"), "label", "features").mapInArrow(
        bin_features, _BLOCK_SCHEMA
    )
    return chunks.repartition(choose_task_count(data)).mapInArrow(
        merge_chunks, _BLOCK_SCHEMA
    )


def search_histograms(
    blocks: DataFrame,
    histogram_fn: Callable[[Block], Iterable[tuple[int, np.ndarray]]],
    search_fn: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str,
    n_tasks: int,
) -> pa.Table:
    """Sum the per-partition integer histograms from ``histogram_fn`` by key, and collect the results of ``search_fn``.

    Keys are partitioned across ``n_tasks`` tasks, where ``search_fn`` receives each key and its flattened total.
    """

    def emit_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = Block.join(batches), []
        for key, histogram in histogram_fn(block) if block else ():
            nonzero_mask = (cells := histogram.ravel()) != 0
            sums = cells.take(np.flatnonzero(nonzero_mask)).astype(np.int64).tobytes()
            rows.append(
                {
                    "key": key,
                    "size": len(cells),
                    "filled": np.packbits(nonzero_mask).tobytes(),
                    "sums": sums,
                }
            )
            if len(rows) == _HISTOGRAMS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    def merge_and_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        totals: dict[int, np.ndarray] = {}
        for key, size, nonzero_bitmap, sums in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            if key not in totals:
                totals[key] = np.zeros(size, np.int64)
            cell_indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(nonzero_bitmap, np.uint8)).view(bool)
            )
            np.add.at(totals[key], cell_indices, np.frombuffer(sums, np.int64))
        if totals:
            yield pa.concat_batches([search_fn(*item) for item in totals.items()])

    return (
        blocks.mapInArrow(emit_partials, _HISTOGRAM_SCHEMA)
        .repartition(n_tasks, "key")
        .mapInArrow(merge_and_search, schema)
        .toArrow()
    )
