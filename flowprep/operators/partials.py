"""Two-stage aggregation for NumPy summaries that have no built-in Spark aggregate function."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flowprep.runtime import ship_package

Summary = TypeVar("Summary")

_PARTIAL_SCHEMA = "task bigint, summary binary"


def aggregate_partitions(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], Summary],
    zero_value: Summary,
) -> Summary:
    """Reduce each partition's batches to a fixed-size summary, then merge the summaries with ``+``.

    The merge runs in a second stage with few partitions, so the collected data doesn't grow with the row count.
    The merge order is fixed, which makes the floating-point results, and any models built on them, reproducible.
    """
    spark = df.sparkSession
    ship_package(spark)

    def serialise(summary: Summary) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "task": [TaskContext.get().partitionId()],
                "summary": [pickle.dumps(summary)],
            }
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield serialise(summarise(filter(len, batches)))

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialise(
            sum(
                (
                    pickle.loads(blob.as_py())
                    for batch in batches
                    for blob in batch["summary"]
                ),
                zero_value,
            )
        )

    merged_df = (
        df.mapInArrow(summarise_partition, _PARTIAL_SCHEMA)
        .repartition(math.isqrt(spark.sparkContext.defaultParallelism), "task")
        .sortWithinPartitions("task")
        .mapInArrow(merge_summaries, _PARTIAL_SCHEMA)
    )
    return sum((pickle.loads(row.summary) for row in merged_df.collect()), zero_value)
