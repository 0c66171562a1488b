"""Exactly-once streaming sinks backed by plain Parquet.

On restart, Spark replays the last uncommitted batch with the same batch ID and rows. Each batch overwrites its own
partition folder, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from flowprep.operators.lookups import create_local_df
from flowprep.sources.folders import Folder

_POLL_SECONDS = 30


def run_stream(
    df: DataFrame,
    output: Folder,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    trigger_interval: str | None,
    on_poll: Callable[[], None] = lambda: None,
) -> None:
    """Run a streaming query, passing each micro-batch to ``on_batch``.

    The query stops once all available data is processed, or runs indefinitely if ``trigger_interval`` is set
    (e.g. ``"30 seconds"``). ``on_poll`` is called periodically while the query is active.
    """
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", output.path("checkpoint")
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(on_batch).start()
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            on_poll()
    finally:
        query.stop()


def format_batch_name(batch_id: int) -> str:
    """Return the file or partition folder name for a batch."""
    return f"batch={batch_id}"


def list_batch_numbers(folder: Folder) -> list[int]:
    """Return the IDs of the batch partitions in a folder, newest first."""
    batch_ids = (
        int(name.removeprefix("batch="))
        for name in folder.names()
        if name.startswith("batch=")
    )
    return sorted(batch_ids, reverse=True)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch ID."""

    folder: Folder
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and read it back."""
        return self.folder.write_table(format_batch_name(batch_id), df)

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return _read_batches(
            self.folder, self.schema, list_batch_numbers(self.folder)
        ).drop("batch")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which each batch upserts rows by key.

    Each batch writes only its changed rows, and reads select the latest row per key. Every ``snapshot_every``
    batches, a full snapshot is written instead, so a read never needs to merge more batches than that.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]
    snapshot_every: int = 50

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write the changed rows of a batch, or a full snapshot if one is due."""
        if batch_id and batch_id % self.snapshot_every == 0:
            previous_df = _read_batches(
                self.folder,
                self.schema,
                range(batch_id - self.snapshot_every, batch_id),
            )
            df = self._newest(
                df.withColumn("batch", lit(batch_id)).unionByName(previous_df)
            )
        self.folder.write_table(format_batch_name(batch_id), df)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        batch_ids = list_batch_numbers(self.folder)
        snapshot_ids = (i for i in batch_ids if i % self.snapshot_every == 0)
        start_id = next(
            (
                i
                for i in snapshot_ids
                if (self.folder / format_batch_name(i)).exists("_SUCCESS")
            ),
            0,
        )
        return self._newest(
            _read_batches(
                self.folder, self.schema, [i for i in batch_ids if i >= start_id]
            )
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.schema.names), "batch")
        return (
            versions_df.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")
        )


def _read_batches(
    folder: Folder, schema: StructType, batch_ids: Sequence[int]
) -> DataFrame:
    """Read the given batch partitions without listing the files of any other partition."""
    schema_with_batch = StructType([*schema, StructField("batch", LongType())])
    if not batch_ids:
        return create_local_df(folder.spark, [], schema_with_batch)
    paths = (folder.path(format_batch_name(batch_id)) for batch_id in batch_ids)
    return (
        folder.spark.read.schema(schema_with_batch)
        .option("basePath", folder.location)
        .parquet(*paths)
    )
