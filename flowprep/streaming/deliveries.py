"""Deduplicate events from an at-least-once feed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Deduplication key required by ``first_deliveries``. All duplicates of an event share these values.
EVENT_KEY_COLUMNS = ("event_id", "received_at")


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate a stream to one row per event and drop ``received_at``.

    Duplicates can arrive arbitrarily late, so event keys stay in the disk-backed state store indefinitely.

    Spark shuffles every duplicate to the state store without a map-side combine. Each Arrow batch is therefore
    deduplicated before the shuffle, so that a heavily duplicated event cannot overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["event_id"].to_numpy(), return_index=True)[1]
            )

    locally_deduplicated_df = deliveries.mapInArrow(
        deduplicate_batches, deliveries.schema
    )
    return locally_deduplicated_df.dropDuplicates(list(EVENT_KEY_COLUMNS)).drop(
        "received_at"
    )
