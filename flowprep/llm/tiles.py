"""A tiled self-join on buckets that splits skewed buckets across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from flowprep.llm.frames import materialize

# Each skewed bucket takes only a few numbers to broadcast. Above this limit, fall back to a shuffle join.
MAX_BROADCAST_BUCKETS = 1_000_000


def group_by_tile_pair(df: DataFrame, rows_per_tile: int) -> GroupedData:
    """Group rows so that any two rows in the same ``bucket`` are paired in exactly one group.

    Each bucket is hash-partitioned on its distinct ``node`` values into tiles of about ``rows_per_tile`` rows. Each
    pair of tiles forms a group, with rows flagged ``is_left`` or ``is_right``. A tile is also paired with itself, in
    which case both flags are set. Most buckets fit in a single tile, so their rows are shuffled once.
    """
    tile_counts = df.groupBy("bucket").agg(
        ceil(count("*") / rows_per_tile).cast("int").alias("n_tiles")
    )
    skewed_buckets = materialize(tile_counts.where("n_tiles > 1"), "crowded-buckets")
    if skewed_buckets.count() <= MAX_BROADCAST_BUCKETS:
        skewed_buckets = broadcast(skewed_buckets)
    n_tiles = coalesce("n_tiles", lit(1))
    replicated_df = df.join(skewed_buckets, "bucket", "left").withColumns(
        {
            "tile": pmod(F.hash("node"), n_tiles),
            "partner": explode(sequence(lit(0), n_tiles - 1)),
        }
    )
    tiled_df = replicated_df.select(
        *df.columns,
        least("tile", "partner").alias("left_tile"),
        greatest("tile", "partner").alias("right_tile"),
        (col("tile") <= col("partner")).alias("is_left"),
        (col("tile") >= col("partner")).alias("is_right"),
    )
    group_keys = ("bucket", "left_tile", "right_tile")
    return tiled_df.repartition(*group_keys).groupBy(*group_keys)
