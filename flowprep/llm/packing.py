"""Pack documents into training sequences with the sum-of-squares bin packing algorithm (Csirik et al., 2006)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from flowprep.functions.names import quoted
from flowprep.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    local_indices,
)
from flowprep.llm.frames import temp_column_name, materialize
from flowprep.llm.texts import sanitize_text
from flowprep.llm.tokenizing import DocumentTokenizer
from flowprep.runtime import ship_package

# Each item's bin index and its offset within that bin.
Layout = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of up to ``capacity`` tokens, splitting only documents that exceed it.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, which are packed in parallel. Each shard
    has the same length distribution as the full dataset, so sharding wastes only about one sequence per shard.
    """

    capacity: int = 4_096
    shard_pieces: int = 25_000

    def pack(
        self,
        docs: DataFrame,
        tokenizer: DocumentTokenizer,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Tokenize and pack documents into one row per sequence. See ``assemble_sequences`` for the schema."""
        return assemble_sequences(
            self.place(self.cut(docs, tokenizer, key, text), key), key
        )

    def cut(
        self,
        docs: DataFrame,
        tokenizer: DocumentTokenizer,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

        Returns one row per piece: ``key``, ``piece``, ``start``, ``length`` and ``ids`` as little-endian 32-bit
        integers. A null or empty text yields one piece containing the end token ID. Every input row is treated as a
        separate document, regardless of its key.
        """
        ship_package(docs.sparkSession)

        def split_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, ids, offsets in tokenizer.encode(batches):
                n_tokens = np.diff(offsets)
                n_pieces = -(-n_tokens // self.capacity)
                doc_indices = parent_indices(n_pieces)
                piece_indices = local_indices(n_pieces)
                starts = piece_indices * self.capacity
                lengths = np.minimum(self.capacity, n_tokens[doc_indices] - starts)
                binary_ids = to_binary_array(ids, sizes_to_offsets(lengths)).cast(
                    pa.binary()
                )
                columns = [
                    chunk["key"].take(doc_indices),
                    piece_indices.astype(np.int32),
                    starts,
                    lengths,
                    binary_ids,
                ]
                yield pa.record_batch(columns, schema.names)

        input_df = docs.select(
            col(quoted(key)).alias("key"), sanitize_text(text).alias("text")
        )
        piece_fields = StructType.fromDDL(
            "piece int, start bigint, length bigint, ids binary"
        )
        schema = StructType([input_df.schema["key"], *piece_fields])
        return input_df.mapInArrow(split_documents, schema).withColumnRenamed(
            "key", key
        )

    def place(self, pieces: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add ``sequence_id`` and ``offset`` to rows with ``key``, ``piece`` and a ``length`` from 1 to ``capacity``.

        Pieces are packed by descending length, with ties broken by key and piece, so the layout doesn't depend on the
        partitioning. Duplicate rows are placed separately. Other columns don't affect the packing.
        """
        row_id_col = temp_column_name()
        pieces = materialize(
            pieces.drop("sequence_id", "offset").withColumn(
                row_id_col, monotonically_increasing_id()
            ),
            "pieces",
        )
        n_shards = max(1, math.ceil(pieces.count() / self.shard_pieces))

        def pack_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by(
                [("length", "descending"), ("key", "ascending"), ("piece", "ascending")]
            )
            bins, offsets = pack_lengths(shard["length"].to_numpy(), self.capacity)
            sequence_ids = bins * n_shards + shard["shard"].to_numpy()
            return pa.table(
                {
                    row_id_col: shard[row_id_col],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

        sizes = pieces.select(
            row_id_col, col(quoted(key)).alias("key"), "piece", "length"
        )
        shards = self._dealt(sizes, row_id_col, n_shards).groupBy("shard")
        placements = shards.applyInArrow(
            pack_shard, f"{row_id_col} bigint, sequence_id bigint, offset bigint"
        )
        return pieces.join(materialize(placements, "placements"), row_id_col).drop(
            row_id_col
        )

    def _dealt(self, sizes: DataFrame, row_id_col: str, n_shards: int) -> DataFrame:
        """Assign a ``shard`` by hash. Pieces with enough duplicates to overflow a shard are hashed by row ID."""
        hashed = sizes.withColumn("hash", xxhash64("key", "piece", "length"))
        # Safe to broadcast: there can't be more hot keys than shards.
        hot_keys = (
            hashed.groupBy("hash").count().where(col("count") > self.shard_pieces)
        )
        shard_key = when(col("count").isNull(), col("hash")).otherwise(
            xxhash64(row_id_col)
        )
        joined = hashed.join(broadcast(hot_keys), "hash", "left")
        return joined.select(
            *sizes.columns, pmod(shard_key, lit(n_shards)).alias("shard")
        )


def assemble_sequences(pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """Aggregate placed pieces, in offset order, into ``sequence_id``, ``n_tokens``, ``ids`` and ``documents``."""
    origin = struct(quoted(key), "piece", "offset", "length").alias("origin")
    parts = sort_array(collect_list(struct("offset", origin, "ids")))
    aggregated = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return aggregated.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        col("parts.origin").alias("documents"),
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> Layout:
    """Run ``pack_sum_of_squares`` with and without ``thrifty``, and return the layout with fewer bins after repacking.

    Ties go to the standard variant, which opens bins early to keep gaps available for later items. That helps when a
    few lengths fit together exactly, but wastes space when no short items follow to fill the gaps.
    """
    layouts = (
        _repack_partial_bins(
            lengths, capacity, *pack_sum_of_squares(lengths, capacity, thrifty)
        )
        for thrifty in (False, True)
    )
    return min(layouts, key=lambda layout: layout[0].max(initial=-1))


def _repack_partial_bins(
    lengths: np.ndarray, capacity: int, bins: np.ndarray, offsets: np.ndarray
) -> Layout:
    """Repack partially filled bins with ``thrifty=True`` until the bin count stops decreasing."""
    while True:
        in_partial_bin = np.bincount(bins, lengths)[bins] < capacity
        partial_bins = np.unique(bins[in_partial_bin])
        new_bins, new_offsets = pack_sum_of_squares(
            lengths[in_partial_bin], capacity, thrifty=True
        )
        if new_bins.max(initial=-1) + 1 >= len(partial_bins):
            return bins, offsets
        bins[in_partial_bin], offsets[in_partial_bin] = (
            partial_bins[new_bins],
            new_offsets,
        )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, thrifty: bool = False
) -> Layout:
    """Pack items into bins and return each item's bin index and offset.

    Each item is placed to minimise the sum, over all gaps (remaining capacities), of the squared number of open bins
    with that gap. Full bins are excluded. Ties go to the tightest fit, with a new bin considered last. If ``thrifty``
    is set, a new bin is opened only when no open bin has room.
    """
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    # Change in the objective from removing or adding a bin at each gap size. New bins start with a gap of ``capacity``.
    infeasible_cost = 1 << 30
    remove_cost = np.full(capacity + 1, infeasible_cost, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity], add_cost[0] = infeasible_cost // 2 if thrifty else 0, 0
    open_bins: dict[int, list[int]] = defaultdict(list)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    n_bins = 0
    for item, length in enumerate(lengths.tolist()):
        new_gap = int((remove_cost[length:] + add_cost[:-length]).argmin())
        gap = new_gap + length
        if gap == capacity:
            open_bins[gap].append(n_bins)
            n_bins += 1
        open_bins[new_gap].append(open_bins[gap].pop())
        bins[item], offsets[item] = open_bins[new_gap][-1], capacity - gap
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(open_bins[changed_gap])
            remove_cost[changed_gap], add_cost[changed_gap] = (
                1 - 2 * count if count else infeasible_cost
            ), 1 + 2 * count
    return bins, offsets
