"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007)."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from flowprep.functions.names import quoted
from flowprep.llm.arrays import flatten_lists, local_indices, batch_slices
from flowprep.llm.frames import skew_left_join, temp_column_name, materialize
from flowprep.llm.graph import (
    EDGE_SCHEMA,
    assign_component_ids,
    build_star_edges,
    union_sets,
)
from flowprep.llm.texts import Fields, with_text_fields
from flowprep.llm.tiles import group_by_tile_pair
from flowprep.runtime import ship_package

SEED = 42

# Approximate cost of shuffling one extra copy of a fingerprint, measured in comparisons.
_COMPARISONS_PER_COPY = 32
_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 20

# Tile pairs with at least this many comparisons are processed individually, in strips that fit in the CPU cache.
_LARGE_GROUP_PAIRS = 1 << 13
_PAIRS_PER_STRIP = 1 << 17


@dataclass(frozen=True)
class SimHash:
    """Matches texts whose word-shingle fingerprints are within a Hamming distance of ``max_distance``.

    The search is exact. ``tile_rows`` only limits how many fingerprints from a skewed bucket one task processes.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tile_rows: int = 4_096

    def groups(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's ``key``, ``fingerprint`` and ``component_id`` (the min key in its connected component).

        Null and blank texts have fingerprint zero and are matched normally. Grouping depends only on the text, so
        duplicate rows share a group but duplicate keys may not. ``component_id`` is null if all keys in a group are.
        """
        df = docs.select(col(quoted(key)).alias("key"), col(quoted(text)).alias("text"))
        return self._grouped(df).select(
            col("key").alias(key), col("node").alias("fingerprint"), "component_id"
        )

    def drop_duplicates(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep the row with the smallest key (nulls last) in each near-duplicate group, preserving all columns.

        Exact duplicates are reduced to one row. Ties on key and text are broken by the remaining columns.
        """
        id_col = temp_column_name()
        row_num_col = temp_column_name()
        keyed_df = docs.select(
            _build_record_key(key, text).alias("key"), col(quoted(text)).alias("text")
        )
        components = self._classes(self._fingerprints(keyed_df))
        keep_ids = components.where("first_id = component_id").select(
            col("first_id").alias(id_col)
        )
        tiebreak_cols = [
            quoted(name)
            for name in docs.columns
            if name != text and docs.columns.count(name) == 1
        ]
        dedup_window = Window.partitionBy(id_col).orderBy(
            struct(*tiebreak_cols).cast("string")
        )
        # Match the join key types, including nullability, so the join reuses the window's shuffle of the texts.
        docs_with_id = docs.withColumn(
            id_col, _build_record_key(key, text).cast(keep_ids.schema[id_col].dataType)
        )
        ranked_df = docs_with_id.withColumn(
            row_num_col, row_number().over(dedup_window)
        )
        return (
            ranked_df.where(col(row_num_col) == 1)
            .join(keep_ids, id_col)
            .drop(id_col, row_num_col)
        )

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash as a signed 64-bit integer. A bit is set if over half of the shingle hashes have it set.

        Lowercasing and whitespace splitting are ASCII-only. A text with too few words is treated as a single shingle.
        """
        words = text.lower().split()
        shingles = zip(
            *(
                itertools.islice(words, i, None)
                for i in range(min(len(words), self.shingle_words))
            )
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(SEED)
            ),
            "<u8",
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])

    def links(self, fingerprints: DataFrame, n_blocks: int | None = None) -> DataFrame:
        """Return edges over the distinct fingerprints in ``node`` that give the same components as all matching pairs.

        Candidates are bucketed by their blocks, then verified by Hamming distance. Tasks incrementally reduce the
        matches to one edge per fingerprint, so the pairs of a large group are never materialized as rows.
        """
        ship_package(fingerprints.sparkSession)
        masks = build_block_masks(
            n_blocks or choose_block_count(fingerprints.count(), self.max_distance),
            self.max_distance,
        )
        masks_df = fingerprints.select(
            "node", explode(lit(masks).cast("array<bigint>")).alias("mask")
        )
        buckets = masks_df.select(
            "node",
            xxhash64("mask", col("node").bitwiseAND(col("mask"))).alias("bucket"),
        )
        sides = (
            collect_list(when(col(f"is_{side}"), col("node"))).alias(side)
            for side in ("left", "right")
        )
        tile_pairs = group_by_tile_pair(buckets, self.tile_rows).agg(
            count("*").alias("n_rows"), *sides
        )
        return (
            tile_pairs.where("n_rows > 1")
            .select("left", "right")
            .mapInArrow(self._verify, EDGE_SCHEMA)
        )

    def link_crowd(self, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
        """Reduce the matches between two large tiles to at most one edge per fingerprint, preserving connectivity.

        Each fingerprint is first unioned with one of its matches. In a group of near duplicates this makes almost all
        other pairs redundant, so only the few that still connect two disjoint sets are enumerated.
        """
        nodes, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
        left_idx, right_idx = np.split(inverse, [len(left)])
        roots = np.arange(len(nodes), dtype=np.int32)
        step = max(1, _PAIRS_PER_STRIP // len(right))
        for start in range(0, len(left), step):
            is_match = self._are_close(left[start : start + step, None], right)
            has_match = is_match.any(axis=1)
            strip_idx = left_idx[start : start + step][has_match]
            is_match = is_match[has_match]
            roots = union_sets(roots, strip_idx, right_idx[is_match.argmax(axis=1)])
            cross_edges = np.flatnonzero(
                is_match & (roots[strip_idx, None] != roots[right_idx])
            )
            roots = union_sets(
                roots,
                strip_idx[cross_edges // len(right)],
                right_idx[cross_edges % len(right)],
            )
        return pa.record_batch({"node": nodes, "other": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

    def _fingerprints(self, df: DataFrame) -> DataFrame:
        def compute_fingerprints(texts: pa.Array) -> Fields:
            return {
                "node": np.fromiter(
                    map(self.fingerprint, texts.cast(pa.large_binary()).to_pylist()),
                    np.int64,
                )
            }

        return with_text_fields(df, "text", compute_fingerprints, "node bigint").drop(
            "text"
        )

    def _classes(self, fingerprints: DataFrame) -> DataFrame:
        """Assign a component id to each distinct fingerprint, so exact duplicates add no search cost."""
        distinct_df = fingerprints.groupBy("node").agg(
            F.min("key").alias("first_id"), count("*").alias("n_rows")
        )
        distinct_df = materialize(distinct_df, "distinct-fingerprints")
        return assign_component_ids(distinct_df, self.links(distinct_df))

    def _grouped(self, df: DataFrame) -> DataFrame:
        fingerprints = materialize(self._fingerprints(df), "fingerprints")
        components = self._classes(fingerprints).select(
            "node", "n_rows", "component_id"
        )
        return skew_left_join(
            fingerprints, materialize(components, "fingerprint-groups"), "node"
        )

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_large = np.multiply(*_get_side_sizes(batch)) >= _LARGE_GROUP_PAIRS
            yield from self._link_small_tiles(batch.filter(~is_large))
            for row in np.flatnonzero(is_large):
                yield self.link_crowd(
                    batch["left"][row].values.to_numpy(),
                    batch["right"][row].values.to_numpy(),
                )

    def _link_small_tiles(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compare small tile pairs in vectorised batches and yield edges for the matches."""
        n_left, n_right = _get_side_sizes(batch)
        for rows in batch_slices(n_left * n_right, _PAIRS_PER_BATCH):
            (left, _), (right, starts) = flatten_lists(
                batch["left"][rows]
            ), flatten_lists(batch["right"][rows])
            n_candidates = np.repeat(n_right[rows], n_left[rows])
            first = np.repeat(left, n_candidates)
            second = right[
                np.repeat(starts[:-1], n_left[rows] * n_right[rows])
                + local_indices(n_candidates)
            ]
            is_match = (first != second) & self._are_close(first, second)
            yield build_star_edges(first[is_match], second[is_match])

    def _are_close(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.bitwise_count((first ^ second).view(np.uint64)) <= self.max_distance


def build_block_masks(n_blocks: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    At most ``max_distance`` blocks can differ, so there is one mask per combination of the remaining blocks.
    """
    if not 0 <= max_distance < n_blocks <= 64:
        raise ValueError(
            "There must be more blocks than differing bits, and at most 64"
        )
    blocks = [
        sum(1 << bit for bit in range(offset, 64, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [
        sum(subset)
        for subset in itertools.combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def choose_block_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the block count with the lowest estimated cost. More blocks mean more masks but fewer collisions each."""

    def estimate_cost(n_blocks: int) -> float:
        expected_collisions = n_fingerprints / 2 ** (
            64 * (n_blocks - max_distance) / n_blocks
        )
        return math.comb(n_blocks, max_distance) * (
            _COMPARISONS_PER_COPY + expected_collisions
        )

    return min(range(max_distance + 1, 65), key=estimate_cost)


def _get_side_sizes(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        batch[side].value_lengths().to_numpy().astype(np.int64)
        for side in ("left", "right")
    ]


def _build_record_key(key: str, text: str) -> Column:
    """Build a non-null composite key that sorts by ``key`` and uses a text hash to disambiguate duplicate keys."""
    value = col(quoted(key))
    return struct(
        value.isNull().alias("unnamed"),
        value.alias("key"),
        xxhash64(quoted(text)).alias("digest"),
    )
