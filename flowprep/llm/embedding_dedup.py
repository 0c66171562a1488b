"""Near-duplicate vector detection using query-aware LSH with collision counting (Huang et al., 2015).

Unit vectors are projected onto many random directions and sorted along each. Two vectors collide on a projection if
one falls in the window centred on the other. Pairs with enough collisions become candidates, and are linked only
after their cosine similarity is verified.

A window contains a fixed fraction of all vectors, so counting over a whole table would take quadratic time. The
search therefore runs per cell (LSH bucket) in several divisions (random hyperplane partitionings of the space). The
number of divisions and the collision threshold are calibrated together.

Only a sketch of a few dozen bytes is shuffled to each of a vector's cells. The full vector is shuffled only to the
cells where the sketches yield a new candidate for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    first,
    forall,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from flowprep.functions.names import quoted
from flowprep.functions.vectors import as_arrow, as_matrix
from flowprep.llm.frames import skew_left_join, materialize
from flowprep.llm.graph import EDGE_SCHEMA, assign_component_ids, union_sets
from flowprep.llm.tiles import group_by_tile_pair
from flowprep.runtime import ship_package

# Number of queries per block when counting collisions, chosen so that the counts fit in the CPU cache.
_STRIP_SIZE = 64

# Quantization step. Projections of unit vectors have a standard deviation of 1, so 256 steps cover nearly all values.
_STEP = 1 / 32

# Query indices, target indices and a boolean mask over their pairs.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CollisionCountingLSH:
    """Groups near-duplicate vectors by cosine similarity.

    A pair at ``min_cosine`` is linked with probability ``recall``, and more similar pairs with higher probability.
    Pairs below the threshold are never linked.

    The window half-width is ``window`` times the distance of a pair at the threshold. Cells average at most
    ``cell_rows`` distinct vectors. A cell over twice that size is split across tasks without missing any pairs.
    """

    min_cosine: float = 0.95
    recall: float = 0.999
    n_projections: int = 32
    window: float = 2.0
    cell_rows: int = 2_048
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")

    def groups(
        self, df: DataFrame, key_col: str = "vec_id", vector_col: str = "embedding"
    ) -> DataFrame:
        """Return each input row's key, ``n_links``, ``component_id`` (the smallest key in its component) and ``kept``.

        Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are
        vectors of different dimensions. Duplicate rows are linked to each other. Rows with a null key are linked
        as usual but never marked as ``kept``.
        """
        vectors_df = df.select(
            col(quoted(key_col)).alias("key"), col(quoted(vector_col)).alias("vector")
        )
        vectors_df = vectors_df.withColumn("digest", _hash_vector(col("vector")))
        agg_exprs = (
            F.min("key").alias("first_id"),
            count("*").alias("n_rows"),
            first("vector").alias("vector"),
        )
        distinct_df = (
            vectors_df.where(col("digest").isNotNull())
            .groupBy("digest")
            .agg(*agg_exprs)
        )
        distinct_df = materialize(
            distinct_df.withColumn("node", monotonically_increasing_id()),
            "distinct-vectors",
        )

        edges_df = materialize(self._search(distinct_df), "vector-links")
        match_counts_df = edges_df.groupBy("node").agg(F.sum("n_near").alias("n_near"))
        components_df = assign_component_ids(distinct_df.drop("vector"), edges_df).join(
            match_counts_df, "node", "left"
        )
        n_links = (coalesce("n_near", lit(0)) + col("n_rows") - 1).alias("n_links")
        components_df = materialize(
            components_df.select("digest", "n_rows", n_links, "component_id"),
            "vector-groups",
        )

        component_id = coalesce("component_id", "key")
        return skew_left_join(
            vectors_df.drop("vector"), components_df, "digest"
        ).select(
            col("key").alias(key_col),
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            coalesce(col("key") == component_id, lit(False)).alias("kept"),
        )

    @property
    def reach(self) -> float:
        """Half-width of the collision window."""
        return self.window * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def min_collisions(self) -> int:
        """Highest collision threshold that uses at most half the false-negative budget for a pair at ``min_cosine``."""
        n = self.n_projections
        p_collision = math.erf(self.window / math.sqrt(2))
        cdf = np.cumsum(
            [
                math.comb(n, k) * p_collision**k * (1 - p_collision) ** (n - k)
                for k in range(n)
            ]
        )
        return int(np.sum(cdf <= (1 - self.recall) / 2))

    def divisions(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of divisions and hyperplanes per division for the other half of the false-negative budget."""
        n_planes = math.ceil(math.log2(max(1, n_vectors / self.cell_rows)))
        p_separated = 1 - (1 - math.acos(self.min_cosine) / math.pi) ** n_planes
        return (
            math.ceil(math.log((1 - self.recall) / 2, p_separated))
            if p_separated
            else 1
        ), n_planes

    def positions(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors onto the random directions and quantize the results to int8."""
        projections = (
            unit_vectors
            @ self._directions(0, self.n_projections, unit_vectors.shape[1]).T
        )
        return np.floor(projections / _STEP).clip(-128, 127).astype(np.int8)

    def collisions(
        self, queries: np.ndarray, targets: np.ndarray, same: bool
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield blocks of the collision count matrix as ``(query_start, target_start, counts)``.

        Queries and targets are quantized projections from ``positions``. Windows are rounded outwards, so quantization
        loses no collisions. For a self-join (``same``), targets before a block's first query are skipped.
        """
        centres = queries.T.astype(np.int32)
        positions = targets.T
        radius = math.ceil(self.reach / _STEP)
        rank_dtype = np.min_scalar_type(len(targets))
        order = positions.argsort(axis=1, kind="stable")
        ranks = np.empty(positions.shape, rank_dtype)
        np.put_along_axis(ranks, order, np.arange(len(targets)), axis=1)
        # For each projection, the number of targets below each quantized value, followed by the total.
        cum_counts = [
            np.searchsorted(proj[indices], np.arange(-128, 129))
            for proj, indices in zip(positions, order)
        ]
        cum_counts = np.array(cum_counts, rank_dtype)
        starts = np.take_along_axis(
            cum_counts, (centres + 128 - radius).clip(0, 256), axis=1
        )
        widths = (
            np.take_along_axis(
                cum_counts, (centres + 129 + radius).clip(0, 256), axis=1
            )
            - starts
        )
        for query_start in range(0, len(queries), _STRIP_SIZE):
            block = slice(query_start, query_start + _STRIP_SIZE)
            target_start = query_start if same else 0
            counts = np.zeros(
                (len(queries[block]), len(targets) - target_start),
                np.min_scalar_type(self.n_projections),
            )
            for rank, start, width in zip(
                ranks[:, target_start:], starts[:, block, None], widths[:, block, None]
            ):
                # Unsigned subtraction wraps ranks below the window start to values beyond the window width.
                counts += (rank - start < width).view(np.uint8)
            yield query_start, target_start, counts

    def shortlist(self, distinct_df: DataFrame) -> DataFrame:
        """Return the distinct vectors that have candidates, with their sketches and the ``divisions`` to search.

        Cells are searched using only the sketches, so the cost is independent of the vector dimension.
        """
        sketches_df = materialize(self._sketches(distinct_df), "vector-sketches")

        def prefilter(tiles: pa.Table) -> pa.Table:
            has_candidate = np.zeros(len(tiles), bool)
            for queries, targets, _ in self._candidates(_to_record_batch(tiles)):
                has_candidate[queries] = has_candidate[targets] = True
            return tiles.select(["node", "division"]).filter(has_candidate)

        candidates_df = group_by_tile_pair(
            _assign_buckets(sketches_df), 2 * self.cell_rows
        ).applyInArrow(prefilter, "node bigint, division int")
        divisions_df = candidates_df.groupBy("node").agg(
            collect_set("division").alias("divisions")
        )
        return sketches_df.join(divisions_df, "node").join(
            distinct_df.select("node", "n_rows", "vector"), "node"
        )

    def _sketches(self, distinct_df: DataFrame) -> DataFrame:
        """Compute a sketch per ``node``: its vector ``length``, ``positions`` and ``cells`` (one per division)."""
        ship_package(distinct_df.sparkSession)
        n_divisions, n_planes = self.divisions(distinct_df.count())

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                dims = batch["length"].to_numpy()
                for dim in np.unique(dims):
                    group = batch.filter(dims == dim)
                    unit_vectors = _normalize_vectors(group["vector"])
                    sign_bits = (
                        unit_vectors
                        @ self._directions(1, n_divisions * n_planes, dim).T
                        > 0
                    )
                    cells = sign_bits.reshape(
                        len(unit_vectors), n_divisions, n_planes
                    ) @ 2 ** np.arange(n_planes)
                    group = group.drop_columns("vector").append_column(
                        "positions", as_arrow(self.positions(unit_vectors))
                    )
                    yield group.append_column("cells", as_arrow(cells.astype(np.int32)))

        vectors_df = distinct_df.select(
            "node", size("vector").alias("length"), "vector"
        )
        return vectors_df.mapInArrow(
            compute_sketches,
            "node bigint, length int, positions array<tinyint>, cells array<int>",
        )

    def _search(self, distinct_df: DataFrame) -> DataFrame:
        def find_edges(tiles: pa.Table) -> pa.Table:
            return self._link(_to_record_batch(tiles))

        bucketed_df = _assign_buckets(
            materialize(self.shortlist(distinct_df), "vector-shortlist")
        )
        candidates_df = bucketed_df.where(
            array_contains("divisions", col("division"))
        ).drop("divisions")
        return group_by_tile_pair(candidates_df, 2 * self.cell_rows).applyInArrow(
            find_edges, f"{EDGE_SCHEMA}, n_near bigint"
        )

    def _candidates(self, tiles: pa.RecordBatch) -> Iterator[Block]:
        """Yield a tile pair's candidates: pairs with enough collisions and no shared cell in an earlier division."""
        positions = as_matrix(tiles["positions"])
        earlier_cells = as_matrix(tiles["earlier_cells"])
        left, right = (
            np.flatnonzero(tiles[side].to_numpy(zero_copy_only=False))
            for side in ("is_left", "is_right")
        )
        is_self_join = np.array_equal(left, right)
        min_collisions = self.min_collisions
        for query_start, target_start, counts in self.collisions(
            positions[left], positions[right], is_self_join
        ):
            mask = (
                np.triu(counts >= min_collisions, 1)
                if is_self_join
                else counts >= min_collisions
            )
            queries, targets, mask = _prune_block(
                left[query_start : query_start + len(counts)],
                right[target_start:],
                mask,
            )
            for cells in earlier_cells.T:
                if not len(queries):
                    break
                unseen_mask = mask & (cells[queries, None] != cells[targets])
                queries, targets, mask = _prune_block(queries, targets, unseen_mask)
            if len(queries):
                yield queries, targets, mask

    def _link(self, tiles: pa.RecordBatch) -> pa.Table:
        """For each matched vector in a tile pair, return its matching row count and an edge to its union-find root."""
        unit_vectors = _normalize_vectors(tiles["vector"])
        nodes = tiles["node"].to_numpy()
        n_rows = tiles["n_rows"].to_numpy()
        roots = np.arange(len(tiles))
        n_near = np.zeros(len(tiles), np.int64)
        for queries, targets, mask in self._candidates(tiles):
            is_match = mask & (
                unit_vectors[queries] @ unit_vectors[targets].T >= self.min_cosine
            )
            n_near[queries] += is_match @ n_rows[targets]
            n_near[targets] += n_rows[queries] @ is_match
            rows, columns = np.nonzero(
                is_match & (roots[queries, None] != roots[targets])
            )
            roots = union_sets(roots, queries[rows], targets[columns])
        return pa.table(
            {"node": nodes, "other": nodes[roots], "n_near": n_near}
        ).filter(n_near > 0)

    def _directions(self, stream_id: int, n_directions: int, dim: int) -> np.ndarray:
        """Generate seeded Gaussian directions. Every task gets the same values, so no broadcast is needed."""
        return np.random.default_rng([self.seed, stream_id, dim]).standard_normal(
            (n_directions, dim)
        )


def _assign_buckets(sketches_df: DataFrame) -> DataFrame:
    """Explode to one row per ``division``, adding the ``bucket`` key for its cell and its ``earlier_cells``."""
    exploded_df = sketches_df.select("*", posexplode("cells").alias("division", "cell"))
    new_cols = {
        "earlier_cells": F.slice("cells", 1, col("division")),
        "bucket": struct("division", "cell", "length"),
    }
    return exploded_df.withColumns(new_cols).drop("cells", "cell", "length")


def _prune_block(queries: np.ndarray, targets: np.ndarray, mask: np.ndarray) -> Block:
    """Drop the queries and targets that have no pair set in ``mask``."""
    row_mask = mask.any(axis=1)
    column_mask = mask.any(axis=0)
    return (
        queries[row_mask],
        targets[column_mask],
        mask[row_mask].compress(column_mask, axis=1),
    )


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return table.combine_chunks().to_batches()[0]


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = as_matrix(vectors).astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow and underflow when computing the norm.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if the vector cannot be normalized."""
    # NaN sorts above infinity, so checking the min and max detects any non-finite element.
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    is_valid = (max_abs > 0) & (max_abs < math.inf) & forall(vector, isnotnull)
    return when(
        is_valid,
        struct(xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")),
    )
