"""Connected components by iterative graph contraction, for edge lists too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    when,
    xxhash64,
)

from flowprep.llm.frames import skew_left_join, materialize
from flowprep.runtime import ship_package

EDGE_SCHEMA = "node bigint, other bigint"

# Maximum number of edges a task contracts at once, which bounds its memory usage.
EDGES_PER_BATCH = 250_000


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the sets of each ``(src, dst)`` index pair. ``roots`` maps every index to the smallest index in its set."""
    roots = roots.copy()
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each node to the smallest node in its component, preserving the input's connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = union_sets(
        np.arange(len(nodes)), endpoints[: len(src)], endpoints[len(src) :]
    )
    return pa.record_batch({"node": nodes, "other": nodes[roots]})


def connected_components(
    edges: DataFrame, slab_links: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each node connected to another by a ``(node, other)`` edge to its ``root``, its component's smallest node.

    Each level sorts the edges by a randomly chosen endpoint, contracts each batch of up to ``slab_links`` edges into
    stars, and connects the roots of stars that share a node. These edges form the next level, so long chains shrink
    geometrically. Sorting by both endpoints spreads a high-degree node's edges across tasks. Every level is
    materialized in the shared folder.
    """
    ship_package(edges.sparkSession)
    edges = materialize(edges.select("node", "other").where("node != other"), "links")
    components = edges.select("node", col("other").alias("root")).limit(0)
    levels = []
    while n_edges := edges.count():
        in_order = xxhash64(lit(len(levels)), "node") < xxhash64(
            lit(len(levels)), "other"
        )
        endpoints = when(in_order, array("node", "other")).otherwise(
            array("other", "node")
        )
        sorted_edges = (
            edges.select(endpoints[0].alias("node"), endpoints[1].alias("other"))
            .distinct()
            .orderBy("node", "other")
        )
        # Coalesce adjacent range partitions into full batches, as small batches leave more edges for the next level.
        batched_edges = sorted_edges.coalesce(math.ceil(n_edges / slab_links))
        contracted = batched_edges.mapInArrow(
            partial(_contract_edges, slab_links), EDGE_SCHEMA
        )
        # A node has at most one root per batch.
        level = materialize(
            contracted.groupBy("node").agg(collect_set("other").alias("roots")),
            "contraction",
        )
        levels.append(level.select("node", array_min("roots").alias("via")))
        edges = level.select(
            array_min("roots").alias("node"), explode("roots").alias("other")
        )
        edges = edges.where("node != other")
    for level in reversed(levels):
        # Both sides are reshuffled, so adaptive query execution can split partitions skewed by a common root.
        joined = level.join(components.withColumnRenamed("node", "via"), "via", "left")
        components = joined.select("node", coalesce("root", "via").alias("root"))
    return components


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in the component, to a table with one row per ``node``."""
    connected = materialize(
        connected_components(edges).join(nodes.select("node", "first_id"), "node"),
        "components",
    )
    component_ids = connected.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_rows")
    )
    labelled = nodes.join(
        skew_left_join(connected.drop("first_id"), component_ids, "root"),
        "node",
        "left",
    )
    return labelled.withColumn(
        "component_id", coalesce("component_id", "first_id")
    ).drop("root")


def _contract_edges(
    slab_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer = [batch]
        while (
            sum(map(len, buffer)) < slab_links
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
        table = pa.Table.from_batches(buffer)
        for start in range(0, len(table), slab_links):
            yield build_star_edges(
                *(
                    column.to_numpy()
                    for column in table.slice(start, slab_links).columns
                )
            )
