"""Second-order gradient-boosted trees for two or more classes, trained on all rows by histogram aggregation.

Spark's ``GBTClassifier`` has no multiclass loss or leaf regularisation, and it scans the data once per level of
every tree: 40,000 passes for 250 iterations of depth 10 over 16 classes. Here each pass covers all classes, and
iterations are pipelined: a pass starts a new iteration, grows those in progress by one level and computes leaf
values for the oldest, so the same model takes 260 passes. A tree's upper splits are therefore chosen a few
iterations early, but its leaf values are Newton steps given all earlier trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowprep.functions.vectors import map_features
from flowprep.models.base import Classifier, Learner, TrainingSet, softmax
from flowprep.models.blocks import Block, build_binned_blocks, choose_task_count
from flowprep.models.histograms import (
    HistogramPass,
    LeafRegularisation,
    TreeBuilder,
    compute_updated_margins,
)
from flowprep.models.trees import TreeEnsemble
from flowprep.operators.lottery import ticket
from flowprep.operators.quantiles import approx_feature_quantiles
from flowprep.runtime import cached, checkpoint_dataframe
from flowprep.sources import artifacts
from flowprep.sources.folders import Folder

# Iterations between margin updates and between checkpoints. The second is a multiple of the first.
MARGIN_INTERVAL = 4
CHECKPOINT_INTERVAL = 12


@dataclass(frozen=True)
class BoostedModel(Classifier):
    """Boosted trees, saved under the model name ``binary`` or ``multiclass``."""

    name: str
    trees: TreeEnsemble
    n_classes: int

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        return self.trees.margins(matrix, self.n_classes)

    def score(self, rows: DataFrame) -> DataFrame:
        return map_features(
            rows,
            lambda matrix: [softmax(self.margins(matrix))],
            "probabilities array<double>",
        )

    def importances(self, data: TrainingSet) -> np.ndarray:
        return self.trees.mean_gains(data.n_features)

    def save(self, folder: Folder) -> None:
        artifacts.save_trees(folder, self.name, self.trees)


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient boosting learner. Each tree samples ``row_share`` of the rows and ``feature_share`` of the features.

    With ``overlap`` disabled, iterations run sequentially and take one pass per level. Each feature is
    discretized into at most ``max_bins`` bins of roughly equal frequency.
    """

    name: str
    iterations: int
    max_depth: int
    row_share: float
    feature_share: float
    learning_rate: float = 0.08
    penalty: LeafRegularisation = field(default_factory=LeafRegularisation)
    overlap: bool = True
    max_bins: int = 32

    def __post_init__(self) -> None:
        if min(self.iterations, self.max_depth) < 1 or not 2 <= self.max_bins <= 256:
            raise ValueError("Need at least 1 iteration and level, and 2 to 256 bins")

    def load(self, folder: Folder) -> BoostedModel:
        n_classes = (
            2 if self.name == "binary" else len(artifacts.load_classes(folder).names)
        )
        return BoostedModel(
            self.name, artifacts.load_trees(folder, self.name), n_classes
        )

    def fit(self, data: TrainingSet) -> BoostedModel:
        edges = compute_bin_edges(data.rows, self.max_bins)
        blocks = build_binned_blocks(
            data, ticket("boost", self.seed, "row_id"), edges, data.n_classes
        )
        pending = self.saplings(data.n_classes, data.n_features)
        n_tasks = choose_task_count(data)
        queue: list[TreeBuilder] = []
        finished_trees: list[TreeEnsemble] = []
        with ExitStack() as previous_cache, ExitStack() as current_cache:
            while pending or queue:
                recent_trees: list[TreeEnsemble] = []
                blocks = (
                    blocks
                    if len(finished_trees) % CHECKPOINT_INTERVAL
                    else checkpoint_dataframe(blocks)
                )
                current_cache.enter_context(cached(blocks))
                while (pending or queue) and len(recent_trees) < MARGIN_INTERVAL:
                    if pending and (self.overlap or not queue):
                        queue.append(pending.pop(0))
                    queue, new_trees = self._advance(
                        blocks, n_tasks, recent_trees, queue
                    )
                    recent_trees += new_trees
                    # Release the previous cache only after the first pass has populated the new one from it.
                    previous_cache.close()
                previous_cache.push(current_cache.pop_all())
                blocks = _update_block_margins(blocks, recent_trees)
                finished_trees += recent_trees
        trees = TreeEnsemble.join(finished_trees)
        thresholds = np.where(
            trees.is_leaf, 0.0, edges[trees.feature, trees.threshold.astype(int) - 1]
        )
        return BoostedModel(
            self.name, replace(trees, threshold=thresholds), data.n_classes
        )

    def saplings(self, n_classes: int, n_features: int) -> list[TreeBuilder]:
        """Create one tree builder per iteration, with a root and a random feature subset for each class."""
        # With two classes, one margin can stay at 0, which reduces the softmax to a logistic function.
        trees = TreeEnsemble.planted(
            np.array([1]) if n_classes == 2 else np.arange(n_classes), np.uint8
        )
        base_mask = np.arange(n_features) < max(1, int(self.feature_share * n_features))
        feature_masks = np.tile(base_mask, (len(trees.roots), 1))
        rng = np.random.default_rng(self.seed)
        return [
            TreeBuilder(
                int(rng.integers(2**62)),
                trees,
                rng.permuted(feature_masks, axis=1),
                trees.roots,
            )
            for _ in range(self.iterations)
        ]

    def _advance(
        self,
        blocks: DataFrame,
        n_tasks: int,
        recent_trees: list[TreeEnsemble],
        queue: list[TreeBuilder],
    ) -> tuple[list[TreeBuilder], list[TreeEnsemble]]:
        """Run one pass. Return the builders grown by one level, and the oldest one's trees if they are now finished."""
        finalizing, queue = (
            (None, queue) if len(queue[0].open_nodes) else (queue[0], queue[1:])
        )
        growing = [builder for builder in queue if len(builder.open_nodes)]
        histogram_pass = HistogramPass(
            recent_trees,
            finalizing,
            growing,
            self.row_share,
            self.max_bins,
            self.penalty,
        )
        leaves, splits = histogram_pass.run(blocks, n_tasks)
        return list(self._grow(queue, splits)), (
            [self._with_leaf_values(finalizing.trees, leaves)] if finalizing else []
        )

    def _grow(
        self, queue: Sequence[TreeBuilder], splits: np.recarray
    ) -> Iterator[TreeBuilder]:
        """Apply the splits for each builder's open nodes. A child node is open if it can be split further."""
        offset = 0
        for builder in queue:
            node_splits = splits[
                (splits.node >= offset)
                & (splits.node < offset + len(builder.open_nodes))
            ]
            trees = builder.trees.split(
                builder.open_nodes[node_splits.node - offset],
                node_splits.feature,
                node_splits.bin,
                node_splits.gain,
            )
            offset += len(builder.open_nodes)
            hessians = np.column_stack(
                [
                    node_splits.left_hessian,
                    node_splits.hessian - node_splits.left_hessian,
                ]
            ).ravel()
            is_open = (hessians >= 2 * self.penalty.min_hessian) & (
                trees.depths.max() < self.max_depth
            )
            yield builder._replace(
                trees=trees, open_nodes=builder.trees.n_nodes + np.flatnonzero(is_open)
            )

    def _with_leaf_values(
        self, trees: TreeEnsemble, leaves: np.recarray
    ) -> TreeEnsemble:
        values = np.zeros(trees.n_nodes)
        values[leaves.node] = self.learning_rate * self.penalty.leaf_value(
            leaves.gradient, leaves.hessian
        )
        return replace(trees, value=values)


def compute_bin_edges(rows: DataFrame, n_bins: int) -> np.ndarray:
    """Return each feature's ascending edges for roughly equal-frequency bins, padded with infinity.

    A value that spans many quantiles gets a single bin, leaving the remaining bins for other values. Edges are
    midpoints between quantiles, so floating-point noise in a frequent value doesn't change its bin.
    """
    feature_quantiles = sorted(
        approx_feature_quantiles(rows, np.linspace(0, 1, 256)).collect()
    )
    edges = np.full((len(feature_quantiles), n_bins - 1), np.inf)
    for feature_index, quantiles in feature_quantiles:
        values = np.unique(quantiles)
        n_edges = min(len(values), n_bins) - 1
        upper_indices = np.arange(1, n_edges + 1) * len(values) // (n_edges + 1)
        edges[feature_index, :n_edges] = (
            values[upper_indices - 1] + values[upper_indices]
        ) / 2
    return edges


def _update_block_margins(
    blocks: DataFrame, recent_trees: Sequence[TreeEnsemble]
) -> DataFrame:
    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if block := Block.join(batches):
            yield from block._replace(
                margins=compute_updated_margins(block, recent_trees)
            ).as_rows()

    return blocks.mapInArrow(update_partition, blocks.schema)
