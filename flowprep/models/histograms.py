"""One boosting pass as one query: tasks sum gradients by node, feature and bin, and a shuffle unites the sums.

Only the best split of each node and the sums of each leaf are collected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowprep.models.base import softmax
from flowprep.models.blocks import Block, search_histograms
from flowprep.models.trees import TreeEnsemble

# Sums are whole multiples of this unit, so the model doesn't depend on the order in which they arrive.
_FIXED_POINT_UNIT = 2.0**-28

_MIN_GAIN = 1e-6

# Stands in for the key of the leaves' sums, and for the feature in the rows that report them.
_LEAF = -1

# The histograms of so many nodes are shuffled and searched together.
_NODES_PER_KEY = 8

_SPLIT_SCHEMA = "node bigint, feature bigint, bin bigint, gain double, left_hessian double, gradient double, hessian double"


@dataclass(frozen=True)
class LeafRegularisation:
    """The regularisation of a leaf (Chen and Guestrin, 2016)."""

    l2: float = 1.0
    l1: float = 0.0
    min_hessian: float = 1.0

    def leaf_value(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """The Newton step of a leaf with these sums."""
        return -self._shrunk(gradient) / (hessian + self.l2)

    def loss_drop(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Twice the loss that this step removes."""
        return self._shrunk(gradient) ** 2 / (hessian + self.l2)

    def _shrunk(self, gradient: np.ndarray) -> np.ndarray:
        return gradient - gradient.clip(-self.l1, self.l1) if self.l1 else gradient


class TreeBuilder(NamedTuple):
    """The trees of one iteration, one per class, while they grow. Their thresholds are still bin numbers."""

    seed: int
    trees: TreeEnsemble
    allowed_features: np.ndarray
    open_nodes: np.ndarray

    def sample(self, keys: np.ndarray, share: float) -> np.ndarray:
        """The places of the rows that these trees learn from, which depend only on the rows' random keys."""
        multiplier = (
            np.random.default_rng(self.seed).integers(2**64, dtype=np.uint64) | 1
        )
        return np.flatnonzero(
            (keys.view(np.uint64) * multiplier >> 11) * 2.0**-53 < share
        )


@dataclass(frozen=True)
class HistogramPass:
    """Finds the sums per leaf of the ``closing`` trees and the splits of the open nodes of the ``growing`` ones.

    Open nodes are numbered through all growing trees. The ``recent`` trees are finished but not yet in the margins.
    """

    recent: Sequence[TreeEnsemble]
    closing: TreeBuilder | None
    growing: Sequence[TreeBuilder]
    row_share: float
    n_bins: int
    penalty: LeafRegularisation

    def run(self, blocks: DataFrame, n_tasks: int) -> tuple[np.recarray, np.recarray]:
        """The leaves' sums and each node's best split, in node order."""
        n_allowed = int((self.closing or self.growing[0]).allowed_features[0].sum())
        search = partial(_search, self.penalty, n_allowed, self.n_bins)
        found = search_histograms(
            blocks, self._summarise, search, _SPLIT_SCHEMA, n_tasks
        ).sort_by("node")
        found = np.rec.fromarrays(
            [column.to_numpy() for column in found.columns], names=found.column_names
        )
        splits = found[found.feature != _LEAF]
        if len(splits):
            # The search counts only the features that a node's tree may use.
            allowed = np.concatenate(
                [
                    own.allowed_features[own.trees.tree_of[own.open_nodes]]
                    for own in self.growing
                ]
            )
            features = np.nonzero(allowed[splits.node])[1].reshape(
                len(splits), n_allowed
            )
            splits.feature = features[np.arange(len(splits)), splits.feature]
        return found[found.feature == _LEAF], splits

    def _summarise(self, block: Block) -> Iterator[tuple[int, np.ndarray]]:
        """The sums of a task's rows per leaf, and their histograms under the number of the first node in each."""
        terms = _compute_gradients_and_hessians(
            block, self.recent, (self.closing or self.growing[0]).trees.classes
        )
        if self.closing:
            trees = self.closing.trees
            sample = self.closing.sample(block.keys, self.row_share)
            sums = np.zeros(trees.n_nodes, complex)
            for tree, own_terms in enumerate(terms):
                np.add.at(
                    sums,
                    trees.walk_bins(block.bins, sample, tree),
                    own_terms.take(sample),
                )
            yield _LEAF, sums.view(float)
        yield from self._open_histograms(block, terms)

    def _open_histograms(
        self, block: Block, terms: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Each tree deals the rows into groups: its open nodes, from 1, and group 0 for all other rows.

        The largest group is never read. Its sums are what the others leave of the sums over all rows, which the
        growing trees of a class share. Being whole numbers, they are the same as if it had been read.
        """
        first, n_rows = 0, len(block.keys)

        @cache
        def overall(tree: int) -> np.ndarray:
            return self._histograms(
                block.bins, np.arange(n_rows), np.zeros(n_rows, int), terms[tree], 1
            )[:, 0]

        for sapling in self.growing:
            trees = sapling.trees
            sample = sapling.sample(block.keys, self.row_share)
            owners = trees.tree_of[sapling.open_nodes]
            numbers = np.zeros(trees.n_nodes, int)
            groups = np.zeros(n_rows, int)
            numbers[sapling.open_nodes] = (
                1 + np.arange(len(owners)) - np.searchsorted(owners, owners)
            )
            for tree, n_open in zip(*np.unique(owners, return_counts=True)):
                groups[sample] = numbers.take(trees.walk_bins(block.bins, sample, tree))
                savings = np.bincount(groups)
                # Leaving out group 0 also saves this tree's share of the sums over all rows.
                savings[0] += n_rows // len(self.growing)
                members = np.flatnonzero(groups != (skipped := savings.argmax()))
                features = np.flatnonzero(sapling.allowed_features[tree])
                columns = [block.bins[feature] for feature in features]
                sums = self._histograms(
                    columns,
                    members,
                    groups.take(members),
                    terms[tree].take(members),
                    1 + n_open,
                )
                if skipped:
                    sums[:, skipped] = overall(tree)[features] - sums.sum(axis=1)
                for node in range(0, n_open, _NODES_PER_KEY):
                    yield first + node, sums[
                        :, 1 + node : 1 + node + _NODES_PER_KEY
                    ].view(float)
                first += n_open

    def _histograms(
        self,
        columns: Sequence[np.ndarray],
        members: np.ndarray,
        nodes: np.ndarray,
        terms: np.ndarray,
        n_nodes: int,
    ) -> np.ndarray:
        """The sums of the members' terms by column, node and bin."""
        n_bins = self.n_bins
        sums = np.zeros((len(columns), n_nodes, n_bins), complex)
        # Where members outnumber the cells of a table over two columns, filling that table serves both at once.
        n_paired = (
            len(columns) // 2 * 2 if len(members) > 2 * n_nodes * n_bins**2 else 0
        )
        starts = nodes * n_bins**2
        for place in range(0, n_paired, 2):
            table = np.zeros((n_nodes, n_bins, n_bins), complex)
            pairs = columns[place] * np.uint16(n_bins)
            np.add.at(
                table.ravel(),
                starts + (pairs + columns[place + 1]).take(members),
                terms,
            )
            sums[place], sums[place + 1] = table.sum(axis=2), table.sum(axis=1)
        starts = nodes * n_bins
        for place in range(n_paired, len(columns)):
            np.add.at(sums[place].ravel(), starts + columns[place].take(members), terms)
        return sums


def compute_updated_margins(block: Block, recent: Sequence[TreeEnsemble]) -> np.ndarray:
    """The block's margins with the leaf values of more trees added."""
    margins = block.margins.copy()
    rows = np.arange(len(block.keys))
    for trees in recent:
        for tree, index in enumerate(trees.classes):
            margins[index] += trees.value.take(trees.walk_bins(block.bins, rows, tree))
    return margins


def _compute_gradients_and_hessians(
    block: Block, recent: Sequence[TreeEnsemble], classes: np.ndarray
) -> np.ndarray:
    """By class and row, the log loss's gradient and Hessian in units, as one complex number that sums both at once."""
    margins = compute_updated_margins(block, recent)
    # Rows of just two margins are too short to be reduced one by one.
    chance = (
        softmax(margins, axis=0)
        if len(margins) == 2
        else softmax(np.ascontiguousarray(margins.T)).T
    )
    terms = np.empty((len(classes), len(block.keys)), complex)
    for own, index in zip(terms, classes):
        share = chance[index].copy()
        own.real = np.rint((share - (block.labels == index)) / _FIXED_POINT_UNIT)
        # Trees of several classes step at once, so each must assume twice the curvature.
        own.imag = np.rint(
            share * (1 - share) * min(len(classes), 2) / _FIXED_POINT_UNIT
        )
    return terms


def _search(
    penalty: LeafRegularisation,
    n_features: int,
    n_bins: int,
    first: int,
    sums: np.ndarray,
) -> pa.RecordBatch:
    """Pass on the sums of leaves, or find the best worthwhile split of each node; ties go to the lowest feature."""
    names = ["node", "feature", "bin", "gain", "left_hessian", "gradient", "hessian"]
    if first == _LEAF:
        nodes = np.arange(len(sums) // 2)
        blanks = [
            np.full_like(nodes, _LEAF),
            np.zeros_like(nodes),
            *np.zeros((2, len(nodes))),
        ]
        return pa.record_batch(
            [
                nodes,
                *blanks,
                sums[::2] * _FIXED_POINT_UNIT,
                sums[1::2] * _FIXED_POINT_UNIT,
            ],
            names,
        )

    left = (
        sums.reshape(n_features, -1, n_bins, 2).T.astype(float, order="C")
        * _FIXED_POINT_UNIT
    )
    for place in range(1, n_bins):
        left[:, place] += left[:, place - 1]
    whole = left[:, -1:]
    right = whole - left
    gains = (
        penalty.loss_drop(*left) + penalty.loss_drop(*right) - penalty.loss_drop(*whole)
    )
    gains *= np.minimum(left[1], right[1]) >= penalty.min_hessian
    best = np.fmax(gains.max(axis=0), 0)
    nodes = np.flatnonzero(best.max(axis=1) > _MIN_GAIN)
    features = best[nodes].argmax(axis=1)
    each = np.arange(len(nodes))
    left = left[:, :, nodes, features]
    last_left = gains[:, nodes, features].argmax(axis=0)
    # The border goes into the middle of any empty bins between the two sides.
    n_alike = (left == left[:, last_left, each][:, None]).all(axis=0).sum(axis=0)
    split = [
        first + nodes,
        features,
        last_left + (n_alike + 1) // 2,
        best[nodes, features],
    ]
    return pa.record_batch(
        [*split, left[1, last_left, each], left[0, -1], left[1, -1]], names
    )
