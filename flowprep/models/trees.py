"""Regression trees stored as flat arrays for vectorised traversal across rows and trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np

# Traversals run in batches small enough to fit in the CPU cache.
_TRAVERSALS_PER_BATCH = 16_000

# Number of levels to descend before filtering out rows that have reached a leaf.
_STEPS_PER_ROUND = 3

# Cost of one per-row traversal step and fixed overhead of a full-column comparison, both in elements compared.
_TESTS_PER_STEP = 30
_TEST_OVERHEAD = 30_000

# A node's rows are stored as a boolean mask at or above this fraction of all rows, and as an index array below it.
_MARKED_SHARE = 0.04


@dataclass(frozen=True)
class TreeEnsemble:
    """Additive ensemble in which tree t starts at ``roots[t]`` and adds its leaf ``value`` to class ``classes[t]``.

    A row goes to the left child if its ``feature`` is less than the node's ``threshold``, and otherwise to the right.
    Both child indices of a leaf point to the leaf itself.
    """

    roots: np.ndarray
    classes: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def planted(cls, classes: np.ndarray, threshold_type: type) -> TreeEnsemble:
        """Create an ensemble with one single-leaf tree per class."""
        roots = np.arange(len(classes))
        zeros = np.zeros(len(classes))
        children = np.column_stack([roots, roots])
        return cls(
            roots,
            classes,
            zeros.astype(int),
            zeros.astype(threshold_type),
            children,
            zeros,
            zeros,
        )

    @classmethod
    def join(cls, ensembles: Sequence[TreeEnsemble]) -> TreeEnsemble:
        """Concatenate ensembles, preserving tree order."""
        offsets = np.cumsum([0] + [ensemble.n_nodes for ensemble in ensembles[:-1]])
        shifted = [
            replace(
                ensemble,
                roots=ensemble.roots + offset,
                children=ensemble.children + offset,
            )
            for ensemble, offset in zip(ensembles, offsets, strict=True)
        ]
        return cls(
            *(
                np.concatenate([getattr(ensemble, field.name) for ensemble in shifted])
                for field in fields(cls)
            )
        )

    @property
    def n_nodes(self) -> int:
        return len(self.children)

    @cached_property
    def is_leaf(self) -> np.ndarray:
        return self.children[:, 0] == np.arange(self.n_nodes)

    @cached_property
    def tree_of(self) -> np.ndarray:
        """Index of the tree that each node belongs to."""
        tree_ids = np.zeros(self.n_nodes, dtype=int)
        tree_ids[self.roots] = np.arange(len(self.roots))
        for internal_nodes in self._inner_levels():
            tree_ids[self.children[internal_nodes]] = tree_ids[internal_nodes, None]
        return tree_ids

    @cached_property
    def depths(self) -> np.ndarray:
        """Maximum depth of each tree."""
        depths = np.zeros(len(self.roots), dtype=int)
        for depth, internal_nodes in enumerate(self._inner_levels(), start=1):
            depths[self.tree_of[internal_nodes]] = depth
        return depths

    def split(
        self,
        leaves: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        gain: np.ndarray,
    ) -> TreeEnsemble:
        """Return a new ensemble with each of ``leaves`` split into two children, appended after the existing nodes."""
        new_nodes = self.n_nodes + np.arange(2 * len(leaves))

        def extend_array(
            array: np.ndarray, split_values: np.ndarray | float
        ) -> np.ndarray:
            extended = np.concatenate([array, np.zeros(len(new_nodes), array.dtype)])
            extended[leaves] = split_values
            return extended

        children = np.concatenate(
            [self.children, np.column_stack([new_nodes, new_nodes])]
        )
        children[leaves] = new_nodes.reshape(-1, 2)
        return replace(
            self,
            feature=extend_array(self.feature, feature),
            threshold=extend_array(self.threshold, threshold),
            children=children,
            gain=extend_array(self.gain, gain),
            value=extend_array(self.value, 0.0),
        )

    def walk(
        self, columns: np.ndarray, rows: np.ndarray, trees: np.ndarray
    ) -> np.ndarray:
        """Return the leaf index for each pair of ``rows`` and ``trees``. ``columns`` has shape (n_features, n_rows)."""
        nodes = np.broadcast_to(
            self.roots[trees], np.broadcast_shapes(rows.shape, trees.shape)
        )
        return self._descend(columns, rows, nodes, self.depths[trees].max(initial=0))

    def walk_bins(self, bins: np.ndarray, rows: np.ndarray, tree: int) -> np.ndarray:
        """Like ``walk``, but for one tree over long columns of bins or values. Rows exit early on reaching a leaf."""
        nodes = self._pass_crowded_nodes(bins, rows, tree)
        pending = np.flatnonzero(~self.is_leaf.take(nodes))
        for start in range(0, len(pending), _TRAVERSALS_PER_BATCH):
            active = pending[start : start + _TRAVERSALS_PER_BATCH]
            while len(active):
                nodes[active] = reached = self._descend(
                    bins, rows.take(active), nodes.take(active), _STEPS_PER_ROUND
                )
                active = active.compress(~self.is_leaf.take(reached))
        return nodes

    def deal(
        self,
        bins: np.ndarray,
        selected_rows: np.ndarray,
        tree: int,
        node_mask: np.ndarray,
    ) -> dict[int, np.ndarray]:
        """Partition ``selected_rows`` by the leaf they reach in a tree, descending only into nodes in ``node_mask``."""
        rows_by_leaf = {}
        stack = [(self.roots.item(tree), selected_rows)]
        while stack:
            node, rows = stack.pop()
            left, right = self.children[node].tolist()
            if rows.dtype == bool and (
                left == node or np.count_nonzero(rows) < _MARKED_SHARE * len(rows)
            ):
                rows = np.flatnonzero(rows)
            if left == node:
                rows_by_leaf[node] = rows
                continue
            column = bins[self.feature[node]]
            is_mask = rows.dtype == bool
            goes_right = (column if is_mask else column.take(rows)) >= self.threshold[
                node
            ]
            for child, child_mask in ((left, ~goes_right), (right, goes_right)):
                if node_mask[child]:
                    stack.append(
                        (
                            child,
                            rows & child_mask if is_mask else rows.compress(child_mask),
                        )
                    )
        return rows_by_leaf

    def leading_to(self, nodes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the given nodes and their ancestors."""
        on_path = np.zeros(self.n_nodes, bool)
        on_path[nodes] = True
        for internal_nodes in reversed(list(self._inner_levels())):
            on_path[internal_nodes] |= on_path[self.children[internal_nodes]].any(
                axis=1
            )
        return on_path

    def leaves(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one tree at a time."""
        rows = np.arange(columns.shape[1])
        trees = np.arange(len(self.roots))
        trees_per_batch = max(1, _TRAVERSALS_PER_BATCH // len(rows))
        for start in range(0, len(trees), trees_per_batch):
            if trees_per_batch == 1:
                yield self.walk_bins(columns, rows, start)
            else:
                yield from self.walk(
                    columns, rows, trees[start : start + trees_per_batch, None]
                )

    def margins(self, matrix: np.ndarray, n_classes: int) -> np.ndarray:
        """Return the sum of leaf values per row and class, or 0 for a class without trees."""
        margins = np.zeros((n_classes, len(matrix)))
        for class_index, leaves in zip(
            self.classes, self.leaves(np.ascontiguousarray(matrix.T)), strict=True
        ):
            margins[class_index] += self.value.take(leaves)
        return np.ascontiguousarray(margins.T)

    def mean_gains(self, n_features: int) -> np.ndarray:
        """Return the mean split gain per feature."""
        used = self.feature[~self.is_leaf]
        return np.bincount(used, self.gain[~self.is_leaf], n_features) / np.bincount(
            used, None, n_features
        ).clip(1)

    def _pass_crowded_nodes(
        self, bins: np.ndarray, rows: np.ndarray, tree: int
    ) -> np.ndarray:
        """Route rows through the nodes large enough for full-column comparisons, and return the node each reaches."""
        n_rows = bins.shape[1]
        size_cutoff = (
            (n_rows + _TEST_OVERHEAD) / _TESTS_PER_STEP * n_rows / max(1, len(rows))
        )
        frontier = [self.roots.item(tree)]
        row_slots = np.zeros(n_rows, np.uint8)
        queue = [(0, np.ones(n_rows, bool), n_rows)]
        while queue and len(frontier) < 256:
            slot, in_node, node_size = queue.pop(0)
            node, new_slot = frontier[slot], len(frontier)
            if node_size > size_cutoff and not self.is_leaf[node]:
                goes_right = in_node & (
                    bins[self.feature[node]] >= self.threshold[node]
                )
                row_slots += goes_right.view(np.uint8) * (new_slot - slot)
                frontier[slot], n_right = self.children.item(node, 0), int(
                    np.count_nonzero(goes_right)
                )
                frontier.append(self.children.item(node, 1))
                queue += [
                    (slot, in_node ^ goes_right, node_size - n_right),
                    (new_slot, goes_right, n_right),
                ]
        return np.array(frontier).take(row_slots.take(rows))

    def _descend(
        self, columns: np.ndarray, rows: np.ndarray, nodes: np.ndarray, n_steps: int
    ) -> np.ndarray:
        flat_values = columns.ravel()
        n_rows = columns.shape[1]
        children = self.children.ravel()
        for _ in range(n_steps):
            goes_right = flat_values.take(
                self.feature.take(nodes) * n_rows + rows
            ) >= self.threshold.take(nodes)
            nodes = children.take(nodes + nodes + goes_right)
        return nodes

    def _inner_levels(self) -> Iterator[np.ndarray]:
        level = self.roots
        while (internal_nodes := level[~self.is_leaf[level]]).size:
            yield internal_nodes
            level = np.unique(self.children[internal_nodes])
