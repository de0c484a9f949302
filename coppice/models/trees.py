"""Array-based decision trees and their vectorised evaluation over a block of rows."""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPLITS_PER_BYTE = 8
_LEVELS_AT_A_TIME = 4
_MAX_UINT8_NODES = 256
# Below this row count, the overhead of one NumPy call per split outweighs the speedup.
_MIN_ROWS_FOR_SELECTION = 2048
# Ensembles with more nodes than this are stored and serialised in packed form.
_LARGE_ENSEMBLE_NODES = 100_000


class Tree(NamedTuple):
    """A decision tree as parallel arrays with one entry per node, root first.

    A row goes left if its feature value is at most the threshold. ``leaf`` holds one score per
    class. The four split arrays are undefined at leaf nodes.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    is_leaf: np.ndarray
    leaf: np.ndarray

    @staticmethod
    def concatenate(trees: Sequence[Tree], n_classes: int) -> Tree:
        """Concatenate the node arrays of several trees."""
        no_indices = np.zeros(0, np.int32)
        empty_tree = Tree(
            no_indices,
            np.zeros(0),
            no_indices,
            no_indices,
            np.zeros(0, bool),
            np.zeros((0, n_classes)),
        )
        return Tree(*map(np.concatenate, zip(empty_tree, *trees)))

    def split(self, node_counts: np.ndarray) -> Ensemble:
        """Split into separate trees, given each tree's node count. Inverse of ``concatenate``."""
        spans = [
            slice(end - size, end)
            for end, size in zip(np.cumsum(node_counts), node_counts)
        ]
        return Ensemble(Tree(*(array[span] for array in self)) for span in spans)

    def pack(self) -> bytes:
        """Serialise to a few bytes per node by dropping unused fields and compressing the rest."""
        split_arrays = [array[~self.is_leaf] for array in self[:4]]
        arrays = [self.is_leaf, *split_arrays, self.leaf[self.is_leaf]]
        buffer = io.BytesIO()
        np.savez(buffer, *arrays)
        return buffer.tell().to_bytes(8) + pa.compress(
            buffer.getvalue(), "zstd", asbytes=True
        )

    @staticmethod
    def unpack(packed: bytes) -> Tree:
        content = pa.decompress(
            packed[8:], int.from_bytes(packed[:8]), "zstd", asbytes=True
        )
        is_leaf, *split_arrays, leaf_scores = np.load(io.BytesIO(content)).values()

        def scatter(mask: np.ndarray, values: np.ndarray) -> np.ndarray:
            dense = np.zeros((len(mask), *values.shape[1:]), values.dtype)
            dense[mask] = values
            return dense

        return Tree(
            *(scatter(~is_leaf, array) for array in split_arrays),
            is_leaf,
            scatter(is_leaf, leaf_scores),
        )

    def links(self) -> np.ndarray:
        """Return a flat array with the children of node ``i`` at ``2i`` and ``2i + 1``.

        Leaves point to themselves.
        """
        node_ids = np.arange(len(self.feature), dtype=np.int32)
        return np.where(self.is_leaf, node_ids, [self.left, self.right]).T.ravel()


class Ensemble(tuple):
    """An additive tree ensemble: a row's score is the sum of its leaf scores."""

    @classmethod
    def unpack(cls, packed: Sequence[bytes]) -> Ensemble:
        trees = cls(map(Tree.unpack, packed))
        trees.packed = list(packed)
        return trees

    @cached_property
    def packed(self) -> list[bytes]:
        return [tree.pack() for tree in self]

    @property
    def n_nodes(self) -> int:
        return sum(len(tree.feature) for tree in self)

    @property
    def is_large(self) -> bool:
        return self.n_nodes > _LARGE_ENSEMBLE_NODES

    @property
    def n_bytes(self) -> int:
        return sum(array.nbytes for tree in self for array in tree)

    @cached_property
    def used_features(self) -> np.ndarray:
        """The sorted indices of the features used by at least one split."""
        features = [tree.feature[~tree.is_leaf] for tree in self]
        return np.unique(np.concatenate([np.zeros(0, np.int32), *features]))

    def add_leaves(self, values: np.ndarray, scores: np.ndarray) -> None:
        """Evaluate every tree and add its leaf scores to ``scores`` in place.

        ``values`` has shape ``(len(used_features), n_rows)`` and ``scores`` has shape
        ``(n_classes, n_rows)``.
        """
        for evaluator in self._evaluators:
            evaluator(values, scores)

    @cached_property
    def _evaluators(self) -> list[Callable]:
        evaluators = []
        for tree in self:
            feature_positions = np.where(
                tree.is_leaf, 0, np.searchsorted(self.used_features, tree.feature)
            )
            feature_positions = feature_positions.astype(np.int32)
            if np.count_nonzero(~tree.is_leaf) <= _SPLITS_PER_BYTE:
                evaluators.append(_build_lookup_evaluator(tree, feature_positions))
            elif len(tree.feature) <= _MAX_UINT8_NODES:
                evaluators.append(_build_selection_evaluator(tree, feature_positions))
            else:
                evaluators.append(_build_traversal_evaluator(tree, feature_positions))
        return evaluators

    def __reduce__(self):
        return (
            (Ensemble.unpack, (self.packed,))
            if self.is_large
            else (Ensemble, (tuple(self),))
        )


def _build_traversal_evaluator(tree: Tree, feature_positions: np.ndarray) -> Callable:
    """Build an evaluator that traverses the tree level by level for all rows at once."""
    children = tree.links()

    def add_scores(values: np.ndarray, scores: np.ndarray) -> None:
        n_rows = values.shape[1]
        flat_values = values.ravel()
        rows = np.arange(n_rows)
        node = np.zeros(n_rows, np.intp)
        leaf_ids = np.zeros(n_rows, np.intp)
        while len(rows):
            for _ in range(_LEVELS_AT_A_TIME):
                value = flat_values.take(feature_positions.take(node) * n_rows + rows)
                node = children.take(2 * node + (value > tree.threshold.take(node)))
            leaf_ids[rows] = node
            active = np.flatnonzero(~tree.is_leaf.take(node))
            rows, node = rows.take(active), node.take(active)
        scores += tree.leaf.take(leaf_ids, axis=0).T

    return add_scores


def _build_selection_evaluator(tree: Tree, feature_positions: np.ndarray) -> Callable:
    """Build an evaluator that tests every split on all rows and selects leaves without branching.

    Each split selects between the uint8 leaf ids of its two subtrees. These operations run over
    whole vectors, whereas traversal needs a separate lookup for each row.
    """
    traverse = _build_traversal_evaluator(tree, feature_positions)
    scores_by_class = tree.leaf.T.copy()
    nodes = list(zip(*(a.tolist() for a in (feature_positions, *tree[1:5]))))

    def find_leaf_ids(node: int, values: np.ndarray) -> np.ndarray:
        position, threshold, left, right, is_leaf = nodes[node]
        if is_leaf:
            return np.uint8(node)
        left_ids = find_leaf_ids(left, values)
        selected = (values[position] > threshold).view(np.uint8)
        selected *= find_leaf_ids(right, values) ^ left_ids
        selected ^= left_ids
        return selected

    def add_scores(values: np.ndarray, scores: np.ndarray) -> None:
        if values.shape[1] < _MIN_ROWS_FOR_SELECTION:
            return traverse(values, scores)
        leaf_ids = find_leaf_ids(0, values).astype(np.intp)
        for class_scores, leaf_scores in zip(scores, scores_by_class):
            class_scores += leaf_scores.take(leaf_ids, mode="clip")

    return add_scores


def _build_lookup_evaluator(tree: Tree, feature_positions: np.ndarray) -> Callable:
    """Build an evaluator that packs all split outcomes into a one-byte index into a leaf table.

    For the shallow trees of a boosted model this is several times faster than traversal.
    """
    split_nodes = np.flatnonzero(~tree.is_leaf)
    bit_positions = np.zeros(len(tree.feature), np.intp)
    bit_positions[split_nodes] = np.arange(len(split_nodes))[::-1]
    children = tree.links()
    bitmasks = np.arange(1 << len(split_nodes))
    node = np.zeros_like(bitmasks)
    for _ in split_nodes:
        node = children[2 * node + (bitmasks >> bit_positions[node] & 1)]
    lookup_tables = [
        (k, table) for k, table in enumerate(tree.leaf[node].T.copy()) if table.any()
    ]
    conditions = list(
        zip(
            feature_positions[split_nodes].tolist(),
            tree.threshold[split_nodes].tolist(),
        )
    )

    def add_scores(values: np.ndarray, scores: np.ndarray) -> None:
        bitmask = np.zeros(values.shape[1], np.uint8)
        for position, threshold in conditions:
            bitmask += bitmask
            bitmask += (values[position] > threshold).view(np.uint8)
        for k, table in lookup_tables:
            scores[k] += table.take(bitmask, mode="clip")

    return add_scores
