"""Histogram-based multiclass gradient boosting.

MLlib only supports binary boosting. One-vs-rest would take a pass over the data per class, tree and
level: 3,150 passes for 7 classes and 150 iterations at depth 3. This implementation takes 450.

* The loss is the softmax log loss, and the trees of all classes grow in the same pass.
* Each pass builds gradient histograms per partition, and only those histograms are reduced.
* Each pass adds one level. All splits and leaf values (Newton steps) use the current gradients.
* Only the child with the smaller Hessian sum is aggregated. Its sibling's histogram is derived by
  subtraction from the parent's.

Splits are restricted to bin edges. ``exact_boosting`` runs the same loop with exact split points.

See Friedman, "Greedy Function Approximation: A Gradient Boosting Machine" (2001).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from operator import add, or_
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from coppice.models.binning import MAX_FAN_IN, Bins, Block, to_binned_blocks, fit_bins
from coppice.models.model import GRADIENT_BOOSTING, Model
from coppice.models.training_set import TrainingSet
from coppice.models.trees import Ensemble, Tree
from coppice.session import settle_worker, get_shared_dir

_ITERATIONS_PER_CACHE = 5
_CACHES_PER_CHECKPOINT = 10
MAX_HISTOGRAM_BYTES = 512 << 20
L2_PENALTY = 1.0
# Gradients are quantized to integer multiples of this step. Their sums are then exact in any order,
# so the model does not depend on how the rows are partitioned.
_QUANTIZATION_STEP = 2.0**-20


class ScoredBlock(NamedTuple):
    """A block of rows with their current scores for each class."""

    bins: np.ndarray
    labels: np.ndarray
    scores: np.ndarray


class LevelSplits(NamedTuple):
    """The splits of one tree level, indexed by class and node.

    A row goes right if its bin in ``column`` lies in ``low..high``.
    """

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray


class BoostingIteration(NamedTuple):
    """One complete binary tree per class, stored as per-level splits and leaf values."""

    levels: list[LevelSplits]
    leaves: np.ndarray


def fit_gradient_boosting(
    train: TrainingSet,
    n_iterations: int = 150,
    depth: int = 3,
    learning_rate: float = 0.1,
    n_bins: int = 255,
) -> Model:
    """Fit one tree per class and iteration, starting from class priors. Training is deterministic."""
    if not 1 <= depth <= 8:
        raise ValueError("depth must be 1 to 8")
    n_classes = len(train.classes)
    priors = np.log(
        [train.class_sizes[label] / train.n_rows for label in train.classes]
    )
    if n_classes == 1:
        return Model(GRADIENT_BOOSTING, train.classes, train.preprocessor, priors)
    step = learning_rate * (n_classes - 1) / n_classes

    bins = fit_bins(train, n_bins)
    if (n_bytes := 8 * n_classes * bins.size << depth) > MAX_HISTOGRAM_BYTES:
        raise ValueError(
            f"each task would hold {n_bytes:,} bytes of sums: lower depth or n_bins"
        )
    fit_iteration = partial(
        _grow_trees, bins=bins, n_classes=n_classes, depth=depth, step=step
    )
    iterations = run_boosting(
        to_binned_blocks(train, bins),
        priors.astype(np.float32),
        n_iterations,
        fit_iteration,
    )
    trees = Ensemble(
        tree for iteration in iterations for tree in iteration_to_trees(iteration, bins)
    )
    return Model(
        GRADIENT_BOOSTING, train.classes, train.preprocessor, priors, trees=trees
    )


def run_boosting(
    blocks: RDD[Block],
    priors: np.ndarray,
    n_iterations: int,
    fit_iteration: Callable[[RDD[ScoredBlock]], BoostingIteration],
) -> list[BoostingIteration]:
    """Call ``fit_iteration`` ``n_iterations`` times, adding each result to the blocks' scores.

    The scores are cached every few iterations and periodically checkpointed to the shared
    directory, so that losing an executor does not require reapplying every tree to its blocks.
    """
    get_shared_dir(SparkSession.active())
    cached_rdds = [
        blocks.map(partial(_init_scores, priors)).persist(StorageLevel.MEMORY_AND_DISK)
    ]
    iterations: list[BoostingIteration] = []
    n_cached = 0
    try:
        while len(iterations) < n_iterations:
            if len(iterations) - n_cached == _ITERATIONS_PER_CACHE:
                updated_rdd = _update_scores(cached_rdds[-1], iterations[n_cached:])
                cached_rdds.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK))
                n_cached = len(iterations)
                if n_cached % (_ITERATIONS_PER_CACHE * _CACHES_PER_CHECKPOINT) == 0:
                    updated_rdd.checkpoint()
            iterations.append(
                fit_iteration(_update_scores(cached_rdds[-1], iterations[n_cached:]))
            )
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return iterations


def tree_reduce(rdd: RDD, merge: Callable = add):
    """Reduce ``rdd`` so that each task and the driver merge at most ``MAX_FAN_IN`` results."""
    n_stages = math.ceil(math.log(max(rdd.getNumPartitions(), 2), MAX_FAN_IN))
    return rdd.treeReduce(merge, depth=n_stages)


def _grow_trees(
    blocks: RDD, bins: Bins, n_classes: int, depth: int, step: float
) -> BoostingIteration:
    """Grow the next tree for every class, using one pass per level."""
    levels = []
    histograms = None
    sides = np.zeros((n_classes, 1), np.uint8)
    for _ in range(depth):
        child_histograms = _build_gradient_histograms(blocks, bins.size, levels, sides)
        histograms = (
            derive_sibling_histograms(histograms, child_histograms, sides)
            if levels
            else child_histograms
        )
        splits, newton_steps, sides = _find_best_splits(histograms, bins)
        levels.append(
            LevelSplits(bins.column[splits], bins.low[splits], bins.high[splits])
        )
    return BoostingIteration(levels, step * newton_steps)


def _init_scores(priors: np.ndarray, block: Block) -> ScoredBlock:
    return ScoredBlock(
        block.bins, block.labels, np.repeat(priors[:, None], len(block.labels), axis=1)
    )


def descend(bins: np.ndarray, node: np.ndarray, splits: LevelSplits) -> np.ndarray:
    """Route each row from its current node to a child on the next level, for every class."""
    goes_right = np.zeros(node.shape, bool)
    for node_index, (column, low, high) in enumerate(
        zip(*(field.T for field in splits))
    ):
        values = bins[column]
        goes_right |= (
            (values >= low[:, None]) & (values <= high[:, None]) & (node == node_index)
        )
    return node + node + goes_right


def route_to_nodes(block: ScoredBlock, levels: Sequence[LevelSplits]) -> np.ndarray:
    """Return the node that each row reaches after applying ``levels``, for every class."""
    return reduce(
        partial(descend, block.bins), levels, np.zeros(block.scores.shape, np.uint8)
    )


def _update_scores(blocks: RDD, iterations: Sequence[BoostingIteration]) -> RDD:
    """Add the trees' predictions to the scores. Lost partitions are recomputed from lineage."""

    def update_block(block: ScoredBlock) -> ScoredBlock:
        settle_worker()
        if not iterations:
            return block
        scores = block.scores.copy()
        for levels, leaves in iterations:
            for k, node in enumerate(route_to_nodes(block, levels)):
                scores[k] += leaves[k].astype(scores.dtype).take(node, mode="clip")
        return block._replace(scores=scores)

    return blocks.map(update_block)


def _build_gradient_histograms(
    blocks: RDD, n_bins: int, levels: Sequence[LevelSplits], sides: np.ndarray
) -> np.ndarray:
    """Sum gradients and Hessians by class, parent and bin, for one child of each last-level split.

    ``sides`` selects that child by class and parent: 0 is the left child, or the root if there are
    no splits yet.
    """

    def aggregate_partition(partition: Iterable[ScoredBlock]) -> Iterator[np.ndarray]:
        # Pack the gradient and Hessian into a complex number so one scatter-add accumulates both.
        histograms = np.zeros((len(sides), sides.shape[1] * n_bins), complex)
        for block in partition:
            exp_scores = np.exp(block.scores - block.scores.max(axis=0), dtype=float)
            exp_sum = sum(exp_scores)
            child_rows = select_child_rows(block, levels, sides, block.bins)
            for k, (rows, parents, bins) in enumerate(child_rows):
                prob = exp_scores[k][rows] / exp_sum[rows]
                stats = quantize_to_complex(
                    prob - (block.labels[rows] == k),
                    prob * (1 - prob),
                    _QUANTIZATION_STEP,
                )
                offsets = parents * n_bins
                for column in bins:
                    np.add.at(
                        histograms[k],
                        column + offsets if len(levels) > 1 else column,
                        stats,
                    )
        yield np.array([histograms.real, histograms.imag]).reshape(
            2, *sides.shape, n_bins
        )

    return tree_reduce(blocks.mapPartitions(aggregate_partition)) * _QUANTIZATION_STEP


def select_child_rows(
    block: ScoredBlock,
    levels: Sequence[LevelSplits],
    sides: np.ndarray,
    bins: np.ndarray,
) -> Iterator[tuple[np.ndarray | slice, np.ndarray | int, np.ndarray]]:
    """For each class, yield the row indices, parents and ``bins`` of the children in ``sides``."""
    if not levels:
        yield from [(slice(None), 0, bins.astype(np.intp))] * len(sides)
        return
    for node, class_sides in zip(route_to_nodes(block, levels), sides.tolist()):
        rows = np.flatnonzero(
            reduce(
                or_,
                (node == 2 * parent + side for parent, side in enumerate(class_sides)),
            )
        )
        parents = (node.take(rows, mode="clip") >> 1).astype(np.intp)
        yield rows, parents, bins.take(rows, axis=1, mode="clip")


def quantize_to_complex(
    real: np.ndarray, imaginary: np.ndarray, unit: float
) -> np.ndarray:
    """Pack two values per row into a complex number, each as a rounded count of ``unit``."""
    packed = np.empty(len(real), complex)
    packed.real, packed.imag = real, imaginary
    components = packed.view(float)
    components *= 1 / unit
    np.rint(components, out=components)
    return packed


def derive_sibling_histograms(
    parent_histograms: np.ndarray, child_histograms: np.ndarray, sides: np.ndarray
) -> np.ndarray:
    """Return both children's histograms by subtracting the child in ``sides`` from its parent."""
    sibling_histograms = parent_histograms - child_histograms
    is_right = sides[..., None] == 1
    children = [
        np.where(is_right, sibling_histograms, child_histograms),
        np.where(is_right, child_histograms, sibling_histograms),
    ]
    return np.stack(children, axis=-2).reshape(
        *child_histograms.shape[:2], -1, child_histograms.shape[-1]
    )


def compute_split_sums(
    histograms: np.ndarray, bins: Bins
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the left and right child sums of every candidate split from ``histograms``."""
    prefix_sums = np.concatenate(
        [np.zeros((*histograms.shape[:-1], 1)), histograms.cumsum(axis=-1)], axis=-1
    )
    right = prefix_sums[..., bins.high.astype(np.intp) + 1] - prefix_sums[..., bins.low]
    return prefix_sums[..., bins.starts[1], None] - right, right


def _find_best_splits(
    histograms: np.ndarray, bins: Bins
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split, its children's Newton steps, and the smaller-Hessian side."""
    left, right = compute_split_sums(histograms, bins)
    gain = sum(
        gradient**2 / (hessian + L2_PENALTY) for gradient, hessian in (left, right)
    )
    gain[(left[1] <= 0) | (right[1] <= 0)] = -1
    splits = np.where(gain.max(axis=-1) < 0, bins.no_split, gain.argmax(axis=-1))

    child_sums = [
        np.take_along_axis(side, splits[None, ..., None], axis=-1)
        for side in (left, right)
    ]
    gradient, hessian = np.concatenate(child_sums, axis=-1)
    newton_steps = (-gradient / (hessian + L2_PENALTY)).reshape(len(splits), -1)
    return splits, newton_steps, hessian.argmin(axis=-1).astype(np.uint8)


def iteration_to_trees(iteration: BoostingIteration, bins: Bins) -> Iterator[Tree]:
    """Convert a boosting iteration to one tree per class in the stored model format."""
    column, low, _ = (np.hstack(parts).astype(int) for parts in zip(*iteration.levels))
    # A numeric feature's split is indexed by the last bin that goes left.
    splits = low - (column < len(bins.edges))
    features = np.where(splits == bins.no_split, -1, bins.feature[splits])
    return build_class_trees(features, bins.threshold[splits], iteration.leaves)


def build_class_trees(
    features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
) -> Iterator[Tree]:
    """Build each class's ``Tree`` from the internal nodes of a complete tree, in level order.

    A node whose feature is -1 sends no rows right and is pruned.
    """

    def visit(k: int, heap_index: int, nodes: list[tuple]) -> int:
        index, leaf = len(nodes), np.zeros(len(leaves))
        if heap_index >= features.shape[1]:
            leaf[k] = leaves[k, heap_index - features.shape[1]]
            nodes.append((0, 0.0, 0, 0, True, leaf))
        elif features[k, heap_index] < 0:
            visit(k, 2 * heap_index + 1, nodes)
        else:
            nodes.append(())
            children = visit(k, 2 * heap_index + 1, nodes), visit(
                k, 2 * heap_index + 2, nodes
            )
            nodes[index] = (
                features[k, heap_index],
                thresholds[k, heap_index],
                *children,
                False,
                leaf,
            )
        return index

    for class_index in range(len(leaves)):
        visit(class_index, 0, tree_nodes := [])
        yield Tree(*map(np.array, zip(*tree_nodes)))
