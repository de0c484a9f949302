"""One-vs-rest training of MLlib's binary gradient-boosted trees, with passes shared by all classes.

When fitted separately, each class caches its own copy of the rows, with a value for every one-hot
feature, and makes one pass per tree and level. Here all classes share one copy and one pass per
level. Each model still solves its own binary problem with the ``GBTClassifier`` algorithm:
least-squares trees, the first fitted to the labels -1 and 1 and the rest to the log loss gradient.

MLlib computes bin edges from a sample of a large table; this module uses all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier

from coppice.models import boosting, mllib_files
from coppice.models.binning import Bins, to_binned_blocks, compute_value_ranges
from coppice.models.boosting import BoostingIteration, ScoredBlock, LevelSplits
from coppice.models.training_set import TrainingSet
from coppice.session import run_concurrently

# Params implemented here, plus those that cannot affect the trees when the rest are at defaults.
_SUPPORTED_PARAMS = {"maxDepth", "maxIter", "maxBins", "stepSize"}
_SUPPORTED_PARAMS |= {"seed", "cacheNodeIds", "checkpointInterval", "maxMemoryInMB"}
_MIN_RANGES = 10_000
_MODEL_BATCH_SIZE = 8
# Targets are summed in fixed point with this unit, so equivalent splits have identical gains.
_FIXED_POINT_UNIT = 2.0**-36
# A per-row gain below this threshold is rounding noise, and the node becomes a leaf.
_MIN_GAIN = 1e-18


def can_share_passes(estimator: Estimator, train: TrainingSet) -> bool:
    """Check that ``fit_one_vs_rest`` supports the estimator's params within the histogram limit."""
    if type(estimator) is not GBTClassifier:
        return False
    defaults = {
        param.name: value for param, value in GBTClassifier().extractParamMap().items()
    }
    overridden = {
        p.name
        for p, value in estimator.extractParamMap().items()
        if value != defaults.get(p.name)
    }
    depth = estimator.getMaxDepth()
    n_bins = estimator.getMaxBins()
    histogram_size = len(train.classes) * (
        n_bins * len(train.spec.measures) + sum(train.n_categories)
    )
    return (
        overridden <= _SUPPORTED_PARAMS
        and (1 <= depth <= 8 and 2 <= n_bins <= 256)
        and (estimator.getMaxIter() > 0 and 0 < estimator.getStepSize() <= 1)
        and 8 * histogram_size << depth <= boosting.MAX_HISTOGRAM_BYTES
    )


def fit_one_vs_rest(
    estimator: GBTClassifier, train: TrainingSet
) -> list[GBTClassificationModel]:
    """Fit one binary model per class and return the models in class order."""
    spark = train.rows.sparkSession
    n_classes = len(train.classes)
    bins = _fit_bins(train, estimator.getMaxBins())
    # At a score of 0 the targets are twice the labels, so a first step of 0.5 fits the labels.
    step_sizes = iter([0.5] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1))

    def fit_iteration(blocks: RDD[ScoredBlock]) -> BoostingIteration:
        return _grow_trees(
            blocks, bins, n_classes, estimator.getMaxDepth(), next(step_sizes)
        )

    blocks = to_binned_blocks(train, bins)
    iterations = boosting.run_boosting(
        blocks, np.zeros(n_classes), estimator.getMaxIter(), fit_iteration
    )
    trees_by_class = zip(
        *(boosting.iteration_to_trees(iteration, bins) for iteration in iterations)
    )
    loaders = [
        partial(
            mllib_files.boosted_classifier,
            spark,
            trees,
            class_index,
            train.preprocessor.width,
        )
        for class_index, trees in enumerate(trees_by_class)
    ]
    batches = (
        loaders[start : start + _MODEL_BATCH_SIZE]
        for start in range(0, n_classes, _MODEL_BATCH_SIZE)
    )
    return [model for batch in batches for model in run_concurrently(spark, batch)]


def _fit_bins(train: TrainingSet, n_bins: int) -> Bins:
    """Place edges where the cumulative count is nearest each multiple of the stride, as in MLlib."""
    preprocessor = train.preprocessor
    edges = []
    stride = train.n_rows / n_bins
    ranges_by_feature = compute_value_ranges(train, max(_MIN_RANGES, n_bins**2))
    for ranges, mean, scale in zip(
        ranges_by_feature, preprocessor.means, preprocessor.scales
    ):
        cuts, n_below, target = [], 0, stride
        for lower, upper in pairwise(ranges):
            n_below += lower.n_rows
            if len(ranges) <= n_bins or abs(n_below - target) < abs(
                n_below + upper.n_rows - target
            ):
                cuts.append((lower.high, upper.low))
                target += stride
        edges.append(((np.array(cuts).reshape(-1, 2) - mean) / scale).mean(axis=1))
    return Bins.of(edges, preprocessor)


def _grow_trees(
    blocks: RDD[ScoredBlock], bins: Bins, n_classes: int, depth: int, step: float
) -> BoostingIteration:
    """Grow the next tree for every class, using one pass per level."""
    levels = []
    histograms = None
    sides = np.zeros((n_classes, 1), np.uint8)
    for _ in range(depth):
        partials_rdd = blocks.mapPartitions(
            partial(_compute_target_histograms, bins.size, levels, sides)
        )
        child_histograms = boosting.tree_reduce(partials_rdd)
        histograms = (
            boosting.derive_sibling_histograms(histograms, child_histograms, sides)
            if levels
            else child_histograms
        )
        splits, (target_sums, n_rows) = _find_best_splits(histograms, bins)
        levels = [
            *levels,
            LevelSplits(bins.column[splits], bins.low[splits], bins.high[splits]),
        ]
        sides = n_rows.argmin(axis=-1).astype(np.uint8)
    return BoostingIteration(
        levels, step * (target_sums / np.maximum(n_rows, 1)).reshape(n_classes, -1)
    )


def _compute_target_histograms(
    n_bins: int,
    levels: Sequence[LevelSplits],
    sides: np.ndarray,
    blocks: Iterable[ScoredBlock],
) -> Iterator[np.ndarray]:
    """Yield target sums and row counts by class, parent and bin for the children in ``sides``."""
    histograms = np.zeros((len(sides), sides.shape[1] * n_bins), complex)
    for block in blocks:
        child_rows = boosting.select_child_rows(block, levels, sides, block.bins)
        for k, (rows, parents, bins) in enumerate(child_rows):
            signs = 2.0 * (block.labels[rows] == k) - 1
            with np.errstate(over="ignore"):
                targets = 4 * signs / (1 + np.exp(2 * signs * block.scores[k][rows]))
            stats = boosting.quantize_to_complex(targets, 1, _FIXED_POINT_UNIT)
            offsets = parents * n_bins
            for column in bins:
                np.add.at(
                    histograms[k],
                    column + offsets if len(levels) > 1 else column,
                    stats,
                )
    yield np.array([histograms.real, histograms.imag]).reshape(
        2, *sides.shape, n_bins
    ) * _FIXED_POINT_UNIT


def _find_best_splits(
    histograms: np.ndarray, bins: Bins
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's least-squares split and its children's target sums and row counts."""
    left, right = boosting.compute_split_sums(histograms, bins)
    n_rows = left[1] + right[1]
    count_product = left[1] * right[1]
    mean_diff = left[0] / np.maximum(left[1], 1) - right[0] / np.maximum(right[1], 1)
    gain = mean_diff**2 * count_product / np.maximum(n_rows, 1) ** 2
    splits = np.where(
        gain.max(axis=-1) > _MIN_GAIN, gain.argmax(axis=-1), bins.no_split
    )
    child_sums = [
        np.take_along_axis(side, splits[None, ..., None], axis=-1)
        for side in (left, right)
    ]
    return splits, np.concatenate(child_sums, axis=-1)
