"""Convert training rows to cached blocks of bin indices for histogram-based boosting.

A shallow tree only needs sums per node and bin. Each partition aggregates its rows locally and
sends only those histograms, so network traffic per pass does not grow with partition size.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, least, lit, posexplode

from coppice.models.model import Preprocessor
from coppice.models.training_set import TrainingSet
from coppice.operators.features import measure
from coppice.operators.ordered import with_preceding_aggregates
from coppice.session import ship_package

# Maximum number of partition results merged by a single task or by the driver.
MAX_FAN_IN = 64
# A single Arrow batch has too few rows to amortize the overhead of the many NumPy calls per pass.
_BATCHES_PER_BLOCK = 3


class Block(NamedTuple):
    """A batch of rows: bin indices (or other encoded features) by column, and class indices."""

    bins: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class Bins:
    """The globally indexed bins of all columns, each of which defines one candidate split.

    Split ``b`` sends a row right if its bin in ``column[b]`` lies in ``low[b]..high[b]``: above bin
    ``b`` for a numeric feature, exactly ``b`` for a categorical one. Each column's last bin (the
    highest values, or unseen categories) sends no rows right. ``feature`` and ``threshold`` express
    the same splits in the stored model format.
    """

    edges: Sequence[np.ndarray]
    preprocessor: Preprocessor
    starts: np.ndarray
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray

    @classmethod
    def of(cls, edges: Sequence[np.ndarray], preprocessor: Preprocessor) -> Bins:
        sizes = [len(values) + 1 for values in [*edges, *preprocessor.vocabularies]]
        starts = np.cumsum([0, *sizes])
        column = np.repeat(np.arange(len(sizes)), sizes)
        bin_index = np.arange(starts[-1])
        last_bin = starts[column + 1] - 1
        is_one_hot = (column >= len(edges)) & (bin_index < last_bin)
        dtype = np.min_scalar_type(starts[-1])
        low = np.where(is_one_hot, bin_index, bin_index + 1).astype(dtype)
        high = np.where(is_one_hot, bin_index, last_bin).astype(dtype)
        feature = np.where(is_one_hot, len(edges) + np.cumsum(is_one_hot) - 1, column)
        threshold = np.full(len(bin_index), 0.5)
        threshold[(column < len(edges)) & (bin_index < last_bin)] = np.concatenate(
            edges
        )
        return cls(edges, preprocessor, starts, column, low, high, feature, threshold)

    @property
    def size(self) -> int:
        return int(self.starts[-1])

    @property
    def no_split(self) -> int:
        """The index of a split that sends every row left."""
        return int(self.starts[1]) - 1

    def encode(self, columns: Sequence[pa.Array]) -> np.ndarray:
        scaled, one_hot_indices = self.preprocessor.encode(columns)
        local_bins = [
            np.searchsorted(edges, values) for edges, values in zip(self.edges, scaled)
        ]
        offsets = self.preprocessor.offsets
        local_bins += [
            np.where(idx < 0, end, idx) - start
            for idx, start, end in zip(one_hot_indices, offsets, offsets[1:])
        ]
        return (np.array(local_bins) + self.starts[:-1, None]).astype(self.low.dtype)


def compute_value_ranges(train: TrainingSet, n_ranges: int) -> list[list[Row]]:
    """Return the value ranges of each numeric feature in ascending order.

    The lowest distinct values each get their own range, and the rest are grouped by exact quantile.
    A range has a ``quantile``, a ``rank`` of at most ``n_ranges``, ``low``, ``high`` and ``n_rows``.
    Counting and ranking are distributed; at most ``2 * n_ranges`` rows per feature are collected.
    """
    values = posexplode(array(*map(measure, train.spec.measures))).alias(
        "measure", "value"
    )
    counts_df = train.rows.select(values).groupBy("measure", "value").count()
    running_sums = {"rows_below": col("count"), "values_below": lit(1)}
    ranked_df = with_preceding_aggregates(
        counts_df, ["measure"], ["value"], running_sums
    )
    quantile = expr(f"rows_below * {n_ranges} div {train.n_rows}").alias("quantile")
    rank = least("values_below", lit(n_ranges)).alias("rank")
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    ranges_df = ranked_df.groupBy("measure", quantile, rank).agg(
        *bounds, F.sum("count").alias("n_rows")
    )
    ranges_by_feature = [[] for _ in train.spec.measures]
    for row in sorted(ranges_df.collect()):
        ranges_by_feature[row.measure].append(row)
    return ranges_by_feature


def fit_bins(train: TrainingSet, n_bins: int) -> Bins:
    """Bin each numeric feature by exact quantiles, or by distinct value if cardinality is low."""
    preprocessor, edges = train.preprocessor, []
    for ranges, mean, scale in zip(
        compute_value_ranges(train, n_bins), preprocessor.means, preprocessor.scales
    ):
        is_low_cardinality = ranges[-1].rank < n_bins
        cuts = [
            (a.high, b.low)
            for a, b in pairwise(ranges)
            if is_low_cardinality or a.quantile != b.quantile
        ]
        edges.append(((np.array(cuts).reshape(-1, 2) - mean) / scale).mean(axis=1))
    return Bins.of(edges, preprocessor)


def to_binned_blocks(train: TrainingSet, bins: Bins) -> RDD[Block]:
    spec = train.spec
    numeric_cols = (measure(name).alias(name) for name in spec.measures)
    df = train.rows.select(*numeric_cols, *spec.categories, spec.label)
    return to_blocks(df, train.classes, bins.encode)


def to_blocks(
    df: DataFrame,
    classes: Sequence[int],
    encode: Callable[[Sequence[pa.Array]], np.ndarray],
) -> RDD[Block]:
    """Encode a DataFrame whose last column is the label as blocks.

    Returns an RDD because every training pass is one short job.
    """
    ship_package(df.sparkSession)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_BLOCK):
            *features, labels = pa.concat_batches(batch_group).columns
            labels = np.searchsorted(classes, labels.to_numpy()).astype(np.int16)
            block = Block(encode(features), labels)
            yield pa.record_batch([pa.array([pickle.dumps(block)])], ["block"])

    return unpickle_column(df.mapInArrow(serialize_blocks, "block binary"))


def unpickle_column(pickled_df: DataFrame) -> RDD:
    """Convert a single-column DataFrame of pickled objects to an RDD of those objects.

    ``pickled_df.rdd`` would re-encode every byte as text on the way to Python, and caching the
    objects would send them back to the JVM. This transfers and caches the raw bytes instead.
    """
    spark = pickled_df.sparkSession
    binary_dataset = getattr(pickled_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.BINARY()
    )
    return RDD(binary_dataset.toJavaRDD(), spark.sparkContext, CPickleSerializer())
