"""Training data and fitted preprocessing, prepared once and shared by all candidate models."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from coppice.models.model import Preprocessor
from coppice.operators.bounded import collect_at_most
from coppice.operators.features import distinct_categories, fit_scaler
from coppice.session import run_concurrently
from coppice.spec import DatasetSpec

# Every task holds the model's parameters, whose count grows with the classes and categories.
# A regression that exceeds the category limit stores its category weights in a table instead.
MAX_MODEL_CLASSES = 1000
MAX_MODEL_CATEGORIES = 50_000

# Fitting makes hundreds of passes, so scheduling overhead outweighs the benefit of smaller tasks.
_MIN_ROWS_PER_TASK = 16_000
_MAX_ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Cached ``rows``, ordered deterministically by id, and the preprocessing fitted on them.

    Attributes:
        scaler: The preprocessor for the measures only.
        n_categories: The number of distinct values in each categorical column.
    """

    rows: DataFrame
    spec: DatasetSpec
    class_sizes: Mapping[int, int]
    scaler: Preprocessor
    n_categories: Sequence[int]

    @property
    def classes(self) -> list[int]:
        return sorted(self.class_sizes)

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def is_wide(self) -> bool:
        """Whether there are too many categories to hold in a single process."""
        return sum(self.n_categories) > MAX_MODEL_CATEGORIES

    @cached_property
    def preprocessor(self) -> Preprocessor:
        """The scaler plus the category vocabularies. Raises ValueError if ``is_wide`` is true."""
        categories_df = distinct_categories(self.rows, self.spec.categories)
        category_rows = collect_at_most(
            categories_df, MAX_MODEL_CATEGORIES, "categories for this learner"
        )
        vocabularies = [
            sorted(row.category for row in category_rows if row.source_index == index)
            for index in range(len(self.spec.categories))
        ]
        return replace(self.scaler, vocabularies=vocabularies)


def _fit_scaler_and_count_categories(
    rows: DataFrame, spec: DatasetSpec
) -> tuple[Preprocessor, list[int]]:
    counts = distinct_categories(rows, spec.categories).groupBy("source_index").count()
    moments, counts = run_concurrently(
        rows.sparkSession, [fit_scaler(rows, spec.measures).collect, counts.collect]
    )
    moments.sort(key=lambda row: row.feature_index)
    means = [row.mean for row in moments]
    scales = [row.scale for row in moments]
    n_categories = [dict(counts).get(index, 0) for index in range(len(spec.categories))]
    return Preprocessor(means, scales, [[] for _ in spec.categories]), n_categories


@contextmanager
def training_set(
    rows: DataFrame, spec: DatasetSpec, class_sizes: Mapping[int, int]
) -> Iterator[TrainingSet]:
    """Cache ``rows`` for the ``with`` block and fit the preprocessing on those rows only.

    Rows must be complete and have unique ids. They are repartitioned and sorted by id, so tasks are
    balanced regardless of batch sizes, and a partition recomputed after executor loss has the same
    row order.
    """
    class_sizes = {label: size for label, size in class_sizes.items() if size}
    if not 1 <= len(class_sizes) <= MAX_MODEL_CLASSES:
        raise ValueError(
            f"a model has 1 to {MAX_MODEL_CLASSES} classes, not {len(class_sizes)}"
        )
    n_rows = sum(class_sizes.values())
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / _MAX_ROWS_PER_TASK),
    )
    cached_df = (
        rows.select("id", *spec.values)
        .repartition(n_partitions, "id")
        .sortWithinPartitions("id")
    )
    cached_df.persist()
    try:
        yield TrainingSet(
            cached_df,
            spec,
            class_sizes,
            *_fit_scaler_and_count_categories(cached_df, spec),
        )
    finally:
        cached_df.unpersist()
