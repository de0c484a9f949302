"""Deterministic train/test splits and samples.

Randomness comes from a seeded hash of a unique key rather than ``rand``, so results do not depend
on row order or partitioning, and a retried task selects the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from coppice.operators.bounded import collect_at_most
from coppice.sources.frames import create_local_df

SEED = 42
TEST_FRACTION = Fraction(1, 5)
AUDIT_SAMPLE_ROWS = 1000
MAX_CLASSES = 100_000

_BUCKET_BITS = 16


def _sampling_hash(key_col: str, salt: str, seed: int) -> Column:
    """Return a uniform 64-bit hash of the key; ``salt`` keeps samples independent of splits."""
    return xxhash64(lit(f"{salt}:{seed}"), key_col)


def _hash_threshold(fraction: float | Fraction) -> int:
    """Return the value below which ``fraction`` of all signed 64-bit hashes fall."""
    return min(math.floor(Fraction(fraction) * 2**64), 2**64 - 1) - 2**63


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def class_sizes(df: DataFrame, label_col: str) -> dict[int, int]:
    """Return the row count per class, sorted by class. The label must not be null."""
    counts = collect_at_most(
        df.groupBy(label_col).count(), MAX_CLASSES, f"classes in {label_col}"
    )
    return dict(sorted(map(tuple, counts)))


def holdout_size(n_rows: Column, test_fraction: Fraction = TEST_FRACTION) -> Column:
    """Compute ``ceil(n_rows * test_fraction)`` using integer arithmetic."""
    scaled = n_rows * test_fraction.numerator + (test_fraction.denominator - 1)
    return call_function("div", scaled, lit(test_fraction.denominator))


def allocate_training_quotas(
    sizes: Mapping[int, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Allocate training rows to classes proportionally, using the largest remainder method."""
    total = sum(sizes.values())
    train_size = total - math.ceil(total * test_fraction)
    quotas = {label: train_size * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(train_size * sizes[label] % total), label)
    )
    for label in by_remainder[: train_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    label_col: str,
    key_col: str = "id",
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
    sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Add a stratified ``split`` column with exactly ``ceil(n * test_fraction)`` ``test`` rows.

    A class's test rows are those with the lowest hashes, so only its cutoff hash has to be found.
    A histogram of hashes locates the bucket containing the cutoff, and only that bucket (1/65,536
    of the class) is ranked. The full rows are never shuffled. Pass the result of ``class_sizes`` as
    ``sizes`` to avoid recomputing it.
    """
    spark = df.sparkSession
    sizes = class_sizes(df, label_col) if sizes is None else sizes
    quotas = allocate_training_quotas(sizes, test_fraction)
    test_quotas = [
        {label_col: c, "wanted": size - quotas[c]} for c, size in sizes.items()
    ]
    test_quotas = create_local_df(spark, test_quotas, f"{label_col} int, wanted bigint")

    key_hash = _sampling_hash(key_col, "split", seed)
    hashed = df.select(
        label_col,
        col(key_col).alias("_cut_key"),
        key_hash.alias("_cut_draw"),
        shiftright(key_hash, 64 - _BUCKET_BITS).alias("bucket"),
    )
    class_window = Window.partitionBy(label_col)
    rank_in_bucket = (
        col("wanted")
        - F.sum("count").over(class_window.orderBy("bucket"))
        + col("count")
    )
    cutoff_buckets = (
        hashed.groupBy(label_col, "bucket")
        .count()
        .join(broadcast(test_quotas), label_col)
        .withColumn("rank", rank_in_bucket)
        .filter(col("rank").between(1, col("count")))
    )
    # Each broadcast DataFrame here has at most one row per class.
    cutoffs = (
        hashed.join(broadcast(cutoff_buckets), [label_col, "bucket"])
        .withColumn(
            "position", row_number().over(class_window.orderBy("_cut_draw", "_cut_key"))
        )
        .filter(col("position") == col("rank"))
        .select(label_col, "_cut_draw", "_cut_key")
    )
    cutoffs = create_local_df(
        spark, (row.asDict() for row in cutoffs.collect()), cutoffs.schema.toDDL()
    )

    cutoff_hash = col("_cut_draw")
    cutoff_key = col("_cut_key")
    is_test = (key_hash < cutoff_hash) | (
        (key_hash == cutoff_hash) & (col(key_col) <= cutoff_key)
    )
    with_cutoffs = df.join(broadcast(cutoffs), label_col, "left")
    return with_cutoffs.select(*df.columns, _split_label(is_test).alias("split"))


def hash_split(
    df: DataFrame,
    key_col: str = "id",
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column from the key hash alone: sizes are approximate, but assignments are stable."""
    return df.withColumn(
        "split",
        _split_label(
            _sampling_hash(key_col, "split", seed) < _hash_threshold(test_fraction)
        ),
    )


def sample_rows(
    df: DataFrame,
    sample_size: int,
    key_col: str = "id",
    seed: int = SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample exactly ``min(sample_size, n)`` rows uniformly without replacement, by lowest hash.

    A top-k alone would send ``sample_size`` rows from every partition to one task, so a pre-filter
    keeps about ``2 * sample_size + 200`` rows in total. The probability that it keeps too few is
    below 1e-40.
    """
    n_rows = df.count() if n_rows is None else n_rows
    key_hash = _sampling_hash(key_col, "sample", seed)
    if n_rows > 2 * sample_size + 200:
        df = df.filter(
            key_hash < _hash_threshold(Fraction(2 * sample_size + 200, n_rows))
        )
    return df.orderBy(key_hash, key_col).limit(sample_size)
