"""Backfill a streaming job from a stored table."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from coppice.session import new_scratch_path


def split_into_ordered_slices(
    df: DataFrame, column: str, n_slices: int = 2
) -> list[DataFrame]:
    """Split ``df`` into slices of roughly equal size that cover consecutive ranges of ``column``.

    The column must be numeric or a timestamp, and must not contain nulls.
    """
    sort_key = col(column).cast("double")
    quantiles = [index / n_slices for index in range(1, n_slices)]
    bounds = (
        df.agg(percentile_approx(sort_key, quantiles)).first()[0] if quantiles else None
    )
    slice_index = sum(
        ((sort_key > bound).cast("int") for bound in bounds or []), lit(0)
    )
    return [df.filter(slice_index == index) for index in range(len(bounds or []) + 1)]


def replay(
    slices: Iterable[DataFrame], start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Append each slice to a staging directory and run the job until it catches up.

    ``start_query`` receives that directory as a stream and must return a query that stops once it
    has caught up. Each slice therefore restarts the job from its checkpoint, and no micro-batch is
    larger than a slice.
    """
    staging_dir = None
    for slice_df in slices:
        spark = slice_df.sparkSession
        staging_dir = staging_dir or new_scratch_path(spark, "replay")
        slice_df.write.mode("append").parquet(staging_dir)
        start_query(
            spark.readStream.schema(slice_df.schema).parquet(staging_dir)
        ).awaitTermination()
