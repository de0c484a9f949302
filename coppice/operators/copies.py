"""Deduplication that shuffles only the rows with duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, first, max_by, struct

from coppice.operators.bounded import broadcast_if_small_with_count


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each value of ``key``, which must not be null.

    Duplicate keys are found from the key column alone, and only their rows are shuffled, after a
    partial aggregation. The row with the greatest ``order_by`` values is kept. Without
    ``order_by``, rows that share a key are assumed to be identical.
    """
    counts_df = df.groupBy(key).agg(count("*").alias(f"{key}_rows"))
    duplicate_keys_df, n_duplicate_keys = broadcast_if_small_with_count(
        counts_df.filter(col(f"{key}_rows") > 1).select(key)
    )
    if not n_duplicate_keys:
        return df
    row = struct("*")
    row_to_keep = max_by(row, struct(*order_by)) if order_by else first(row)
    deduplicated_df = (
        df.join(duplicate_keys_df, key, "left_semi")
        .groupBy(key)
        .agg(row_to_keep.alias(f"{key}_row"))
    )
    unique_df = df.join(duplicate_keys_df, key, "left_anti")
    return deduplicated_df.select(f"{key}_row.*").unionByName(unique_df)
