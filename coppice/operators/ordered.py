"""Skew-resistant running aggregates and row numbers.

A plain window sends each group to a single task, so a hot key, or no partition key at all,
serialises the job. Here the rows are first range-partitioned evenly. Per-partition totals (one row
per partition and key) are accumulated, and each row combines the total from earlier partitions
with a window over its own partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, spark_partition_id

from coppice.session import checkpoint

_RANGE_COL = "_range"


def with_preceding_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows that strictly precede each row in its group.

    Args:
        by: Non-null grouping columns; empty to treat the whole table as one group.
        order: Ascending sort columns, which together must be unique within a group.
        sums: Maps output column names to expressions to sum. The result is 0 for a group's first row.
        maxima: Maps output column names to expressions to take the maximum of. The result is null
            until a non-null value precedes the row. To get the latest value instead, pass a struct
            that starts with the ``order`` columns.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    # Range bounds are sampled, so checkpoint to give both reads below the same partitioning.
    partitioned = checkpoint(
        df.withColumns({**sums, **maxima})
        .repartitionByRange(*by, *order)
        .withColumn(_RANGE_COL, spark_partition_id())
    )

    local_window = _preceding_rows_window(
        Window.partitionBy(*by, _RANGE_COL).orderBy(*order)
    )
    partial_aggs = {
        name: [agg_func(name).over(local_window)]
        for name, agg_func in agg_funcs.items()
    }
    if partitioned.rdd.getNumPartitions() > 1:
        totals = partitioned.groupBy(*by, _RANGE_COL).agg(
            *(f(n).alias(n) for n, f in agg_funcs.items())
        )
        carry_window = _preceding_rows_window(
            Window.partitionBy(*by).orderBy(_RANGE_COL)
        )
        carry_cols = [
            f(n).over(carry_window).alias(f"_carried_{n}") for n, f in agg_funcs.items()
        ]
        partitioned = partitioned.join(
            totals.select(*by, _RANGE_COL, *carry_cols), [*by, _RANGE_COL]
        )
        for name in agg_funcs:
            partial_aggs[name].append(col(f"_carried_{name}"))

    agg_cols = [
        sum(coalesce(p, lit(0)) for p in partial_aggs[name]).alias(name)
        for name in sums
    ]
    agg_cols += [
        greatest(lit(None), *partial_aggs[name]).alias(name) for name in maxima
    ]
    return partitioned.select(*df.columns, *agg_cols)


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = with_preceding_aggregates(
        df, by, order, sums={output_col: lit(1).cast("bigint")}
    )
    return counted.withColumn(output_col, col(output_col) + 1)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
