"""Size checks for data that is broadcast to executors or collected to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit, octet_length
from pyspark.sql.types import AtomicType, StringType

from coppice.session import checkpoint_with_summary

MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint the smaller side of a join and add a broadcast hint if it fits in ``max_bytes``.

    Spark cannot estimate the size of an aggregate and would shuffle the large table before finding
    out, so ``df`` is materialised once and measured. If it is too large to broadcast, the join uses
    a shuffle, where adaptive query execution handles skewed keys.
    """
    return broadcast_if_small_with_count(df, max_bytes)[0]


def broadcast_if_small_with_count(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> tuple[DataFrame, int]:
    """Return the result of :func:`broadcast_if_small` and its row count."""
    if not all(isinstance(field.dataType, AtomicType) for field in df.schema):
        raise TypeError("only a table of plain columns can be measured")
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    row_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in string_cols),
        start=lit(8 * (len(df.columns) + 1)).cast("bigint"),
    )
    checkpointed_df, stats = checkpoint_with_summary(
        df, n_rows=count("*"), n_bytes=F.sum(row_bytes)
    )
    return (
        broadcast(checkpointed_df)
        if (stats.n_bytes or 0) <= max_bytes
        else checkpointed_df
    ), stats.n_rows


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``. Raise ValueError rather than truncate if there are too many."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows
