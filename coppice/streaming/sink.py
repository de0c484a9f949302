"""Write streams to a lake with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coppice.sources.lake import Lake, Transaction
from coppice.tables import Table


def build_stream_writer(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    output_mode: str = "append",
    every: str | None = None,
) -> DataStreamWriter:
    """Build a writer for ``stream_df`` that resumes from the lake's ``name`` checkpoint, if any.

    ``every`` is the trigger interval. Without it, the query processes the available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{lake.root}/_streams/{name}")
        .trigger(**trigger)
    )


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``build_stream_writer`` query that passes every micro-batch to ``process_batch``."""
    return (
        build_stream_writer(lake, name, stream_df, output_mode, every)
        .foreachBatch(process_batch)
        .start()
    )


def start_exactly_once(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[Transaction, DataFrame], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Like ``start``, with one transaction per micro-batch.

    Spark may replay a micro-batch after a restart. The batch ID is committed atomically with the
    rows, so a replayed micro-batch is detected and writes nothing.
    """
    progress_key = f"stream:{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with lake.transaction() as tx:
            if batch_id <= tx.marks.get(progress_key, -1):
                # Stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            write_batch(tx, batch_df)
            tx.marks[progress_key] = batch_id

    return start(lake, name, stream_df, process_batch, output_mode, every)


def append_stream_to_table(
    lake: Lake, table: Table, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append every row of ``stream_df`` to a table, exactly once."""
    return start_exactly_once(
        lake,
        table.name,
        stream_df,
        lambda tx, batch_df: tx.append(table, batch_df),
        every=every,
    )
