"""Classify feed responses as they arrive, using keyed state instead of stored history.

Each decision needs state under two different keys: whether the response's *group* has ended, and
which response first delivered its *batch*. Spark allows only one arbitrary stateful operator per
query, so there are two queries, connected by a staging directory of small response headers:

1. ``screen_responses`` reduces bodies to headers, deduplicates them and flags responses that come
   after the end of their feed.
2. ``deduplicate_batches`` assigns each batch to its first delivery and appends to
   ``response_decisions``.

Each query has its own checkpoint and writes exactly once, so they can be stopped and restarted at
any point, together or independently. The raw table is read only on the first start, and the log is
never read. Responses are processed in response order within a micro-batch, and in arrival order
across micro-batches. State never expires and decisions are never revised.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coppice import tables
from coppice.operators import feed
from coppice.session import ship_package
from coppice.sources import files
from coppice.sources.frames import conform_to_schema
from coppice.sources.lake import Lake
from coppice.streaming import sink

# Groups are salted across this many keys to reduce skew; end-of-feed responses go to all of them.
# The salt is part of the state key, so this value cannot change once a stream has started.
_NUM_SALT_BUCKETS = 8

# Integer columns must be non-null when passed through pandas, which would cast them to float.
_HEADER_SCHEMA = "response_id bigint, group_number bigint, arrival bigint, batch bigint"
_SCREENED_SCHEMA = f"{_HEADER_SCHEMA}, status string, ends boolean, after_end boolean"
_CLAIMED_SCHEMA = f"{_HEADER_SCHEMA}, stored boolean, first_response_id bigint"


def process_available_responses(
    lake: Lake,
    responses: DataFrame,
    stored_df: DataFrame,
    stop_on: Sequence[str] = feed.END_OF_FEED_STATUSES,
) -> StreamingQuery:
    """Classify all available responses; the returned query stops once it has caught up."""
    screen_responses(lake, responses, stop_on).awaitTermination()
    return deduplicate_batches(lake, stored_df)


def screen_responses(
    lake: Lake,
    responses: DataFrame,
    stop_on: Sequence[str] = feed.END_OF_FEED_STATUSES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Emit each response's header once, flagged with whether its group had already ended."""
    salt = pmod(xxhash64("response_id"), lit(_NUM_SALT_BUCKETS)).cast("int")
    target_salts = when(col("ends"), lit(list(range(_NUM_SALT_BUCKETS)))).otherwise(
        array(salt)
    )
    headers_df = (
        feed.with_status(responses)
        .select(
            "response_id",
            "group_number",
            unix_micros("received_at").alias("arrival"),
            zeroifnull("batch").alias("batch"),
            "status",
            col("status").isin(list(stop_on)).alias("ends"),
        )
        .dropDuplicates(["response_id"])
        .withColumn("lane", explode(target_salts))
        .withColumn("own", col("lane") == salt)
    )
    key_cols = ["group_number", "lane"]
    screened_df = _apply_with_state(
        headers_df, key_cols, _flag_after_feed_end, _SCREENED_SCHEMA, "ended boolean"
    )
    writer = sink.build_stream_writer(
        lake, "screened_responses", screened_df, every=trigger_interval
    )
    return writer.format("parquet").start(_screened_responses_path(lake))


def deduplicate_batches(
    lake: Lake, stored_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Log a decision for every header from ``screen_responses``, which must be started first.

    The decision is the first match among ``failed``, ``after_end``, ``end``, ``malformed``,
    ``stored``, ``repeat`` and ``new``. The last two include the batch's ``first_response_id``.

    Args:
        stored_df: Rows whose ``batch`` is treated as already stored. Not read again on restart.
    """
    headers_df = lake.spark.readStream.schema(_SCREENED_SCHEMA).parquet(
        _screened_responses_path(lake)
    )
    skip_reason = (
        when(col("status") == "failed", "failed")
        .when(col("after_end"), "after_end")
        .when(col("ends"), "end")
        .when(col("status") != "ok", "malformed")
    )
    batch = when(col("status") == "ok", col("batch"))
    skipped_df = headers_df.withColumns(
        {"decision": skip_reason, "batch": batch}
    ).dropna(subset="decision")

    deliveries_df = conform_to_schema(
        headers_df.where(skip_reason.isNull()), _HEADER_SCHEMA
    )
    stored_batches_df = conform_to_schema(
        _stream_stored_batches(lake, stored_df), _HEADER_SCHEMA
    ).fillna(0)
    candidates_df = deliveries_df.withColumn("stored", lit(False))
    candidates_df = candidates_df.union(
        stored_batches_df.withColumn("stored", lit(True))
    )
    tracked_df = _apply_with_state(
        candidates_df,
        ["batch"],
        _track_first_response,
        _CLAIMED_SCHEMA,
        "stored boolean, first bigint",
    )
    first_id = when(~col("stored"), col("first_response_id"))
    decision = when(col("stored"), "stored").when(col("response_id") == first_id, "new")
    classified_df = tracked_df.withColumns(
        {"decision": decision.otherwise("repeat"), "first_response_id": first_id}
    )
    log_table = tables.RESPONSE_DECISIONS
    decisions_df = conform_to_schema(skipped_df, log_table.schema).union(
        conform_to_schema(classified_df, log_table.schema)
    )
    return sink.append_stream_to_table(lake, log_table, decisions_df, trigger_interval)


def _screened_responses_path(lake: Lake) -> str:
    return f"{lake.root}/screened_responses"


def _stream_stored_batches(lake: Lake, stored_df: DataFrame) -> DataFrame:
    """Return a stream that emits the stored batch IDs once, in the first micro-batch."""
    spark = lake.spark
    pointer_path = f"{lake.root}/stored_batches/folder.txt"
    if not files.exists(spark, pointer_path):
        dir_name = uuid.uuid4().hex
        stored_df.select("batch").distinct().write.parquet(
            f"{lake.root}/stored_batches/{dir_name}"
        )
        files.write_file_if_absent(spark, pointer_path, dir_name.encode())
    dir_name = files.read_bytes(spark, pointer_path).decode()
    return spark.readStream.schema("batch bigint").parquet(
        f"{lake.root}/stored_batches/{dir_name}"
    )


def _apply_with_state(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    func: Callable,
    output_schema: str,
    state: str,
) -> DataFrame:
    ship_package(stream_df.sparkSession)
    no_timeout = GroupStateTimeout.NoTimeout
    return stream_df.groupBy(*key_cols).applyInPandasWithState(
        func, output_schema, state, "append", no_timeout
    )


def _concat_sorted_by_response(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """Concatenate and sort one key's headers for one micro-batch.

    Memory use is bounded by the source's per-trigger limit.
    """
    return pd.concat(frames).sort_values(["arrival", "response_id"], ignore_index=True)


def _flag_after_feed_end(
    _, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    headers_pdf = _concat_sorted_by_response(frames)
    headers_pdf["after_end"] = state.exists | (
        headers_pdf.ends.cumsum() > headers_pdf.ends
    )
    if headers_pdf.ends.any():
        state.update((True,))
    yield headers_pdf[headers_pdf.own].drop(columns=["lane", "own"])


def _track_first_response(
    _, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    candidates_pdf = _concat_sorted_by_response(frames)
    if not state.exists:
        state.update(
            (bool(candidates_pdf.stored.any()), int(candidates_pdf.response_id[0]))
        )
    is_stored, first_id = state.get
    yield candidates_pdf[~candidates_pdf.stored].assign(
        stored=is_stored, first_response_id=first_id
    )
