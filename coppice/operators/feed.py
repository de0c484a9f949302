"""Classify landed feed responses and determine which deliveries to ingest.

Bodies are large but the metadata needed to classify them is small, so ``classify_responses``
reduces each response to a *header* as it is read, and all sorts and joins run on headers. Responses
are ordered by ``received_at``, then ``response_id``; rows sharing a ``response_id`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    lag,
    lit,
    shiftright,
    struct,
    when,
)

from coppice.functions import envelopes
from coppice.operators.ordered import with_preceding_aggregates

# An empty envelope signals the end of a feed; an unparseable body is treated the same way.
END_OF_FEED_STATUSES = ("empty", "invalid_json")

# Delay in seconds before the first, second and third attempt of a poll.
BACKOFF_SECONDS = (0, 2, 3)


def is_successful_response() -> Column:
    return coalesce(col("http_status") < 400, lit(False))


def _response_order() -> Column:
    return struct("received_at", "response_id")


def _end_order() -> Column:
    return struct(
        col("ended_at").alias("received_at"),
        col("end_response_id").alias("response_id"),
    )


def with_status(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``status`` and, for ``ok`` responses, its ``batch`` and ``data``."""
    body = when(is_successful_response(), col("body"))
    # Parse inside a generator (explode) so it runs once: filters on its fields are not pushed down.
    parsed_df = responses_df.withColumn(
        "_parsed", explode(array(envelopes.parse_body(body)))
    )
    envelope = col("_parsed")
    is_ok = col("status") == "ok"
    status = when(
        is_successful_response(), envelopes.body_kind(col("body"), envelope)
    ).otherwise("failed")
    return parsed_df.withColumn("status", status).select(
        *responses_df.columns,
        "status",
        when(is_ok, envelopes.batch_number(envelope)).alias("batch"),
        when(is_ok, envelopes.data_rows(envelope)).alias("data"),
    )


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Return one header per response with its group, timestamp, status, batch and row count."""
    n_rows = array_size("data").cast("bigint").alias("n_rows")
    return (
        with_status(responses_df)
        .select("response_id", "group_number", "received_at", "status", "batch", n_rows)
        .distinct()
    )


def find_feed_ends(
    headers_df: DataFrame,
    end_statuses: Sequence[str] = END_OF_FEED_STATUSES,
    known_ends_df: DataFrame | None = None,
) -> DataFrame:
    """Return each group's first end-of-feed response, including known ends from previous runs."""
    ends_df = headers_df.filter(col("status").isin(list(end_statuses))).select(
        "group_number",
        col("received_at").alias("ended_at"),
        col("response_id").alias("end_response_id"),
        col("status").alias("end_reason"),
    )
    if known_ends_df is not None:
        ends_df = ends_df.unionByName(known_ends_df)
    earliest_end = F.min(struct("ended_at", "end_response_id", "end_reason"))
    return (
        ends_df.groupBy("group_number")
        .agg(earliest_end.alias("end"))
        .select("group_number", "end.*")
    )


def summarize_feed_ends(headers_df: DataFrame) -> DataFrame:
    """Return each group's end of feed with counts of successful responses before and after it."""
    is_successful = col("status") != "failed"
    is_before_end = col("ended_at").isNull() | (_response_order() < _end_order())
    is_after_end = col("ended_at").isNotNull() & (_response_order() > _end_order())
    return (
        headers_df.join(find_feed_ends(headers_df), "group_number", "left")
        .groupBy(
            "group_number",
            col("ended_at").isNotNull().alias("ended"),
            "end_response_id",
            "ended_at",
            "end_reason",
        )
        .agg(
            count_if(is_successful & is_before_end).alias("n_before"),
            count_if(is_successful & is_after_end).alias("n_after"),
            count_if((col("status") == "ok") & is_after_end).alias("lost_deliveries"),
        )
    )


def _find_first_deliveries(
    deliveries_df: DataFrame, stored_df: DataFrame | None
) -> DataFrame:
    """Return the first response to deliver each batch, and whether the batch is already stored."""
    first_deliveries_df = deliveries_df.groupBy("batch").agg(
        F.min(_response_order())["response_id"].alias("first_response_id")
    )
    if stored_df is None:
        return first_deliveries_df.withColumn("_stored", lit(None).cast("boolean"))
    stored_df = stored_df.select("batch").distinct().withColumn("_stored", lit(True))
    return first_deliveries_df.join(stored_df, "batch", "left")


def _delivery_decision() -> Column:
    is_first = col("response_id") == col("first_response_id")
    return when(col("_stored"), "stored").when(is_first, "new").otherwise("repeat")


def classify_deliveries(headers_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Classify the batch of each ``ok`` response as ``stored``, ``new`` or ``repeat``.

    ``late`` flags a batch that arrived after a higher-numbered batch in the same group. End-of-feed
    markers are ignored.
    """
    deliveries_df = with_preceding_aggregates(
        headers_df.filter(col("status") == "ok").drop("status", "n_rows"),
        by=["group_number"],
        order=["received_at", "response_id"],
        maxima={"_highest": col("batch")},
    )
    is_late = coalesce(col("_highest") > col("batch"), lit(False))
    return deliveries_df.join(
        _find_first_deliveries(deliveries_df, stored_df), "batch"
    ).select(
        "response_id",
        "batch",
        "first_response_id",
        _delivery_decision().alias("decision"),
        is_late.alias("late"),
    )


def with_outcome(
    headers_df: DataFrame, ends_df: DataFrame, stored_df: DataFrame | None = None
) -> DataFrame:
    """Add each response's ``outcome``. Only rows from ``new`` responses should be stored.

    The other outcomes are ``failed``, ``end_of_feed``, ``after_end``, ``malformed``, ``stored``
    (the batch is in ``stored_df``) and ``repeat`` (an earlier response in ``headers_df`` delivered
    the batch).
    """
    has_ended = col("ended_at").isNotNull()
    rejection_reason = (
        when(col("status") == "failed", "failed")
        .when(has_ended & (_response_order() == _end_order()), "end_of_feed")
        .when(has_ended & (_response_order() > _end_order()), "after_end")
        .when(col("status") != "ok", "malformed")
    )
    flagged_df = headers_df.join(ends_df, "group_number", "left").select(
        *headers_df.columns, rejection_reason.alias("outcome")
    )
    eligible_df = flagged_df.filter(col("outcome").isNull())
    classified_df = eligible_df.join(
        _find_first_deliveries(eligible_df, stored_df), "batch"
    ).select(*headers_df.columns, _delivery_decision().alias("outcome"))
    return classified_df.union(flagged_df.filter(col("outcome").isNotNull()))


def find_batch_gaps(headers_df: DataFrame) -> DataFrame:
    """Return the ranges of batch numbers missing between the batches each group received.

    Batch numbers are 32-bit, so using the upper 16 bits as a block number limits the partitions of
    both windows to 65,536 rows, however large a group is.
    """
    received_df = (
        headers_df.filter(col("status") == "ok")
        .select("group_number", "batch", shiftright("batch", 16).alias("block"))
        .distinct()
    )
    block_window = Window.partitionBy("group_number", "block").orderBy("batch")
    within_block_df = received_df.select(
        "group_number", lag("batch").over(block_window).alias("before"), "batch"
    )
    blocks_df = received_df.groupBy("group_number", "block").agg(
        F.min("batch").alias("batch"), F.max("batch").alias("last")
    )
    group_window = Window.partitionBy("group_number").orderBy("block")
    cross_block_df = blocks_df.select(
        "group_number", lag("last").over(group_window).alias("before"), "batch"
    )
    return (
        within_block_df.union(cross_block_df)
        .select(
            "group_number",
            (col("before") + 1).alias("first_missing"),
            (col("batch") - 1).alias("last_missing"),
            (col("batch") - col("before") - 1).alias("n_missing"),
        )
        .filter(col("n_missing") > 0)
    )


def resolve_poll_outcomes(responses_df: DataFrame) -> DataFrame:
    """Resolve each poll from its first successful attempt, or its last attempt if all failed."""
    poll_key = ["group_number", "poll_id"]
    max_attempts = len(BACKOFF_SECONDS)
    attempts_df = (
        responses_df.filter(col("attempt").between(1, max_attempts))
        .select(*poll_key, "attempt", "response_id", "http_status")
        .distinct()
    )
    attempt_struct = struct("attempt", "response_id", "http_status")
    deciding_attempts_df = attempts_df.groupBy(*poll_key).agg(
        coalesce(
            F.min(when(is_successful_response(), attempt_struct)), F.max(attempt_struct)
        ).alias("deciding")
    )
    resolved_df = (
        attempts_df.join(deciding_attempts_df, poll_key)
        .groupBy(*poll_key, "deciding")
        .agg(
            count_if(
                ~is_successful_response() & (attempt_struct <= col("deciding"))
            ).alias("failures")
        )
        .select(*poll_key, "deciding.*", "failures")
    )
    outcome = (
        when(is_successful_response(), "answered")
        .when(col("attempt") == max_attempts, "failed")
        .otherwise("unfinished")
    )
    cumulative_backoff = lit(
        [sum(BACKOFF_SECONDS[:n]) for n in range(1, max_attempts + 1)]
    )
    return resolved_df.select(
        *poll_key,
        outcome.alias("outcome"),
        "response_id",
        "attempt",
        "http_status",
        "failures",
        element_at(cumulative_backoff, col("attempt")).alias("waited_seconds"),
    )
