"""Validation of scoring requests, each of which contains an array of ``records``.

Every measure in a record must be present and finite; integer measures must be whole numbers and
within range. Categories are optional. Requests are validated on the array before it is exploded,
so no check needs a shuffle. Rows with the same ``request_id`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exists,
    posexplode,
    rint,
    size,
    struct,
    when,
)

from coppice.functions.numbers import is_finite
from coppice.operators.copies import deduplicate_by_key
from coppice.operators.ordered import with_preceding_aggregates
from coppice.spec import DatasetSpec

RECORD_KEY = ("request_id", "record_index")


def _measure_errors(record: Column, spec: DatasetSpec) -> list[Column]:
    """Return one column per measure: ``<measure>:<error>`` for its first failed check, or null."""
    errors = []
    for name in spec.measures:
        value = record[name]
        error = when(value.isNull(), f"{name}:missing")
        error = error.when(~is_finite(value), f"{name}:not_finite")
        if name in spec.integer_measures:
            error = error.when(value != rint(value), f"{name}:not_integer")
        if name in spec.request_ranges:
            error = error.when(
                ~value.between(*spec.request_ranges[name]), f"{name}:out_of_range"
            )
        errors.append(error)
    return errors


def record_errors(record: Column, spec: DatasetSpec) -> Column:
    """Return a record's errors as a comma-separated string, which is empty if it is valid."""
    return concat_ws(",", *_measure_errors(record, spec))


def rejection_reason(spec: DatasetSpec) -> Column:
    """Return ``no_records`` or ``invalid_record`` if the request fails validation, otherwise null."""
    has_invalid_record = exists(
        "records", lambda record: coalesce(*_measure_errors(record, spec)).isNotNull()
    )
    has_no_records = col("records").isNull() | (size("records") == 0)
    return when(has_no_records, "no_records").when(has_invalid_record, "invalid_record")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``.

    Streaming queries keep every id in state; batch queries shuffle only the duplicated rows.
    """
    if requests.isStreaming:
        return requests.dropDuplicates(["request_id"])
    return deduplicate_by_key(requests, "request_id")


def explode_records(requests: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return one row per record with the request columns, ``record_index``, its fields and ``errors``."""
    request_cols = [name for name in requests.columns if name != "records"]
    exploded = requests.select(
        *request_cols, posexplode("records").alias("record_index", "record")
    )
    errors = record_errors(col("record"), spec).alias("errors")
    return exploded.select(*request_cols, "record_index", "record.*", errors)


def build_validation_report(requests: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Report each record's errors and whether its request is valid as a whole."""
    request_valid = rejection_reason(spec).isNull().alias("request_valid")
    validated = requests.select("request_id", "records", request_valid)
    return explode_records(deduplicate_requests(validated), spec).select(
        *RECORD_KEY, (col("errors") == "").alias("valid"), "errors", "request_valid"
    )


def join_loads_as_of(requests: DataFrame, loads: DataFrame) -> DataFrame:
    """Match each request to the latest load on its server at or before its arrival, if any.

    This as-of join unions both inputs into one timeline per server, where each request takes the
    latest preceding load. Only ids and timestamps are shuffled, and a high-traffic server's rows
    are spread across many tasks to avoid skew.
    """
    load_struct = struct(
        col("requested_at").alias("at"), "load_id", "model_name", "model_version"
    )
    load_events = loads.select(
        "server_id",
        col("requested_at").alias("at"),
        "load_id",
        load_struct.alias("load"),
    )
    request_events = requests.select(
        "server_id", col("received_at").alias("at"), "request_id"
    )
    # A load's null ``request_id`` sorts first, so it matches a request with the same timestamp.
    timeline = with_preceding_aggregates(
        request_events.distinct().unionByName(load_events, allowMissingColumns=True),
        by=["server_id"],
        order=["at", "request_id", "load_id"],
        maxima={"in_force": col("load")},
    )
    return timeline.filter(col("request_id").isNotNull()).select(
        "request_id",
        "in_force.load_id",
        "in_force.model_name",
        "in_force.model_version",
    )
