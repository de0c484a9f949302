"""Display names and string formatting for output columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    replace,
    timestamp_add,
    translate,
    unix_seconds,
    when,
)

from coppice.spec import DatasetSpec

UNKNOWN_CLASS = "Unknown"


def class_name(label: Column, spec: DatasetSpec) -> Column:
    """Map a class label to its display name, or ``Unknown`` if it is null or unmapped."""
    cases = [(label == class_id, name) for class_id, name in spec.class_names.items()]
    return coalesce(*(when(*case) for case in cases), lit(UNKNOWN_CLASS))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def compact_utc(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss`` in UTC, regardless of the session time zone."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_timestamp = timestamp_add("SECOND", unix_seconds(time), epoch)
    return translate(utc_timestamp.cast("string"), "-: ", "")


def four_decimals(number: Column) -> Column:
    """Format the exact binary value to four decimals, rounding half to even (0.90625 -> 0.9062).

    ``format_string`` and ``round`` instead use the shortest decimal representation and round half up.
    """
    # The double nearest to 0.00005 is slightly larger, but Java's formatter treats it as a tie.
    number = when(F.abs(number) == 0.00005, number * 2).otherwise(number)
    formatted = call_function("format_number", number, lit("0.0000"))
    return replace(formatted, lit("∞"), lit("inf"))
