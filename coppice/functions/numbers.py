"""Lenient numeric parsing and checks for missing or non-finite values."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, nanvl, try_divide, when

# Spark's cast validates the syntax, but also accepts "1d", "1f", "NaN", "inf" and hexadecimal floats.
_DECIMAL_CHARS_PATTERN = r"\A[0-9 .eE+-]+\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def is_finite(number: Column) -> Column:
    """Return false for NaN or infinity, and null for null. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def nan_to_null(number: Column) -> Column:
    return nanvl(number, lit(None).cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, ignoring surrounding spaces; null if invalid."""
    number = when(text.rlike(_DECIMAL_CHARS_PATTERN), text.try_cast("double"))
    # x % inf is x if x is finite and NaN otherwise. An explicit check would parse the string twice.
    return nan_to_null(number % float("inf"))


def parse_int32(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces; null if invalid or outside int32."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def round_to_int32(number: Column) -> Column:
    """Round half away from zero, returning null on int32 overflow."""
    return F.round(number).try_cast("int")


def is_present(column_name: str, is_float: bool) -> Column:
    """Check that a column is neither null nor NaN. Empty strings count as present."""
    column = col(column_name)
    return column.isNotNull() & ~isnan(column) if is_float else column.isNotNull()


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
