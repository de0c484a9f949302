"""Parse schemaless feed bodies as Spark VARIANT, which preserves each value's JSON type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    forall,
    get,
    left,
    lit,
    schema_of_variant,
    size,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from coppice.functions.numbers import parse_int32

# Read at query planning time. Without this setting, a body with duplicate keys fails to parse.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Maps the two-letter prefix of a Spark type name to its JSON type. All other types are numbers.
_JSON_TYPES = {
    "VO": "null",
    "BO": "boolean",
    "ST": "string",
    "AR": "array",
    "OB": "object",
}


def parse_json_strict(text: Column) -> Column:
    """Parse a string containing exactly one JSON value; return null for any other input.

    ``try_parse_json`` ignores trailing content after the first value. To detect it, the input is
    wrapped in an array followed by its own hash, a sentinel that the input cannot forge.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def unwrap_value(items: Column) -> Column:
        has_sentinel = try_variant_get(get(items, 1), "$", "bigint") == sentinel
        return when(has_sentinel, get(items, 0))

    return transform(
        array(try_variant_get(wrapped, "$", "array<variant>")), unwrap_value
    )[0]


def json_type(value: Column) -> Column:
    """Return the JSON type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    type_by_prefix = create_map(
        *(lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    prefix = left(coalesce(schema_of_variant(value), lit("VOID")), lit(2))
    return coalesce(try_element_at(type_by_prefix, prefix), lit("number"))


def object_fields(value: Column) -> Column:
    """Return a JSON object's fields as a map, or null if the value is not an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def extract_response_rows(envelope: Column) -> Column:
    """Extract the data rows from a response body's ``object_fields``; null unless the body is valid."""
    batch_number, data = (
        try_element_at(envelope, lit(key)) for key in ("batch_number", "data")
    )
    is_int_or_string = schema_of_variant(batch_number).isin("BIGINT", "STRING")
    has_batch_number = (
        is_int_or_string
        & parse_int32(try_variant_get(batch_number, "$", "string")).isNotNull()
    )

    def validate_rows(rows: Column) -> Column:
        return when((size(rows) > 0) & forall(rows, lambda row: row.isNotNull()), rows)

    rows = try_variant_get(data, "$", "array<array<variant>>")
    return when(has_batch_number, transform(array(rows), validate_rows)[0])
