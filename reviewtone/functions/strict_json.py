"""Strict JSON validation. Spark's built-in readers tolerate trailing text, non-standard quotes and duplicate keys."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_valid_utf8,
    lit,
    regexp_replace,
    schema_of_variant,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)

from reviewtone.functions.numbers import ColumnOrName, column

# Randomized so that crafted input cannot spoof the sentinel.
_SENTINEL = secrets.token_hex(16)


def is_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one strictly valid JSON value of any type. Never returns null.

    The variant parser is strict, but stops after the first value. The text is therefore wrapped in an array
    and followed by a sentinel, which parses as the second element only if the text is one complete value.
    """
    parsed = try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]')))
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(_SENTINEL)


def json_error_reason(text: ColumnOrName, need_object: bool = False) -> Column:
    """Return the rejection reason (``empty``, ``bad_encoding``, ``not_json`` or ``not_object``), or null if valid."""
    text = column(text)
    reason = (
        when(text.isNull() | ~text.rlike(r"[^ \t\n\r]"), "empty")
        .when(~is_valid_utf8(text), "bad_encoding")
        .when(~is_json(text), "not_json")
    )
    return (
        reason.when(~text.rlike(r"^[ \t\n\r]*\{"), "not_object")
        if need_object
        else reason
    )


def on_one_line(json_text: ColumnOrName) -> Column:
    """Collapse valid JSON to a single line. Unescaped line breaks only occur between tokens, so no value changes."""
    return trim(regexp_replace(json_text, r"[\r\n]\s*", " "))


def variant_to_string(value: Column) -> Column:
    """Cast a variant holding a JSON string to a string. Return null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def variant_to_number_array(value: Column) -> Column:
    """Cast a variant array of numbers and nulls to ``array<double>``. Return null for any other type."""
    is_numeric = schema_of_variant(value).rlike(r"^ARRAY<(BIGINT|DECIMAL|DOUBLE|VOID)")
    return when(is_numeric, value.try_cast("array<double>"))
