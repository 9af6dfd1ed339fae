"""Strict type validation and conversion of JSON values to their declared schema types.

Spark's casts are too lenient for this: they accept ``"1d"`` as a number, ``"yes"`` as true and
``"2024"`` as a date. Strings are therefore validated against a regex before casting.
"""

from __future__ import annotations

from dataclasses import replace

from eventsluice.functions.json_values import JsonValue
from eventsluice.functions.sql import first_match, literal
from eventsluice.functions.times import from_epoch_micros, from_epoch_seconds

# Accepted string formats for each type.
INTEGER_PATTERN = r"-?[0-9]+"
FLOAT_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = (
    DATE_PATTERN
    + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?"
)

# The variant type that is always valid for each declared type. Most values have it and need no content check.
NATIVE_VARIANT_TYPES = {
    "STRING": "STRING",
    "INTEGER": "BIGINT",
    "FLOAT": "DECIMAL",
    "BOOLEAN": "BOOLEAN",
}

# These types have no native JSON representation, so conversion reads the value's content several times.
STRING_ENCODED_TYPES = ("DATE", "TIMESTAMP")


def convert_value(value: JsonValue, type_name: str) -> str:
    """Convert a value to its declared type; return null if it is null, missing or invalid."""
    return _CONVERTERS[type_name](value)


def passes_fast_type_check(value: JsonValue, type_name: str) -> str:
    """Run a fast-path check that a value is null or valid for the type. Values that fail may still be valid."""
    if type_name not in NATIVE_VARIANT_TYPES:
        return f"{value.is_null} OR {convert_value(value, type_name)} IS NOT NULL"
    integer_clause = f" OR {value.is_integer}" if type_name == "FLOAT" else ""
    return f"startswith({value.stored}, '{NATIVE_VARIANT_TYPES[type_name]}') OR {value.is_null}{integer_clause}"


def is_type_mismatch(variant: str, type_expr: str) -> str:
    """Check whether a variant is non-null and invalid for the type that ``type_expr`` names in each row."""
    bound_value = JsonValue.of("given")
    value = replace(bound_value, string="content")
    cast_fails = first_match(
        (f"{type_expr} = '{name}'", f"{convert_value(value, name)} IS NULL")
        for name in _CONVERTERS
    )
    # A single-element array binds the expression to a lambda variable, so it is evaluated only once.
    is_invalid = f"exists(array({bound_value.string}), content -> {cast_fails})"
    return f"exists(array({variant}), given -> NOT is_variant_null(given) AND {is_invalid})"


def finite_or_null(number: str) -> str:
    """Return the double if it is finite, otherwise null."""
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"


def _matches_pattern(value: JsonValue, pattern: str) -> str:
    anchored = rf"\A{pattern}\z"
    return f"{value.string} RLIKE {literal(anchored)}"


def _to_string(value: JsonValue) -> str:
    return f"IF({value.is_container}, NULL, try_cast({value.variant} AS string))"


def _to_integer(value: JsonValue) -> str:
    return f"IF({value.is_integer} OR {_matches_pattern(value, INTEGER_PATTERN)}, try_cast({value.variant} AS bigint), NULL)"


def _to_float(value: JsonValue) -> str:
    number = f"try_cast({value.variant} AS double)"
    always_finite = f"startswith({value.stored}, 'DECIMAL') OR {value.is_integer}"
    may_overflow = f"{value.is_float} OR {_matches_pattern(value, FLOAT_PATTERN)}"
    return f"IF({always_finite} OR IF({may_overflow}, abs({number}) < double('inf'), false), {number}, NULL)"


def _to_boolean(value: JsonValue) -> str:
    return f"IF({value.is_boolean} OR {value.string} IN ('true', 'false'), try_cast({value.variant} AS boolean), NULL)"


def _to_date(value: JsonValue) -> str:
    return f"IF({_matches_pattern(value, DATE_PATTERN)}, try_cast({value.string} AS date), NULL)"


def _to_timestamp(value: JsonValue) -> str:
    text = value.string
    # Spark's cast rejects offsets beyond 18 hours, so parse the local time as UTC and subtract the offset.
    has_offset = f"substr({text}, -6, 1) IN ('+', '-')"
    local_as_utc = f"concat(substr({text}, 1, length({text}) - IF({has_offset}, 6, int(endswith({text}, 'Z')))), 'Z')"
    offset_minutes = (
        f"try_cast(try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE) AS int)"
    )
    micros = f"unix_micros(try_cast({local_as_utc} AS timestamp_ltz)) - IF({has_offset}, {offset_minutes}, 0) * 60000000L"
    return f"IF({_matches_pattern(value, TIMESTAMP_PATTERN)}, {from_epoch_micros(micros)}, {from_epoch_seconds(value.number)})"


_CONVERTERS = {
    "TIMESTAMP": _to_timestamp,
    "DATE": _to_date,
    "FLOAT": _to_float,
    "INTEGER": _to_integer,
    "BOOLEAN": _to_boolean,
    "STRING": _to_string,
}
