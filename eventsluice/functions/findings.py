"""Validation check precedence. A validation result is a verdict plus the offending field.

These expressions read the ``read_fault``, ``members`` and ``envelope`` columns of a parsed message.
"""

from __future__ import annotations

from eventsluice.functions.conversions import NATIVE_VARIANT_TYPES, is_type_mismatch
from eventsluice.functions.json_values import JsonValue
from eventsluice.functions.sql import first_match, struct
from eventsluice.schema import EventSchema

# A schema encoded as a struct, for plans that select the schema per row.
SCHEMA_ENTRY_TYPE = (
    "struct<key: string, names: array<string>, required: array<string>, "
    "body: array<struct<name: string, type: string, natural: string>>>"
)


def entry_of(schema: EventSchema) -> dict:
    """Convert a schema to a ``SCHEMA_ENTRY_TYPE`` value."""
    return {
        "key": schema.key,
        "names": schema.names,
        "required": [field.name for field in schema.fields if field.required],
        "body": [
            {
                "name": field.name,
                "type": field.type,
                "natural": NATIVE_VARIANT_TYPES.get(field.type),
            }
            for field in schema.body
        ],
    }


def validation_result(verdict: str, field: str = "string(NULL)") -> str:
    return struct(verdict=verdict, field=field)


ACCEPTED_RESULT = validation_result("'accepted'")


def resolve_validation_result(missing_field_error: str, type_error: str) -> str:
    """Return a message's validation result, given the two schema-dependent check results (null if passed)."""
    read_error = f"IF(read_fault IS NULL, NULL, {validation_result('read_fault')})"
    return f"coalesce({read_error}, {missing_field_error}, envelope.fault, {type_error}, {ACCEPTED_RESULT})"


def validate_against_entry(entry: str) -> str:
    """Validate a message against a ``SCHEMA_ENTRY_TYPE`` value. Expression size is independent of schema width."""
    member = "members[declared.name]"
    is_native_type = f"declared.natural IS NOT NULL AND startswith(schema_of_variant({member}), declared.natural)"
    mismatches = f"filter({entry}.body, declared -> NOT ({is_native_type}) AND {is_type_mismatch(member, 'declared.type')})"
    missing_field_error = validation_result("'missing_field'", "wanted")
    type_error = validation_result("'type_mismatch'", "declared.name")
    return resolve_validation_result(
        f"get(transform(array_except({entry}.names, map_keys(members)), wanted -> {missing_field_error}), 0)",
        f"get(transform({mismatches}, declared -> {type_error}), 0)",
    )


def offending_value(verdict: str, field: str) -> str:
    """Return the offending field's value as JSON text, or both dates for a date mismatch."""
    return first_match(
        [
            (
                f"{verdict} = 'date_mismatch'",
                "concat(string(envelope.date), ' != ', string(envelope.event_day))",
            ),
            (f"{field} IS NOT NULL", JsonValue.of(f"members[{field}]").json_text),
        ]
    )
