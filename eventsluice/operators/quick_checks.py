"""Fast-path field validation for messages whose schemas are selected per row.

Spark interprets loops over arrays, so looping over a schema's fields costs as much as parsing the message.
A fixed list of checks uses code generation instead. Each check has one type, and the message's schema
group determines which field it validates. Most messages pass every check and skip the loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from eventsluice.functions.conversions import (
    STRING_ENCODED_TYPES,
    passes_fast_type_check,
)
from eventsluice.operators.frames import add_columns_evaluated_once
from eventsluice.operators.payloads import with_variant_columns
from eventsluice.schema import EventSchema

# Maximum checks per type. A schema with fields that these don't cover always falls back to full validation.
_MAX_CHECKS_BY_TYPE = {
    "STRING": 6,
    "INTEGER": 3,
    "FLOAT": 3,
    "BOOLEAN": 2,
    "DATE": 1,
    "TIMESTAMP": 2,
}
_UNSATISFIABLE_MASK = -1


class FastPathChecks:
    """Type checks for named schema groups. Each passing check sets one bit in a message's ``_marks`` bitmask."""

    def __init__(self, groups: Mapping[str, Sequence[EventSchema]]):
        self._types: list[str] = []
        self._fields: dict[str, list[str | None]] = {group: [] for group in groups}
        for type_name, max_checks in _MAX_CHECKS_BY_TYPE.items():
            fields_by_group = {
                group: _get_field_names_by_type(schemas, type_name)
                for group, schemas in groups.items()
            }
            num_checks = max(
                (
                    len(names)
                    for names in fields_by_group.values()
                    if len(names) <= max_checks
                ),
                default=0,
            )
            self._types += [type_name] * num_checks
            for group, names in fields_by_group.items():
                self._fields[group] += (names + [None] * num_checks)[:num_checks]

    def fields(self, group: str) -> list[str | None]:
        """Return the field that each check validates for a group, with None for unused checks."""
        return self._fields[group]

    def marks_needed(self, group: str, schema: EventSchema) -> int:
        """Return the bitmask required to confirm that all of a schema's body fields are present and correctly typed."""
        bit_by_check = {
            check: 1 << index
            for index, check in enumerate(zip(self._fields[group], self._types))
        }
        required_bits = [
            bit_by_check.get((field.name, field.type)) for field in schema.body
        ]
        return _UNSATISFIABLE_MASK if None in required_bits else sum(required_bits)

    def with_marks(self, parsed_df: DataFrame, fields_column: str) -> DataFrame:
        """Add the ``_marks`` bitmask and temporary columns. ``fields_column`` holds each row's ``fields`` list."""
        checks = {str(index): type_name for index, type_name in enumerate(self._types)}
        fields_df, values = with_variant_columns(
            parsed_df,
            {index: f"members[get({fields_column}, {index})]" for index in checks},
            reread=[
                index
                for index, type_name in checks.items()
                if type_name in STRING_ENCODED_TYPES
            ],
        )
        bit_exprs = (
            f"IF({passes_fast_type_check(values[index], checks[index])}, {1 << int(index)}, 0)"
            for index in checks
        )
        return add_columns_evaluated_once(
            fields_df, _marks=" | ".join(["0", *bit_exprs])
        )


def _get_field_names_by_type(
    schemas: Sequence[EventSchema], type_name: str
) -> list[str]:
    return sorted(
        {
            field.name
            for schema in schemas
            for field in schema.body
            if field.type == type_name
        }
    )
