"""Event schemas: the declared fields of one event type, and the rules they must meet."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The type names that a schema may declare, and the column type each is stored as.
STORED_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}

# The envelope: the four fields that every event carries, and their types.
ENVELOPE_FIELDS = {
    "event_timestamp": "TIMESTAMP",
    "event_name": "STRING",
    "event_version": "INTEGER",
    "date": "DATE",
}

_FIELD_NAME_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class InvalidSchema(ValueError):
    """No consumer can run under this schema key."""

    def __init__(self, key: str, problem: str):
        super().__init__(f"schema {key!r} is refused: {problem}")
        self.problem = problem


@dataclass(frozen=True)
class Field:
    """A declared field. ``required`` matters only to the optional null check."""

    name: str
    type: str
    required: bool = False


def find_schema_error(fields: Sequence[Field]) -> str | None:
    """Name the first rule that the fields break, or return None if they make a valid schema."""
    if not fields:
        return "empty_schema"
    if not all(
        isinstance(field.name, str) and _FIELD_NAME_PATTERN.fullmatch(field.name)
        for field in fields
    ):
        return "bad_name"
    if len({field.name.lower() for field in fields}) < len(fields):
        return "repeated_name"
    if not all(
        isinstance(field.type, str) and field.type in STORED_TYPES for field in fields
    ):
        return "unknown_type"
    if not ENVELOPE_FIELDS.items() <= {(field.name, field.type) for field in fields}:
        return "bad_envelope"
    return None


def default_subscription(key: str) -> str | None:
    """The subscription that a schema key reads by convention; a key without underscore has none."""
    return key[: key.rindex("_")] + "_subscription" if "_" in key else None


@dataclass(frozen=True)
class EventSchema:
    """A valid schema under its catalogue key; building an invalid one raises ``InvalidSchema``."""

    key: str
    fields: tuple[Field, ...]

    def __post_init__(self):
        problem = find_schema_error(self.fields)
        if problem:
            raise InvalidSchema(self.key, problem)

    @classmethod
    def with_body(cls, key: str, /, **body: str) -> EventSchema:
        """Wrap ``name=TYPE`` fields in the envelope, in the usual order with ``date`` last."""
        *head, date = (
            Field(name, type_name, required=True)
            for name, type_name in ENVELOPE_FIELDS.items()
        )
        return cls(
            key,
            (
                *head,
                *(Field(name, type_name) for name, type_name in body.items()),
                date,
            ),
        )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def body(self) -> list[Field]:
        """The declared fields outside the envelope."""
        return [field for field in self.fields if field.name not in ENVELOPE_FIELDS]

    @property
    def subscription(self) -> str | None:
        return default_subscription(self.key)

    @property
    def struct(self) -> StructType:
        """The columns of this schema's table."""
        return StructType(
            [StructField(field.name, STORED_TYPES[field.type]) for field in self.fields]
        )

    @property
    def text(self) -> str:
        """The fields as ``name:TYPE,...``. Two schemas can share a table exactly when this is equal."""
        return ",".join(f"{field.name}:{field.type}" for field in self.fields)
