"""The schema catalogue: job configuration that is fully validated before any job starts."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from urllib.request import urlopen

from pyspark.sql import DataFrame

from eventsluice.runtime import collect_settings
from eventsluice.schema import EventSchema, Field, InvalidSchema

_FETCH_TIMEOUT_SECONDS = 30


@dataclass(frozen=True)
class SchemaChange:
    """The old and new schema for one key; either is None if the entry is missing or invalid in that catalogue."""

    key: str
    old: EventSchema | None
    new: EventSchema | None

    @property
    def subscription(self) -> str:
        return (self.old or self.new).subscription

    @property
    def change(self) -> str:
        if self.old is None:
            return "added"
        if self.new is None:
            return "removed"
        return "same" if self.old.text == self.new.text else "changed"


@dataclass(frozen=True)
class Catalogue:
    """Valid schemas by key, plus the validation error for each invalid entry."""

    schemas: Mapping[str, EventSchema]
    refused: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, *schemas: EventSchema) -> Catalogue:
        return cls({schema.key: schema for schema in schemas})

    @classmethod
    def from_mapping(
        cls, entries: Mapping[str, Sequence[Mapping | None] | None]
    ) -> Catalogue:
        """Validate ``{key: [{"name": ..., "type": ..., "mode": ...}, ...]}``; ``mode`` is optional."""
        schemas, errors = {}, {}
        for key in sorted(entries):
            try:
                schemas[key] = EventSchema(
                    key, tuple(map(_parse_field, entries[key] or ()))
                )
            except InvalidSchema as error:
                errors[key] = error.problem
        return cls(schemas, errors)

    @classmethod
    def from_json(cls, text: str) -> Catalogue:
        return cls.from_mapping(json.loads(text))

    @classmethod
    def load(cls, location: str) -> Catalogue:
        """Fetch a JSON catalogue from a URL or a local file."""
        url = location if "://" in location else Path(location).resolve().as_uri()
        with urlopen(url, timeout=_FETCH_TIMEOUT_SECONDS) as response:
            return cls.from_json(response.read().decode())

    @classmethod
    def from_table(cls, entries_df: DataFrame) -> Catalogue:
        """Validate a table with one ``(schema_key, field_list)`` row per entry."""
        return cls.from_mapping(
            {
                row["schema_key"]: row["field_list"]
                for row in collect_settings(entries_df)
            }
        )

    def __iter__(self) -> Iterator[EventSchema]:
        return iter(self.schemas.values())

    def __contains__(self, key: str) -> bool:
        return key in self.schemas

    def __getitem__(self, key: str) -> EventSchema:
        if key not in self.schemas:
            raise InvalidSchema(key, self.refused.get(key, "not in the catalogue"))
        return self.schemas[key]

    def subscribed(self) -> list[EventSchema]:
        """Return the schemas whose key maps to a subscription."""
        return [schema for schema in self if schema.subscription]

    def changes_to(self, refreshed: Catalogue) -> list[SchemaChange]:
        """Diff the subscribed schemas of this catalogue against a newer catalogue."""
        keys = {schema.key for schema in (*self.subscribed(), *refreshed.subscribed())}
        return [
            SchemaChange(key, self.schemas.get(key), refreshed.schemas.get(key))
            for key in sorted(keys)
        ]


def group_by_subscription(
    items: Iterable[EventSchema | SchemaChange],
) -> dict[str, list]:
    """Group schemas or schema changes by subscription."""
    groups: dict[str, list] = {}
    for item in items:
        if item.subscription:
            groups.setdefault(item.subscription, []).append(item)
    return groups


def _parse_field(declared: Mapping | None) -> Field:
    declared = declared if isinstance(declared, Mapping) else {}
    return Field(
        declared.get("name"), declared.get("type"), declared.get("mode") == "REQUIRED"
    )
