"""In-memory tables loaded from a data folder, with groupings shared by multiple plans."""

from __future__ import annotations

from collections import defaultdict, namedtuple
from datetime import datetime
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.brute_force.rules import (
    SALE_FIELDS,
    validate_document,
    document,
    find_entry_error,
    source_of,
)

Pair = namedtuple("Pair", "key delivery sent outcome")
Line = namedtuple("Line", "file_id line_no outcome")


def group_by(items, key) -> dict:
    grouped = defaultdict(list)
    for item in items:
        grouped[key(item)].append(item)
    return dict(grouped)


def truncate_to_hour(ts: datetime) -> datetime:
    return ts.replace(minute=0, second=0, microsecond=0)


def validate_deliveries(deliveries, fields, time_zone="UTC") -> list:
    return [
        (delivery, validate_document(document(delivery.payload), fields, time_zone))
        for delivery in deliveries
    ]


def get_accepted_rows(deliveries, fields) -> list[tuple]:
    return [
        outcome.row
        for _, outcome in validate_deliveries(deliveries, fields)
        if outcome.accepted
    ]


class Tables:
    def __init__(self, path: str):
        self.path = path
        self.rows = cache(self._read)

    def _read(self, name: str) -> list:
        table = pq.read_table(f"{self.path}/{name}.parquet")
        row_type = namedtuple("Row", table.column_names)
        return [row_type(**row) for row in table.to_pylist()]

    def entries(self, name: str = "schema_catalogue") -> dict[str, dict[str, str]]:
        return {
            key: {field["name"]: field["type"] for field in field_list}
            for key, field_list in self.rows(name)
            if not find_entry_error(field_list)
        }

    def subscription(self, name: str | None) -> list:
        return [
            delivery for delivery in self.deliveries if delivery.subscription == name
        ]

    @property
    def sales(self) -> list:
        return self.rows("sale_messages")

    @property
    def registrations(self) -> list:
        return self.rows("registration_messages")

    @cached_property
    def deliveries(self) -> list:
        return self.sales + self.registrations + self.rows("other_messages")

    @cached_property
    def objects(self) -> list:
        parsed = (
            (delivery, document(delivery.payload)) for delivery in self.deliveries
        )
        return [(delivery, doc) for delivery, doc in parsed if isinstance(doc, dict)]

    @cached_property
    def pairs(self) -> list[Pair]:
        return [
            Pair(key, delivery, document(delivery.payload), outcome)
            for key, fields in self.entries().items()
            for delivery, outcome in validate_deliveries(
                self.subscription(source_of(key)), fields
            )
        ]

    @property
    def distinct_pairs(self) -> list[Pair]:
        return list({(pair.key, pair.delivery): pair for pair in self.pairs}.values())

    @property
    def accepted_pairs(self) -> list[Pair]:
        return [pair for pair in self.pairs if pair.outcome.accepted]

    @cached_property
    def lines(self) -> list[Line]:
        return [
            Line(file.file_id, line_no, validate_document(document(line), SALE_FIELDS))
            for file in self.rows("sale_archive")
            for line_no, line in enumerate(file.content.split(b"\n"), 1)
            if line.strip(b" \t\r")
        ]
