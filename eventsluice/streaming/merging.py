"""Consumers that deduplicate or upsert into their table instead of only appending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventsluice.operators.gate import accepted, classify
from eventsluice.operators.merge import insert_absent, upsert_latest
from eventsluice.schema import EventSchema
from eventsluice.sinks.table import Batch, Table, origin
from eventsluice.streaming.batches import start_batch_writer


def start_deduplicating(
    deliveries: DataFrame, schema: EventSchema, table: Table, every: str | None = None
) -> StreamingQuery:
    """Load accepted events, deduplicated by payload regardless of how far apart duplicates arrive.

    Each row stores its payload's SHA-256 hash as its origin, so the table is the only state.
    Identical payloads have the same date, so each batch is only compared with the date partitions it touches.
    """

    def write_batch(events: DataFrame, batch: Batch) -> None:
        insert_absent(table, events, batch)

    events = accepted(
        classify(deliveries, schema), origin("payload", "sha2(payload, 256)")
    )
    return start_batch_writer(
        events, f"deduplicate-{schema.key}", [table], write_batch, every
    )


def start_upserting(
    deliveries: DataFrame,
    schema: EventSchema,
    table: Table,
    key: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest accepted row for each value of the ``key`` column; see ``upsert_latest``."""

    def write_batch(events: DataFrame, batch: Batch) -> None:
        upsert_latest(table, events, key, batch)

    return start_batch_writer(
        accepted(classify(deliveries, schema)),
        f"upsert-{schema.key}",
        [table],
        write_batch,
        every,
    )
