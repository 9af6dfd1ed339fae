"""Helpers for building test data and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from eventsluice import Table

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
DELIVERY_SCHEMA = pa.schema(
    {
        "message_id": pa.int64(),
        "subscription": pa.string(),
        "publish_time": UTC_TIMESTAMP,
        "ordering_key": pa.string(),
        "producer": pa.string(),
        "payload": pa.binary(),
    }
)
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def make_event(
    name: str, event_time: datetime = NOON, /, **overrides: str | None
) -> bytes:
    """Build an event payload with a valid envelope. Overrides are raw JSON text; None omits the field."""
    fields = {
        "event_timestamp": f"{event_time.timestamp():.6f}",
        "event_name": f'"{name}"',
        "event_version": "1",
        "date": f'"{event_time.date()}"',
    } | overrides
    return (
        "{"
        + ",".join(
            f'"{key}":{value}' for key, value in fields.items() if value is not None
        )
        + "}"
    ).encode()


def make_sale(event_time: datetime = NOON, **overrides: str | None) -> bytes:
    body = {
        "user_id": '"8"',
        "transaction_id": '"t-0"',
        "column_1": "6.55",
        "column_2": '"2024-01-01T00:00:07Z"',
        "column_3": "true",
    }
    return make_event("sale_complete", event_time, **(body | overrides))


def make_registration(event_time: datetime = NOON, **overrides: str | None) -> bytes:
    # The personal details are synthetic test data.
    body = {
        "first_name": '"Ada"',
        "last_name": '"Test"',
        "integer_1": "7",
        "string_2": '""',
        "timestamp_3": "null",
    }
    return make_event("registration", event_time, **(body | overrides))


def delivery(
    message_id: int,
    payload: bytes | None,
    publish_time: datetime = NOON + timedelta(minutes=1),
    subscription: str = "sale_complete_subscription",
    ordering_key: str | None = "u-1",
    producer: str | None = "till",
) -> tuple:
    return message_id, subscription, publish_time, ordering_key, producer, payload


def make_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_deliveries_df(
    spark: SparkSession, payloads: Iterable[bytes | None]
) -> DataFrame:
    """Build a DataFrame of sale deliveries with sequential message IDs starting at 0."""
    return spark.createDataFrame(
        make_arrow_table(
            (delivery(*item) for item in enumerate(payloads)), DELIVERY_SCHEMA
        )
    )


def publish(folder: Path, deliveries: Iterable[tuple]) -> None:
    """Atomically write deliveries to a source folder as one new Parquet file."""
    folder.mkdir(exist_ok=True)
    temp_path = folder / f".{uuid.uuid4().hex}"
    pq.write_table(make_arrow_table(deliveries, DELIVERY_SCHEMA), temp_path)
    temp_path.rename(folder / f"{temp_path.name[1:]}.parquet")


@contextmanager
def crashing_before(table: Table) -> Iterator[None]:
    """Simulate a crash after a job writes its files for ``table`` but before it commits them."""
    original_publish = Table.publish

    def publish_or_fail(self, *args, **kwargs):
        if self.path == table.path:
            raise RuntimeError("planned crash")
        original_publish(self, *args, **kwargs)

    table.create()
    with patch.object(Table, "publish", publish_or_fail), pytest.raises(
        Exception, match="planned crash"
    ):
        yield


@contextmanager
def settings_of(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, regardless of the session and system time zones."""
    table = df.toArrow()
    columns = [
        column.cast(UTC_TIMESTAMP) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match as multisets. Floats use a tolerance because sums depend on row order."""
    actual_counts = Counter(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual)
    )
    expected_counts = Counter(map(tuple, expected))
    extra, missing = (
        sorted(diff.elements(), key=_without_floats)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    mismatches = [
        pair
        for pair in zip(extra, missing)
        if not all(map(_is_close, *pair)) or len(pair[0]) != len(pair[1])
    ]
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def _without_floats(row: tuple) -> list[str]:
    return [str(value) for value in row if not isinstance(value, float)]


def _is_close(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        left == right
        or both_floats
        and math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-15)
    )
