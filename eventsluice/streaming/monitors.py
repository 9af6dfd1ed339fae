"""Monitoring tables maintained by streaming queries.

Each monitor pre-aggregates before shuffling, so a hot producer or hour causes no skew. State grows
with the number of hours and producers, not with message volume. Late deliveries are always counted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventsluice.functions.sql import literals, quote
from eventsluice.functions.times import (
    MICROS_PER_HOUR,
    day_of,
    truncate_to_hour,
    micros_between,
    period_number,
)
from eventsluice.operators.frames import add_columns, summarize, union_all
from eventsluice.operators.gate import accepted, classify
from eventsluice.operators.merge import overwrite_keys
from eventsluice.schema import EventSchema
from eventsluice.sinks.lake import Lake
from eventsluice.sinks.table import Batch
from eventsluice.streaming.batches import start_batch_writer
from eventsluice.verdicts import UNREADABLE_VERDICTS


def _month_of(timestamp: str) -> str:
    return f"trunc({day_of(timestamp)}, 'month')"


class HourlyTotals:
    """Aggregates a FLOAT field ``amount`` and a BOOLEAN field ``flag`` per UTC hour of event time."""

    def __init__(self, lake: Lake, schema: EventSchema, amount: str, flag: str):
        self.schema = schema
        self.amount = quote(amount)
        self.flag = quote(flag)
        columns = "hour_start timestamp, row_count bigint, flagged bigint, total double, largest double, month date"
        self.table = lake.table(
            schema.key, columns, role="hourly", partition_by="month"
        )

    def start(self, deliveries: DataFrame, every: str | None = None) -> StreamingQuery:
        hourly_totals = summarize(
            accepted(classify(deliveries, self.schema)),
            f"{truncate_to_hour('event_timestamp')} AS hour_start",
            row_count="count(*)",
            flagged=f"count_if({self.flag})",
            total=f"sum({self.amount})",
            largest=f"max({self.amount})",
        )
        updates_df = add_columns(hourly_totals, month=_month_of("hour_start"))
        return start_batch_writer(
            updates_df,
            "hourly-totals",
            [self.table],
            self.write_batch,
            every,
            updates=True,
        )

    def write_batch(self, updates_df: DataFrame, batch: Batch) -> None:
        overwrite_keys(self.table, updates_df, ["hour_start"], batch)

    def read(self) -> DataFrame:
        return self.table.read().drop("month")


class RejectAlerts:
    """Tracks sliding windows of publish time in which the reject rate exceeds ``percent``.

    A window is ``hours`` long, slides hourly, and needs at least ``min_deliveries`` to raise an alert.
    An alert is cleared when late deliveries bring the rate back within the threshold.
    """

    def __init__(
        self, lake: Lake, hours: int = 3, min_deliveries: int = 5, percent: int = 30
    ):
        self.hours = hours
        self._alarming = f"deliveries >= {min_deliveries} AND rejected * 100 > deliveries * {percent}"
        columns = (
            "schema_key string, window_start timestamp, window_end timestamp, deliveries bigint, "
            "rejected bigint, reject_share double, unreadable bigint, month date"
        )
        self.table = lake.table("reject_alerts", columns, partition_by="month")

    def start(
        self, streams: Mapping[EventSchema, DataFrame], every: str | None = None
    ) -> StreamingQuery:
        verdicts = union_all(
            classify(deliveries, schema).selectExpr(
                "schema_key", "verdict", "publish_time"
            )
            for schema, deliveries in streams.items()
        )
        window_stats = summarize(
            verdicts,
            "schema_key",
            f"window(publish_time, '{self.hours} hours', '1 hour') AS span",
            deliveries="count(*)",
            rejected="count_if(verdict != 'accepted')",
            unreadable=f"count_if(verdict IN ({literals(UNREADABLE_VERDICTS)}))",
        ).selectExpr(
            "schema_key",
            "span.start AS window_start",
            "span.end AS window_end",
            "deliveries",
            "rejected",
            "rejected / deliveries AS reject_share",
            "unreadable",
            f"{_month_of('span.start')} AS month",
        )
        return start_batch_writer(
            window_stats,
            "reject-alerts",
            [self.table],
            self.write_batch,
            every,
            updates=True,
        )

    def write_batch(self, updates_df: DataFrame, batch: Batch) -> None:
        overwrite_keys(
            self.table,
            updates_df,
            ["schema_key", "window_start"],
            batch,
            keep=self._alarming,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("month")


class ProducerFreshness:
    """Tracks each producer's lag behind its subscription's latest delivery. A lag over ``hours`` is ``stale``."""

    _KEY = ["subscription", "producer"]

    def __init__(self, lake: Lake, hours: int = 24):
        self.hours = hours
        columns = (
            "subscription string, producer string, deliveries bigint, last_published timestamp, "
            "last_message_id bigint, behind_micros bigint, stale boolean"
        )
        self.table = lake.table("producer_freshness", columns)

    def start(self, deliveries: DataFrame, every: str | None = None) -> StreamingQuery:
        activity_df = deliveries.selectExpr(
            *self._KEY,
            "1L AS deliveries",
            "publish_time AS last_published",
            "message_id AS last_message_id",
        )
        return start_batch_writer(
            activity_df,
            "producer-freshness",
            [self.table],
            self.write_batch,
            every,
            cache=False,
        )

    def write_batch(self, activity_df: DataFrame, batch: Batch) -> None:
        """Rewrite every status row, since a newer delivery from one producer increases the lag of the others."""
        folders = self.table.folders()
        producer_stats = summarize(
            self.table.scan(folders).drop("behind_micros", "stale").union(activity_df),
            *self._KEY,
            deliveries="sum(deliveries)",
            last_published="max(last_published)",
            last_message_id="max(struct(last_published, last_message_id)).last_message_id",
        )
        latest_publish_time = "max(last_published) OVER (PARTITION BY subscription)"
        lag_df = add_columns(
            producer_stats,
            behind_micros=micros_between("last_published", latest_publish_time),
        )
        self.table.replace(
            folders,
            add_columns(
                lag_df, stale=f"behind_micros > {self.hours * MICROS_PER_HOUR}"
            ),
            batch,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class ProducerSessions:
    """Sessionizes each producer's deliveries; an inactivity gap longer than ``minutes`` starts a new session.

    Spark's session windows would shuffle all of a producer's deliveries to one task. Instead, deliveries are
    pre-aggregated to one interval per time bucket of ``minutes``, within which no gap can exceed the limit.
    Those intervals are then merged with the stored sessions.
    """

    def __init__(self, lake: Lake, minutes: int = 60):
        self.seconds = minutes * 60
        columns = "producer string, span_start timestamp, span_end timestamp, deliveries bigint, gap_micros bigint"
        self.table = lake.table("producer_spans", columns)

    def start(self, deliveries: DataFrame, every: str | None = None) -> StreamingQuery:
        publish_times = deliveries.filter("producer IS NOT NULL").select(
            "producer", "publish_time"
        )
        return start_batch_writer(
            publish_times,
            "producer-spans",
            [self.table],
            self.write_batch,
            every,
            cache=False,
        )

    def write_batch(self, publish_times: DataFrame, batch: Batch) -> None:
        intervals = summarize(
            publish_times,
            "producer",
            f"{period_number('publish_time', self.seconds)} AS period",
            span_start="min(publish_time)",
            span_end="max(publish_time)",
            deliveries="count(*)",
        )
        folders = self.table.folders()
        existing_sessions = self.table.scan(folders).drop("gap_micros")
        self.table.replace(
            folders,
            self._merged(existing_sessions.union(intervals.drop("period"))),
            batch,
        )

    def _merged(self, intervals: DataFrame) -> DataFrame:
        window_spec = "PARTITION BY producer ORDER BY span_start, span_end"
        previous_end = f"max(span_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        with_idle_time = add_columns(
            intervals, pause=micros_between(previous_end, "span_start")
        )
        with_gaps = add_columns(
            with_idle_time, gap=f"IF(pause > {self.seconds * 1_000_000}, pause, NULL)"
        )
        return summarize(
            add_columns(with_gaps, span=f"count(gap) OVER ({window_spec})"),
            "producer",
            "span",
            span_start="min(span_start)",
            span_end="max(span_end)",
            deliveries="sum(deliveries)",
            gap_micros="max(gap)",
        ).drop("span")

    def read(self) -> DataFrame:
        return self.table.read()
