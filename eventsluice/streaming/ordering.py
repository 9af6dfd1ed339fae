"""Flag events that are published after a newer event with the same ordering key."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventsluice.functions.times import micros_between, period_number
from eventsluice.operators.frames import add_columns, prefilter_by_keys, summarize
from eventsluice.operators.gate import classify
from eventsluice.runtime import run_concurrently
from eventsluice.schema import EventSchema
from eventsluice.sinks.lake import Lake
from eventsluice.sinks.table import Batch, UnsafeWriteError
from eventsluice.streaming.batches import start_batch_writer

_SLICE_SECONDS = 60
_POSITION = "struct(publish_time, message_id)"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class OutOfOrderEvents:
    """Compares each accepted message with the latest event time previously published for its ordering key.

    Batches should be ordered by ``publish_time``, then ``message_id``. A delivery at or before its key's last
    processed position is a redelivery or part of a late batch, so it can't be checked and goes to ``unjudged``.
    An event time later than the publish time indicates clock skew and never counts as the latest.

    To avoid sending a hot key to a single task, messages are partitioned into slices of publish time,
    and only each slice's maximum is carried forward.

    Every ``compaction_interval`` batches, the high-water marks are compacted if at least half are superseded.
    This keeps state proportional to the number of keys, and compaction never writes more rows than the batches did.
    """

    def __init__(self, lake: Lake, schema: EventSchema, compaction_interval: int = 8):
        self.schema = schema
        self.fold_every = compaction_interval
        self.flagged = lake.table(
            schema.key,
            "message_id bigint, ordering_key string, event_timestamp timestamp, newest_before timestamp, "
            "behind_micros bigint",
            role="out_of_order",
        )
        self.unjudged = lake.table(
            schema.key,
            "message_id bigint, ordering_key string, publish_time timestamp, event_timestamp timestamp",
            role="unjudged",
        )
        self.marks = lake.table(
            schema.key,
            "ordering_key string, newest timestamp, reached struct<publish_time: timestamp, message_id: bigint>",
            role="order_marks",
        )

    def start(self, deliveries: DataFrame, every: str | None = None) -> StreamingQuery:
        messages = (
            classify(deliveries.filter("ordering_key IS NOT NULL"), self.schema)
            .filter("verdict = 'accepted'")
            .selectExpr(
                "ordering_key",
                f"{period_number('publish_time', _SLICE_SECONDS)} AS slice",
                "publish_time",
                "message_id",
                "row.event_timestamp",
                "IF(row.event_timestamp <= publish_time, row.event_timestamp, NULL) AS trusted",
            )
        )
        outputs = [self.flagged, self.unjudged, self.marks]
        return start_batch_writer(
            messages, "out-of-order", outputs, self.write_batch, every
        )

    def write_batch(self, messages: DataFrame, batch: Batch) -> None:
        """Write the batch's results. High-water marks are committed last, so a retry still sees the previous ones."""
        marks = self.marks.read()
        marks = (
            _get_high_water_marks(prefilter_by_keys(marks, messages, ["ordering_key"]))
            if self.marks.folders()
            else marks
        )
        late_or_redelivered = messages.join(marks, "ordering_key").filter(
            f"{_POSITION} <= reached"
        )
        *_, staged = run_concurrently(
            messages.sparkSession,
            [
                partial(
                    self.flagged.append, _find_out_of_order(messages, marks), batch
                ),
                partial(
                    self.unjudged.append,
                    late_or_redelivered.select(*self.unjudged.schema.names),
                    batch,
                ),
                partial(
                    self.marks.stage,
                    _get_high_water_marks(
                        add_columns(messages, newest="trusted", reached=_POSITION)
                    ),
                ),
            ],
        )
        self.marks.publish(staged, batch=batch)
        if (batch.number + 1) % self.fold_every == 0 and _needs_compaction(
            self.marks.read()
        ):
            # A write conflict means another writer has just compacted the marks.
            with suppress(UnsafeWriteError):
                self.fold_marks()

    def fold_marks(self) -> None:
        """Compact the high-water marks to one row per key to speed up batch scans. Safe while the monitor runs."""
        folders = self.marks.folders()
        self.marks.replace(folders, _get_high_water_marks(self.marks.scan(folders)))


def _needs_compaction(marks: DataFrame) -> bool:
    return marks.selectExpr(
        "count(*) >= greatest(2 * approx_count_distinct(ordering_key), 1)"
    ).first()[0]


def _get_high_water_marks(marks: DataFrame) -> DataFrame:
    return summarize(
        marks, "ordering_key", newest="max(newest)", reached="max(reached)"
    )


def _find_out_of_order(messages: DataFrame, marks: DataFrame) -> DataFrame:
    prior_slices_max = f"max(slice_newest) OVER (PARTITION BY ordering_key ORDER BY slice {_PRECEDING_ROWS_FRAME})"
    slice_marks = (
        summarize(messages, "ordering_key", "slice", slice_newest="max(trusted)")
        .join(marks, "ordering_key", "left")
        .selectExpr(
            "ordering_key",
            "slice",
            "reached",
            f"greatest(newest, {prior_slices_max}) AS carried",
        )
    )
    new_messages = (
        messages.distinct()
        .join(slice_marks, ["ordering_key", "slice"])
        .filter(f"reached IS NULL OR {_POSITION} > reached")
    )
    slice_running_max = f"max(trusted) OVER (PARTITION BY ordering_key, slice ORDER BY publish_time, message_id {_PRECEDING_ROWS_FRAME})"
    return (
        add_columns(
            new_messages, newest_before=f"greatest(carried, {slice_running_max})"
        )
        .filter("event_timestamp < newest_before")
        .selectExpr(
            "message_id",
            "ordering_key",
            "event_timestamp",
            "newest_before",
            f"{micros_between('event_timestamp', 'newest_before')} AS behind_micros",
        )
    )
