"""Ingest the raw messages of one subscription into a typed table and a rejects table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from eventsluice.functions.sql import literal
from eventsluice.functions.times import UTC
from eventsluice.operators.frames import summarize
from eventsluice.operators.gate import (
    accepted,
    classify,
    classify_parsed,
    fail_on_errors,
    select_output_columns,
    rejected,
)
from eventsluice.operators.loading import append_outcomes, repartition_outcomes
from eventsluice.operators.payloads import parse_payloads, with_envelope
from eventsluice.schema import EventSchema
from eventsluice.sinks.lake import Lake
from eventsluice.sinks.table import Batch, Table
from eventsluice.sources.messages import Source
from eventsluice.streaming.batches import (
    validate_checkpoint,
    start_batch_writer,
    start_sink,
)
from eventsluice.streaming.positions import StreamPosition, get_shared_checkpoint
from eventsluice.verdicts import ACCEPTED, REJECT_VERDICTS, VERDICTS

log = logging.getLogger(__name__)


def job_name(schema_key: str, file_format: str) -> str:
    return "-".join(["ingest", *schema_key.split("_"), "to", file_format])


@dataclass
class Consumer:
    """Validates each delivery against one schema and writes it exactly once, as a row or as a reject.

    ``subscription`` defaults to the one derived from the schema key, ``dataset`` to the lake's dataset, and
    ``table_name`` to the schema key. ``zone`` is the time zone used for date validation. With ``strict``, a
    parse or type error stops the consumer before the batch is written.
    """

    schema: EventSchema
    source: Source
    lake: Lake
    subscription: str | None = None
    dataset: str | None = None
    table_name: str | None = None
    zone: str = UTC
    strict: bool = False

    def __post_init__(self):
        if self.subscription is None:
            self.subscription = self.schema.subscription
        if self.subscription is None:
            raise ValueError(
                f"the key {self.schema.key!r} names no subscription, so one must be given"
            )
        if self.dataset is not None:
            self.lake = self.lake.in_dataset(self.dataset)
        if self.table_name is None:
            self.table_name = self.schema.key
        self.last_counts = dict.fromkeys(VERDICTS, 0)

    @property
    def name(self) -> str:
        """The query name. It includes the subscription because offsets are only valid for one subscription."""
        return f"{job_name(self.schema.key, self.lake.file_format)}-from-{self.subscription}"

    @cached_property
    def table(self) -> Table:
        return self.lake.events(self.schema, self.table_name)

    @cached_property
    def rejects(self) -> Table:
        """The rejects table: source columns plus ``schema_key``, ``verdict``, ``field`` and ``offending_value``."""
        source_schema = self.source.stream(self.subscription).schema
        metadata_fields = [field for field in source_schema if field.name != "payload"]
        reason_fields = [
            StructField(name, StringType())
            for name in ("schema_key", "verdict", "field", "offending_value")
        ]
        return self.lake.table(
            self.table_name,
            StructType([*metadata_fields, *reason_fields, source_schema["payload"]]),
            role="rejects",
        )

    def position(self) -> StreamPosition:
        """Return the saved position. Raise ``UnsafeWriteError`` if the tables don't match it or the schema."""
        position = StreamPosition(self.table, self.name)
        validate_checkpoint(self.name, [self.table, self.rejects], position.checkpoint)
        return position

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start from the saved position. Each batch logs its counts by verdict and stores them in ``last_counts``."""
        outcomes = repartition_outcomes(
            self.outcomes_of(parse_payloads(self.source.stream(self.subscription)))
        )
        outputs = [self.table, self.rejects]
        checkpoint = get_shared_checkpoint([self.position()])
        return start_batch_writer(
            outcomes,
            self.name,
            outputs,
            self.write_batch,
            every,
            cache=False,
            checkpoint=checkpoint,
        )

    def run(self) -> Consumer:
        """Process all available messages, then stop."""
        self.start().awaitTermination()
        return self

    def outcomes_of(self, parsed: DataFrame) -> DataFrame:
        """Validate parsed messages for ``write_batch``. Non-empty batches report ``rows`` metrics in query progress."""
        classified = classify_parsed(with_envelope(parsed, self.zone), self.schema)
        return select_output_columns(
            fail_on_errors(classified) if self.strict else classified
        ).observe(
            "rows",
            expr("count(*) AS read"),
            expr("count_if(verdict = 'accepted') AS loaded"),
            expr("count_if(verdict != 'accepted') AS rejected"),
        )

    def write_batch(
        self, outcomes: DataFrame, batch: Batch, arranged: bool = True
    ) -> None:
        counts = self.last_counts = append_outcomes(
            outcomes, self.table, self.rejects, batch, arranged=arranged
        )
        reject_summary = "".join(
            f", {counts[verdict]} {verdict}"
            for verdict in REJECT_VERDICTS
            if counts[verdict]
        )
        level = logging.WARNING if reject_summary else logging.INFO
        log.log(
            level,
            "%s, batch %d: %d accepted%s",
            self.name,
            batch.number,
            counts[ACCEPTED],
            reject_summary,
        )

    def verdict_totals(self) -> DataFrame:
        """Return the current row count and latest event time (publish time for rejects) per verdict."""
        loaded_df = self.table.read().selectExpr(
            "'accepted' AS verdict", "event_timestamp AS time"
        )
        written_df = loaded_df.union(
            self.rejects.read().select("verdict", "publish_time")
        )
        return summarize(
            written_df, "verdict", row_count="count(*)", newest_time="max(time)"
        )

    def written(self, label: str) -> DataFrame:
        """Return one row per written delivery, with the constant ``label`` and a ``loaded`` flag."""
        loaded_df, rejected_df = (
            table.read().selectExpr(
                f"{literal(label)} AS label", f"{table is self.table} AS loaded"
            )
            for table in (self.table, self.rejects)
        )
        return loaded_df.union(rejected_df)


def consume_into(
    deliveries: DataFrame,
    schema: EventSchema,
    checkpoint: str,
    rows_sink: Mapping[str, object],
    rejects_sink: Mapping[str, object],
    zone: str = UTC,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Write accepted and rejected rows to any two Spark streaming sinks, such as a warehouse connector or files.

    ``rows_sink`` and ``rejects_sink`` hold the arguments to ``DataStreamWriter.start``. Each sink needs its
    own query, so unlike ``Consumer`` this parses every message twice.
    """
    classified = classify(deliveries, schema, zone)
    name = job_name(schema.key, rows_sink["format"])
    with ExitStack() as cleanup_on_error:
        rows_query = start_sink(
            accepted(classified), name, f"{checkpoint}/rows", rows_sink, every
        )
        cleanup_on_error.callback(rows_query.stop)
        rejects_query = start_sink(
            rejected(classified),
            f"{name}-rejects",
            f"{checkpoint}/rejects",
            rejects_sink,
            every,
        )
        cleanup_on_error.pop_all()
    return [rows_query, rejects_query]
