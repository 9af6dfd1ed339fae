"""Writers for validated messages, and batch loads: reject logging, null checks, strict mode, schema evolution."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from eventsluice.catalogue import Catalogue, group_by_subscription
from eventsluice.functions.outcomes import (
    verdict_to_outcome,
    verdict_to_step,
    step_to_verdict,
)
from eventsluice.functions.sql import literal, literals, quote, struct
from eventsluice.operators.frames import add_columns, summarize
from eventsluice.operators.gate import (
    WORKING_COLUMNS,
    accepted,
    classify,
    select_output_columns,
    rejected,
    with_typed_row,
)
from eventsluice.operators.merge import insert_absent, overwrite_keys
from eventsluice.operators.pairs import (
    accepted_pairs,
    classify_pairs,
    entry_for_schema_key_sql,
    filter_by_subscriptions,
)
from eventsluice.operators.tasks import limit_task_size
from eventsluice.runtime import cached, run_concurrently, materialize
from eventsluice.schema import STORED_TYPES, EventSchema
from eventsluice.sinks.lake import Lake
from eventsluice.sinks.table import Batch, SchemaMismatchError, Table, origin
from eventsluice.sources.archive import split_archive_lines
from eventsluice.verdicts import ACCEPTED, REJECT_VERDICTS


def repartition_outcomes(outcomes: DataFrame) -> DataFrame:
    """Repartition a stream by date, after ``select_output_columns`` and before ``append_outcomes``.

    Both downstream writes reuse the same shuffle files, so each message is parsed once without caching.
    """
    return add_columns(outcomes, _day="row.date").hint("rebalance", "_day").drop("_day")


def append_outcomes(
    outcomes: DataFrame,
    table: Table,
    rejects_table: Table,
    batch: Batch,
    origin: tuple[str, ...] = (),
    arranged: bool = True,
) -> dict[str, int]:
    """Append a micro-batch, writing accepted messages as typed rows and rejected ones with their reason.

    Expects the output of ``repartition_outcomes``. Otherwise, cache the input and pass ``arranged=False``
    so that each write shuffles only its own rows. ``origin`` optionally holds the ``ORIGIN`` expression.
    Returns the number of rows this call wrote per verdict, including zeros. The counts are observed
    during the write, so they need no extra pass.
    """

    def append_and_count(
        target: Table,
        verdicts: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> dict[str, int]:
        if target.holds(batch):
            return dict.fromkeys(verdicts, 0)
        observation = Observation()
        metrics = [
            expr(f"count_if(verdict = '{verdict}') AS {verdict}")
            for verdict in verdicts
        ]
        df = (
            outcomes
            if arranged
            else repartition_outcomes(
                outcomes.filter(f"verdict IN ({literals(verdicts)})")
            )
        )
        target.append(
            transform(df.observe(observation, *metrics)), batch, arranged=True
        )
        return observation.get

    accepted_counts, rejected_counts = run_concurrently(
        outcomes.sparkSession,
        [
            partial(
                append_and_count, table, [ACCEPTED], lambda df: accepted(df, *origin)
            ),
            partial(append_and_count, rejects_table, REJECT_VERDICTS, rejected),
        ],
    )
    return rejected_counts | accepted_counts


def cache_by_schema(opened: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache messages sorted by ``schema_key`` within partitions, so a scan for one schema skips the others.

    Each task sorts and caches its entire partition, so apply ``limit_task_size`` before parsing.
    """
    return cached(opened.sortWithinPartitions("schema_key"))


def append_per_schema(
    opened: DataFrame,
    tables: Mapping[EventSchema, Table],
    batch: Batch | None = None,
    origin: tuple[str, ...] = (),
    write: Callable[[Table, DataFrame, Batch | None], None] = Table.append,
) -> None:
    """Convert accepted messages to typed rows and write each to the table for its ``schema_key``.

    The input should be cached with ``cache_by_schema``. Schemas with no rows are skipped.
    """
    # Collects at most one row per catalogue entry.
    schema_keys = {key for (key,) in opened.select("schema_key").distinct().collect()}

    def load_table(schema: EventSchema) -> None:
        typed_df = with_typed_row(
            opened.filter(f"schema_key = {literal(schema.key)}"), schema
        )
        write(tables[schema], typed_df.selectExpr("row.*", *origin), batch)

    run_concurrently(
        opened.sparkSession,
        [partial(load_table, schema) for schema in tables if schema.key in schema_keys],
    )


def log_rejects(
    deliveries: DataFrame, catalogue: Catalogue, lake: Lake, name: str = "reject_log"
) -> Table:
    """Append every rejected delivery-schema pair to one table, with its reason and raw payload."""
    rejected_df = rejected(classify_pairs(deliveries, catalogue))
    table = lake.table(name, rejected_df.schema)
    table.append(rejected_df)
    return table


def load_with_null_checks(
    deliveries: DataFrame, catalogue: Catalogue, lake: Lake, batch: Batch | None = None
) -> Table:
    """Load accepted pairs, quarantining those with a null in a REQUIRED field. Returns the quarantine table.

    Passing a ``batch`` makes the load idempotent, so it can be retried after a failure.
    """
    deliveries = limit_task_size(
        filter_by_subscriptions(deliveries, group_by_subscription(catalogue))
    )
    null_fields_expr = f"filter({entry_for_schema_key_sql(catalogue)}.required, wanted -> is_variant_null(members[wanted]))"
    checked_df = add_columns(
        accepted_pairs(deliveries, catalogue),
        null_fields=f"array_join({null_fields_expr}, ',')",
    ).selectExpr(
        "* EXCEPT (payload, verdict, field, offending_value)",
        "envelope.date",
        "IF(null_fields = '', NULL, payload) AS payload",
    )
    with cache_by_schema(checked_df) as checked_df:
        quarantined_df = checked_df.filter("null_fields != ''").drop(*WORKING_COLUMNS)
        quarantine_table = lake.table("quarantine", quarantined_df.schema)
        tables = {schema: lake.events(schema) for schema in catalogue.subscribed()}
        run_concurrently(
            lake.spark,
            [
                partial(quarantine_table.append, quarantined_df, batch),
                partial(
                    append_per_schema,
                    checked_df.filter("null_fields = ''"),
                    tables,
                    batch,
                ),
            ],
        )
    return quarantine_table


def load_files_strictly(
    files: DataFrame, schema: EventSchema, lake: Lake, table_name: str | None = None
) -> DataFrame:
    """Load each archive file as a unit: discarded lines are dropped, and any other reject fails the file.

    Discards from valid files go to the companion ``discards`` table, and ``errors`` stores the first error
    of each file that still fails. Valid files are recorded in ``loaded_files`` and skipped afterwards,
    so a rerun processes only new and failed files. Returns one row per processed file.
    """
    name = schema.key if table_name is None else table_name
    loaded_files_table = lake.table(
        name, files.select("file_id").schema, role="loaded_files"
    )
    # Number the lines before the join, which may reorder them.
    files, lines = (
        df.join(loaded_files_table.read(), "file_id", "left_anti")
        for df in (files, split_archive_lines(files))
    )
    lines = add_columns(
        select_output_columns(classify(lines, schema)),
        outcome=verdict_to_outcome("verdict"),
    )
    with cached(lines):
        report = materialize(_build_file_report(files, lines))
        outcomes = report.select("file_id", "line_no", "verdict")
        valid_file_lines = lines.join(
            report.filter("failed"), "file_id", "left_anti"
        ).drop("outcome")
        accepted_df = accepted(
            valid_file_lines, origin("strict load", "file_id", "line_no")
        )
        discarded_df = rejected(valid_file_lines)
        errors_table = lake.table(name, outcomes.schema, role="errors")
        # All three writes are idempotent, in case the job fails before recording the loaded files.
        run_concurrently(
            lake.spark,
            [
                partial(insert_absent, lake.events(schema, name), accepted_df),
                partial(
                    insert_absent,
                    lake.table(name, discarded_df.schema, role="discards"),
                    discarded_df,
                ),
                partial(
                    overwrite_keys,
                    errors_table,
                    outcomes,
                    ["file_id"],
                    keep="line_no IS NOT NULL",
                ),
            ],
        )
    loaded_files_table.append(report.filter("NOT failed").select("file_id"))
    return report


def _build_file_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    error_line = "IF(outcome = 'error', line_no, NULL)"
    outcomes = lines.select("file_id", "line_no", "verdict", "outcome")
    return summarize(
        outcomes.unionByName(files.select("file_id"), allowMissingColumns=True),
        "file_id",
        first_error=f"min({error_line})",
        step=f"min_by({verdict_to_step('verdict')}, {error_line})",
        loadable="count_if(outcome = 'load')",
        discardable="count_if(outcome = 'discard')",
    ).selectExpr(
        "file_id",
        "first_error IS NOT NULL AS failed",
        "first_error AS line_no",
        f"{step_to_verdict('step')} AS verdict",
        "IF(first_error IS NULL, loadable, 0) AS loaded",
        "IF(first_error IS NULL, discardable, 0) AS discarded",
    )


class VersionedTable:
    """A table for two versions of an event schema, where ``new`` only adds fields to ``old``.

    The first column, ``schema_key``, identifies the version that each row was loaded with.
    """

    def __init__(self, lake: Lake, name: str, old: EventSchema, new: EventSchema):
        new_fields = {(field.name, field.type) for field in new.fields}
        incompatible_fields = [
            field.name
            for field in old.fields
            if (field.name, field.type) not in new_fields
        ]
        if incompatible_fields:
            raise SchemaMismatchError(
                f"{new.key} drops or retypes {', '.join(incompatible_fields)} of {old.key}"
            )
        self.lake = lake
        self.name = name
        self.old = old
        self.new = new
        self._added = {
            field.name: field.type
            for field in new.fields
            if field.name not in old.names
        }
        table_schema = StructType(
            [StructField("schema_key", StringType()), *new.struct]
        )
        self.table = lake.table(name, table_schema, partition_by="date")

    def add_old_rows(self, df: DataFrame) -> None:
        """Append typed rows of the old version, with nulls in the added fields."""
        columns = [
            (
                f"cast(NULL AS {STORED_TYPES[self._added[name]].simpleString()}) AS {quote(name)}"
                if name in self._added
                else quote(name)
            )
            for name in self.new.names
        ]
        self.table.append(
            df.selectExpr(f"{literal(self.old.key)} AS schema_key", *columns)
        )

    def load(self, deliveries: DataFrame, batch: Batch | None = None) -> Table:
        """Append each delivery once, using the latest version that accepts it. Returns the rejects table."""
        # Anything valid under the new version is valid under the old, so only added fields need extra validation.
        classified_df = classify(deliveries, self.old).withColumnRenamed(
            "row", "old_row"
        )
        added_fields_schema = EventSchema.with_body(self.new.key, **self._added)
        extended_df = with_typed_row(
            classified_df.drop("absent_field", "misfit_fields"), added_fields_schema
        )
        matches_new_schema = (
            "verdict = 'accepted' AND absent_field IS NULL AND misfit_fields = ''"
        )
        row_fields = {
            name: (
                f"IF(upgraded, row.{quote(name)}, NULL)"
                if name in self._added
                else f"old_row.{quote(name)}"
            )
            for name in self.new.names
        }
        schema_key_expr = f"IF(upgraded, {literal(self.new.key)}, schema_key)"
        merged_df = add_columns(extended_df, upgraded=matches_new_schema).selectExpr(
            "* EXCEPT (row, old_row, upgraded)",
            f"{struct(schema_key=schema_key_expr, **row_fields)} AS row",
        )
        with cached(select_output_columns(merged_df)) as outcomes:
            rejects_table = self.lake.table(
                self.name, rejected(outcomes).schema, role="rejects"
            )
            run_concurrently(
                self.lake.spark,
                [
                    partial(self.table.append, accepted(outcomes), batch),
                    partial(rejects_table.append, rejected(outcomes), batch),
                ],
            )
        return rejects_table
