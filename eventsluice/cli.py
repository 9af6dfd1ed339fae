"""Command-line interface. See ``python -m eventsluice --help``; also runs through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from eventsluice.catalogue import Catalogue
from eventsluice.functions.times import UTC
from eventsluice.operators.compaction import compact
from eventsluice.operators.dead_letters import replay
from eventsluice.operators.loading import load_files_strictly
from eventsluice.operators.maintenance import rebuild_dates, repartition_by_utc_date
from eventsluice.operators.recovery import load_repaired, load_unwrapped
from eventsluice.plans import (
    estimates,
    ingestion,
    inspection,
    monitoring,
    recovery,
    reporting,
    upkeep,
)
from eventsluice.runtime import build_session
from eventsluice.schema import EventSchema
from eventsluice.shipped import BUILTIN_SCHEMAS
from eventsluice.sinks.lake import DEFAULT_DATASET, Lake
from eventsluice.sinks.table import Table, UnsafeWriteError
from eventsluice.sources.archive import split_archive_lines, read_archive_folder
from eventsluice.sources.messages import DeliveryFiles, KafkaTopics, LineFolders, Source
from eventsluice.streaming.backfill import Backfill
from eventsluice.streaming.consumer import Consumer
from eventsluice.streaming.fleet import (
    ConsumersFailedError,
    ConsumerFleet,
    Rollout,
    catalogue_fleet,
)

_MAX_DISPLAY_ROWS = 100

PLANS = {
    name: function
    for module in (
        ingestion,
        inspection,
        upkeep,
        recovery,
        monitoring,
        reporting,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}


def _validate(flags: argparse.Namespace) -> int:
    """Validate every catalogue entry; exit with status 1 if any is invalid."""
    catalogue = _catalogue(flags.catalogue)
    for schema in catalogue:
        print(
            f"{schema.key}: reads {schema.subscription or 'no subscription by default'}; {schema.text}"
        )
    for key, reason in catalogue.refused.items():
        print(f"{key}: refused, {reason}")
    return 1 if catalogue.refused else 0


def _consume(flags: argparse.Namespace) -> int:
    """Run the consumer for one schema key."""
    schema, lake = _schema(flags), _build_lake(flags)
    consumer = Consumer(
        schema,
        _build_source(flags),
        lake,
        flags.subscription,
        flags.dataset,
        flags.table,
        flags.time_zone,
        flags.strict,
    )
    return _run_consumers(
        ConsumerFleet(lake.spark, {schema.key: consumer}), flags.every
    )


def _consume_all(flags: argparse.Namespace) -> int:
    """Run one consumer per catalogue entry; exit with status 1 if any fails or is incompatible with its table."""
    catalogue = _catalogue(flags.catalogue)
    source = _build_source(flags)
    lake = _build_lake(flags)
    if flags.refresh:
        fleet = Rollout(catalogue, _catalogue(flags.refresh), source, lake).fleet
    else:
        fleet = catalogue_fleet(catalogue, source, lake)
    return _run_consumers(fleet, flags.every)


def _run_consumers(fleet: ConsumerFleet, trigger_interval: str | None) -> int:
    failures = {}
    try:
        fleet.run(trigger_interval)
    except ConsumersFailedError as error:
        failures = error.failures
    succeeded = {
        label: consumer
        for label, consumer in fleet.consumers.items()
        if label not in failures
    }
    _show(ConsumerFleet(fleet.spark, succeeded).counts().orderBy("label"))
    return 1 if failures else 0


def _backfill(flags: argparse.Namespace) -> None:
    """Load archive files that have not been loaded by a previous run."""
    Backfill.of_folder(
        flags.archive, _schema(flags), _build_lake(flags), flags.table
    ).run()


def _load_strictly(flags: argparse.Namespace) -> int:
    """Load new and previously failed archive files in strict mode; exit with status 1 if any file fails."""
    schema, lake = _schema(flags), _build_lake(flags)
    files_df = read_archive_folder(lake.spark, flags.archive)
    failures_df = load_files_strictly(files_df, schema, lake, flags.table).filter(
        "failed"
    )
    _show(failures_df.select("file_id", "line_no", "verdict"))
    return 0 if failures_df.isEmpty() else 1


def _replay(flags: argparse.Namespace) -> None:
    """Revalidate dead-letter messages and load each one that now passes exactly once."""
    lake = _build_lake(flags)
    replayed_df = replay(
        lake.spark.read.parquet(flags.dead_letters), _catalogue(flags.catalogue), lake
    )
    _show(
        replayed_df.groupBy("schema_key", "verdict")
        .count()
        .orderBy("schema_key", "verdict")
    )


def _recover(flags: argparse.Namespace) -> None:
    """Repair or unwrap a table's rejects and load each recovered record exactly once."""
    schema, lake = _schema(flags), _build_lake(flags)
    rejects = Table.find(lake.spark, f"{_get_table(flags).path}.rejects")
    if rejects is None or "message_id" not in rejects.schema.names:
        raise ValueError("recovery needs the rejects of a source that has message ids")
    for load in (load_repaired, load_unwrapped):
        load(rejects.read(), schema, lake, flags.table)


def _rebuild(flags: argparse.Namespace) -> None:
    """Overwrite a date range with rows re-ingested from an archive folder."""
    lines_df = split_archive_lines(read_archive_folder(build_session(), flags.archive))
    rebuild_dates(_get_table(flags), lines_df, _schema(flags), flags.first, flags.last)


def _repartition_by_utc_date(flags: argparse.Namespace) -> None:
    """Move rows partitioned by local date to their UTC date partition."""
    _show(
        repartition_by_utc_date(_get_table(flags))
        .filter("moved_out + moved_in > 0")
        .orderBy("date")
    )


def _compact(flags: argparse.Namespace) -> None:
    """Compact the small files in a table and its rejects table."""
    table = _get_table(flags)
    for target in (table, Table.find(table.spark, f"{table.path}.rejects")):
        if target:
            compact(target)


def _query(flags: argparse.Namespace) -> None:
    """Run SQL over a dataset's tables; query the rejects of `sales` as `sales.rejects`, including the backticks."""
    lake = _build_lake(flags)
    lake.register_views()
    _write_or_show(lake.spark.sql(flags.sql), flags.output)


def _run_plan(flags: argparse.Namespace) -> None:
    """Run a built-in plan on a data folder."""
    _write_or_show(PLANS[flags.name](build_session(), flags.data_dir), flags.output)


def _catalogue(location: str | None) -> Catalogue:
    return Catalogue.load(location) if location else Catalogue.of(*BUILTIN_SCHEMAS)


def _schema(flags: argparse.Namespace) -> EventSchema:
    return _catalogue(flags.catalogue)[flags.schema_key]


def _build_lake(flags: argparse.Namespace) -> Lake:
    return Lake(build_session(), flags.root, flags.dataset, flags.sink_format)


def _get_table(flags: argparse.Namespace) -> Table:
    return _build_lake(flags).events(_schema(flags), flags.table)


def _build_source(flags: argparse.Namespace) -> Source:
    spark = build_session()
    options = dict(flags.source_option)
    if flags.source_format == "kafka":
        return KafkaTopics(spark, flags.source, options)
    if flags.source_format == "lines":
        return LineFolders(spark, flags.source, options)
    return DeliveryFiles(spark, flags.source, flags.source_format, options)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=100)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _build_parser() -> argparse.ArgumentParser:
    catalogue, lake, table, source, archive, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    catalogue.add_argument(
        "--catalogue",
        help="JSON file or URL of schemas by key; default: the shipped ones",
    )
    lake.add_argument(
        "--root", required=True, help="shared folder that holds the datasets"
    )
    lake.add_argument("--dataset", default=DEFAULT_DATASET)
    lake.add_argument("--sink-format", default="parquet", choices=["parquet", "orc"])
    table.add_argument("schema_key")
    table.add_argument("--table", help="default: the schema key")
    source.add_argument(
        "--source",
        required=True,
        help="folder of deliveries or of lines, or Kafka servers",
    )
    source.add_argument(
        "--source-format",
        default="parquet",
        choices=["parquet", "orc", "json", "lines", "kafka"],
    )
    source.add_argument(
        "--source-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    source.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; default: catch up and stop',
    )
    archive.add_argument(
        "--archive", required=True, help="folder of files with one payload per line"
    )
    output.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; default: show the first rows",
    )

    parser = argparse.ArgumentParser(
        prog="eventsluice", description="Schema-driven event ingestion on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("validate", _validate, catalogue)
    consume = add_command("consume", _consume, table, catalogue, source, lake)
    consume.add_argument(
        "--subscription",
        help="default: the key up to its last underscore, plus _subscription",
    )
    consume.add_argument(
        "--time-zone", default=UTC, help="day boundary of the date check"
    )
    consume.add_argument(
        "--strict",
        action="store_true",
        help="stop at an unreadable or ill-typed message",
    )
    consume_all = add_command("consume-all", _consume_all, catalogue, source, lake)
    consume_all.add_argument(
        "--refresh", help="roll out this later catalogue; changed schemas stay stopped"
    )
    add_command("backfill", _backfill, table, catalogue, archive, lake)
    add_command("load-strictly", _load_strictly, table, catalogue, archive, lake)
    add_command("recover", _recover, table, catalogue, lake)
    add_command("replay", _replay, catalogue, lake).add_argument(
        "dead_letters", help="Parquet table of parked messages"
    )
    rebuild = add_command("rebuild", _rebuild, table, catalogue, archive, lake)
    rebuild.add_argument("--first", required=True, type=date.fromisoformat)
    rebuild.add_argument("--last", required=True, type=date.fromisoformat)
    add_command("redate", _repartition_by_utc_date, table, catalogue, lake)
    add_command("compact", _compact, table, catalogue, lake)
    add_command("query", _query, lake, output).add_argument("sql")
    plan = add_command("plan", _run_plan, output)
    plan.add_argument(
        "name", choices=sorted(PLANS), metavar="name", help="one of: %(choices)s"
    )
    plan.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("eventsluice").setLevel(logging.INFO)
    parser = _build_parser()
    flags = parser.parse_args(argv)
    try:
        return flags.run(flags) or 0
    except (ValueError, OSError, UnsafeWriteError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
