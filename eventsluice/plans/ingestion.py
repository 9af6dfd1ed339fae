"""Plans that load messages into typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventsluice.functions.sql import literals, quote
from eventsluice.operators.loading import (
    VersionedTable,
    load_files_strictly,
    load_with_null_checks,
    log_rejects,
)
from eventsluice.operators.pairs import VALUE_COLUMNS
from eventsluice.runtime import run_concurrently
from eventsluice.schema import STORED_TYPES, EventSchema
from eventsluice.shipped import REGISTRATION_V1, SALE_COMPLETE_V1, SALE_COMPLETE_V2
from eventsluice.sinks.lake import Lake
from eventsluice.sources.data_folder import DataFolder
from eventsluice.streaming.backfill import Backfill
from eventsluice.streaming.consumer import Consumer
from eventsluice.streaming.fleet import LaunchConfig, LaunchPlan, catalogue_fleet
from eventsluice.streaming.landing import RawStore
from eventsluice.streaming.router import Router


def ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale messages through the built-in sale consumer, and return its table."""
    return (
        Consumer(
            SALE_COMPLETE_V1, DataFolder(spark, data_dir).sales(), Lake.scratch(spark)
        )
        .run()
        .table.read()
    )


def ingest_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the registration messages through the built-in registration consumer, and return its table."""
    source = DataFolder(spark, data_dir).registrations()
    return Consumer(REGISTRATION_V1, source, Lake.scratch(spark)).run().table.read()


def ingest_by_key(
    spark: SparkSession, data_dir: str, schema_key: str = "device_report_v1"
) -> DataFrame:
    """Consume the ``others`` source using a schema looked up in the catalogue at runtime.

    The table is unpivoted to one row per stored value, so the output format works for any schema. If the key
    has no valid catalogue entry, no consumer is started and the result is empty.
    """
    data = DataFolder(spark, data_dir)
    catalogue = data.catalogue()
    if schema_key not in catalogue:
        envelope_schema = EventSchema.with_body(schema_key)
        return _unpivot_values(
            spark.createDataFrame([], envelope_schema.struct), envelope_schema
        )
    consumer = Consumer(catalogue[schema_key], data.others(), Lake.scratch(spark)).run()
    return _unpivot_values(consumer.table.read(), consumer.schema)


def _unpivot_values(rows: DataFrame, schema: EventSchema) -> DataFrame:
    columns = {
        "position": f"sequence(1, {len(schema.fields)})",
        "field": f"array({literals(schema.names)})",
    }
    for type_name, column in VALUE_COLUMNS.items():
        values = ", ".join(
            quote(field.name) if field.type == type_name else "NULL"
            for field in schema.fields
        )
        columns[column] = (
            f"cast(array({values}) AS array<{STORED_TYPES[type_name].simpleString()}>)"
        )
    return rows.selectExpr(
        "event_timestamp AS row_time",
        f"inline(arrays_zip({', '.join(columns.values())})) AS ({', '.join(columns)})",
    )


def ingest_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one consumer per catalogue entry, and count the rows each wrote per verdict and day."""
    data = DataFolder(spark, data_dir)
    return (
        catalogue_fleet(data.catalogue(), data.messages(), Lake.scratch(spark))
        .run()
        .daily_counts()
    )


def launch_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the operator-supplied launch configs, run the valid ones, and report on all of them."""
    data = DataFolder(spark, data_dir)
    launch_configs = [LaunchConfig(**flags) for flags in data.launches()]
    plan = LaunchPlan(
        launch_configs, data.catalogue(), data.messages(), Lake.scratch(spark)
    )
    plan.fleet.run()
    return plan.report()


def route_by_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all traffic once, route each event by its name and version, and return counts per route."""
    data = DataFolder(spark, data_dir)
    router = Router(data.messages().stream(), data.catalogue(), Lake.scratch(spark))
    router.start().awaitTermination()
    return router.routes()


def land_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all deliveries unparsed, and return the length and digest of each stored payload."""
    store = RawStore(Lake.scratch(spark))
    store.start(
        DataFolder(spark, data_dir).messages(spread=False).stream()
    ).awaitTermination()
    return store.read().selectExpr(
        "subscription",
        "message_id",
        "publish_time",
        "publish_day",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_sha256",
    )


def backfill_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sale table from the archive, and trace every line to its verdict and row."""
    files = DataFolder(spark, data_dir).sale_archive(streaming=True)
    return (
        Backfill(files, SALE_COMPLETE_V1, Lake.scratch(spark))
        .run()
        .trace()
        .selectExpr("* EXCEPT (row)", "row.*")
    )


def ingest_archive_strictly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sale archive in fail mode, file by file, and report on each file."""
    return load_files_strictly(
        DataFolder(spark, data_dir).sale_archive(),
        SALE_COMPLETE_V1,
        Lake.scratch(spark),
    )


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejects for all catalogue schemas to a table, and return it with a digest of each stored payload."""
    data = DataFolder(spark, data_dir)
    rejects = log_rejects(data.messages().read(), data.catalogue(), Lake.scratch(spark))
    return rejects.read().selectExpr(
        "schema_key",
        "message_id",
        "verdict",
        "field",
        "offending_value",
        "sha2(payload, 256) AS payload_sha256",
    )


def enforce_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load messages for all catalogue schemas with null checks on REQUIRED fields, and return the quarantined rows."""
    data = DataFolder(spark, data_dir)
    quarantine = load_with_null_checks(
        data.messages().read(), data.catalogue(), Lake.scratch(spark)
    )
    return quarantine.read().select("schema_key", "message_id", "date", "null_fields")


def union_sale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored sales to schema version 2, load the mixed-version traffic, and return the table."""
    data = DataFolder(spark, data_dir)
    sales = VersionedTable(
        Lake.scratch(spark), "sale_complete", SALE_COMPLETE_V1, SALE_COMPLETE_V2
    )
    run_concurrently(
        spark,
        [
            partial(sales.add_old_rows, data.stored_sales()),
            partial(sales.load, data.sales().read()),
        ],
    )
    return sales.table.read()
