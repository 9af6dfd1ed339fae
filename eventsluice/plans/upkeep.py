"""Plans that merge into, reconcile and repair existing tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventsluice.operators.gate import accepted, classify
from eventsluice.operators.maintenance import (
    rebuild_dates,
    reconcile,
    repartition_by_utc_date,
)
from eventsluice.operators.merge import insert_absent, upsert_latest
from eventsluice.runtime import cached
from eventsluice.schema import EventSchema
from eventsluice.shipped import REGISTRATION_V1, SALE_COMPLETE_V1
from eventsluice.sinks.lake import Lake
from eventsluice.sinks.table import ORIGIN, Table
from eventsluice.sources.archive import split_archive_lines
from eventsluice.sources.data_folder import DataFolder
from eventsluice.streaming.merging import start_deduplicating, start_upserting


def create_scratch_table(stored: DataFrame, schema: EventSchema) -> Table:
    """Copy stored rows into a table in a scratch lake, so that a plan never modifies the data folder."""
    table = Lake.scratch(stored.sparkSession).events(schema)
    table.append(stored)
    return table


def upsert_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored and streamed sales, keeping the latest row per transaction."""
    data = DataFolder(spark, data_dir)
    table = Lake.scratch(spark).events(SALE_COMPLETE_V1, "latest_sales")
    upsert_latest(table, data.stored_sales(), "transaction_id")
    start_upserting(
        data.sales().stream(), SALE_COMPLETE_V1, table, "transaction_id"
    ).awaitTermination()
    return table.read()


def deduplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales, deduplicating redeliveries and resends; return the table with payload hashes."""
    table = Lake.scratch(spark).events(SALE_COMPLETE_V1)
    start_deduplicating(
        DataFolder(spark, data_dir).sales().stream(), SALE_COMPLETE_V1, table
    ).awaitTermination()
    return table.read(with_origin=True).selectExpr(
        f"{ORIGIN}.id AS payload_sha256", *SALE_COMPLETE_V1.names
    )


def merge_new_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the accepted events that are not already in the stored registrations."""
    data = DataFolder(spark, data_dir)
    table = create_scratch_table(data.stored_registrations(), REGISTRATION_V1)
    with cached(
        accepted(classify(data.registrations().read(), REGISTRATION_V1))
    ) as events:
        insert_absent(table, events)
    return table.read()


def rebuild_sale_dates(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 29),
    last: date = date(2024, 2, 4),
) -> DataFrame:
    """Overwrite a corrupted date range of the stored sales with a backfill from the archive."""
    data = DataFolder(spark, data_dir)
    table = create_scratch_table(data.stored_sales(), SALE_COMPLETE_V1)
    rebuild_dates(
        table, split_archive_lines(data.sale_archive()), SALE_COMPLETE_V1, first, last
    )
    return table.read()


def reconcile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored sales against the archive, reporting missing and duplicate rows per date."""
    data = DataFolder(spark, data_dir)
    return reconcile(
        accepted(classify(split_archive_lines(data.sale_archive()), SALE_COMPLETE_V1)),
        data.stored_sales(),
    )


def redate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move stored registrations that were partitioned by local date to their UTC date partition."""
    return repartition_by_utc_date(
        create_scratch_table(
            DataFolder(spark, data_dir).stored_registrations(), REGISTRATION_V1
        )
    )
