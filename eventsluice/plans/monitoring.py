"""Plans that maintain status tables from the message streams."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from eventsluice.shipped import REGISTRATION_V1, SALE_COMPLETE_V1
from eventsluice.sinks.lake import Lake
from eventsluice.sources.data_folder import DataFolder
from eventsluice.streaming.monitors import (
    HourlyTotals,
    ProducerFreshness,
    ProducerSessions,
    RejectAlerts,
)
from eventsluice.streaming.ordering import OutOfOrderEvents
from eventsluice.streaming.registration_sales import RegistrationSales


def hourly_sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accepted sales per hour of event time, updating past hours as late events arrive."""
    totals = HourlyTotals(
        Lake.scratch(spark), SALE_COMPLETE_V1, amount="column_1", flag="column_3"
    )
    totals.start(DataFolder(spark, data_dir).sales().stream()).awaitTermination()
    return totals.read()


def reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on three-hour windows in which a built-in consumer rejects over 30% of its deliveries."""
    data = DataFolder(spark, data_dir)
    alerts = RejectAlerts(Lake.scratch(spark))
    streams = {
        SALE_COMPLETE_V1: data.sales().stream(),
        REGISTRATION_V1: data.registrations().stream(),
    }
    alerts.start(streams).awaitTermination()
    return alerts.read()


def out_of_order_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the sales that were published after a newer event with the same ordering key."""
    monitor = OutOfOrderEvents(Lake.scratch(spark), SALE_COMPLETE_V1)
    # The table's files aren't ordered by publish time, so they must all be read in a single micro-batch.
    sales = replace(
        DataFolder(spark, data_dir).sales(),
        options={"maxFilesPerTrigger": str(2**31 - 1)},
    )
    monitor.start(sales.stream()).awaitTermination()
    return monitor.flagged.read()


def producer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each producer's last publish time per subscription, and flag inactive producers."""
    freshness = ProducerFreshness(Lake.scratch(spark))
    freshness.start(
        DataFolder(spark, data_dir).messages(spread=False).stream()
    ).awaitTermination()
    return freshness.read()


def producer_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each producer's traffic, splitting on gaps of over an hour, to reveal outages."""
    sessions = ProducerSessions(Lake.scratch(spark))
    sessions.start(
        DataFolder(spark, data_dir).messages(spread=False).stream()
    ).awaitTermination()
    return sessions.read()


def registration_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each registration to the same user's sales in the following 24 hours."""
    data = DataFolder(spark, data_dir)
    join = RegistrationSales(Lake.scratch(spark))
    join.start(data.registrations().stream(), data.sales().stream()).awaitTermination()
    return join.read()
