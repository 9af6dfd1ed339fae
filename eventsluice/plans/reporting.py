"""Plans that report on all traffic using the current catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventsluice.catalogue import Catalogue
from eventsluice.operators.pairs import accepted_pairs, classify_pairs
from eventsluice.reports import (
    catalogues,
    clocks,
    contents,
    rejects,
    structure,
    traffic,
)
from eventsluice.shipped import REFUND_ISSUED_V1
from eventsluice.sources.data_folder import DataFolder


def _load_messages_and_catalogue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalogue]:
    data = DataFolder(spark, data_dir)
    return data.messages().read(), data.catalogue()


def validate_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every entry in the current and refreshed catalogues, and report how much traffic depends on it."""
    data = DataFolder(spark, data_dir)
    catalogues_by_name = {
        "schema_catalogue": data.catalogue(),
        "catalogue_refresh": data.refreshed_catalogue(),
    }
    return catalogues.validate_entries(
        catalogues_by_name, data.messages(spread=False).read()
    )


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deliveries that would start or stop being accepted with each change in the refreshed catalogue."""
    return catalogues.compute_change_impact(
        *_load_messages_and_catalogue(spark, data_dir),
        DataFolder(spark, data_dir).refreshed_catalogue(),
    )


def verdict_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries that reach each check and that stop at it, per schema and day."""
    return rejects.compute_verdict_funnel(
        classify_pairs(*_load_messages_and_catalogue(spark, data_dir))
    )


def producer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each schema's producers by the rejects they cause, with their most common error."""
    return rejects.rank_producers(
        classify_pairs(*_load_messages_and_catalogue(spark, data_dir))
    )


def top_offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently rejected values for each declared field."""
    return rejects.find_top_offending_values(
        classify_pairs(*_load_messages_and_catalogue(spark, data_dir))
    )


def reject_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of hours in which a consumer's rejects spiked above its baseline, and the main cause of each."""
    return rejects.find_incidents(
        classify_pairs(*_load_messages_and_catalogue(spark, data_dir))
    )


def producer_zone_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose date mismatches by inferring the UTC offset that each producer uses for its dates."""
    return clocks.infer_producer_utc_offsets(
        DataFolder(spark, data_dir).messages().read()
    )


def partition_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late rows arrive in each date partition, and when the partition was 99% complete."""
    return clocks.compute_lateness_per_date(
        accepted_pairs(*_load_messages_and_catalogue(spark, data_dir))
    )


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic that is loaded into no table or into multiple tables, and consumers without traffic."""
    return traffic.compute_coverage(*_load_messages_and_catalogue(spark, data_dir))


def match_strays_to_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the matching schema for each delivery that was misrouted or sent to a subscription with no consumer."""
    return traffic.find_candidate_schemas(
        *_load_messages_and_catalogue(spark, data_dir)
    )


def name_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track version rollouts, and find events whose name and version don't match their table."""
    return traffic.audit_names_and_versions(
        accepted_pairs(*_load_messages_and_catalogue(spark, data_dir))
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broker redeliveries and producer resends per subscription and day."""
    return traffic.count_duplicates(DataFolder(spark, data_dir).messages().read())


def undeclared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that producers send but consumers drop because the schema doesn't declare them."""
    return structure.find_undeclared_keys(
        *_load_messages_and_catalogue(spark, data_dir)
    )


def field_kind_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how the JSON types sent for each declared field drift from their historical distribution."""
    return structure.compute_kind_drift(*_load_messages_and_catalogue(spark, data_dir))


def infer_catalogue_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of a catalogue entry for each subscription from its traffic."""
    return structure.infer_fields(DataFolder(spark, data_dir).messages().read())


def nested_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path in the messages, to reveal nested data that flat schemas cannot represent."""
    return structure.count_json_paths(DataFolder(spark, data_dir).messages().read())


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every ingested table: nulls, distinct values and range."""
    return contents.profile_fields(*_load_messages_and_catalogue(spark, data_dir))


def refunds_without_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds whose sale was never loaded, and report whether that sale failed validation."""
    data = DataFolder(spark, data_dir)
    refunds = data.others().read(REFUND_ISSUED_V1.subscription)
    return contents.find_orphaned_refunds(
        refunds, data.sales().read(), data.stored_sales()
    )
