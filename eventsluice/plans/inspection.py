"""Read-only plans for inspecting individual steps of the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventsluice.functions.outcomes import verdict_to_outcome
from eventsluice.functions.sql import literals
from eventsluice.operators.gate import classify
from eventsluice.operators.pairs import classify_pairs
from eventsluice.operators.payloads import (
    check_envelopes,
    decode_payloads,
    explode_members,
    parse_payloads,
    with_envelope,
)
from eventsluice.reports.clocks import compare_date_check_by_zone
from eventsluice.reports.rejects import find_missing_fields
from eventsluice.shipped import SALE_COMPLETE_V1
from eventsluice.sources.data_folder import DataFolder
from eventsluice.verdicts import VERDICTS

CANDIDATE_ZONES = ("UTC", "America/New_York", "Asia/Kolkata", "Asia/Tokyo")


def decode_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each registration message as strict UTF-8, or report the offset of its first invalid byte."""
    deliveries = DataFolder(spark, data_dir).registrations(spread=False).read()
    return decode_payloads(deliveries.select("message_id", "payload").distinct()).drop(
        "payload"
    )


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message from the ``others`` source into its top-level keys, values and JSON types."""
    deliveries = DataFolder(spark, data_dir).others(spread=False).read()
    return explode_members(
        deliveries.select("subscription", "message_id", "payload").distinct()
    )


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the declared fields missing from each delivery, along with any key that is a likely misspelling."""
    data = DataFolder(spark, data_dir)
    return find_missing_fields(data.messages().read(), data.catalogue())


def envelope_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four quality check results, partition date and event day of every delivery that is a JSON object."""
    deliveries = DataFolder(spark, data_dir).messages().read()
    return check_envelopes(
        deliveries.select("subscription", "message_id", "payload")
    ).drop("payload")


def _get_sales_passing_check(
    spark: SparkSession, data_dir: str, verdict: str
) -> DataFrame:
    """Return the sale deliveries that pass every check up to and including the one that produces ``verdict``."""
    parsed_df = parse_payloads(DataFolder(spark, data_dir).sales().read())
    complete_df = parsed_df.filter(
        " AND ".join(
            f"members['{name}'] IS NOT NULL" for name in SALE_COMPLETE_V1.names
        )
    )
    if verdict == "missing_field":
        return complete_df
    later_verdicts = literals(VERDICTS[VERDICTS.index(verdict) + 1 :])
    return with_envelope(complete_df).filter(
        f"envelope.fault IS NULL OR envelope.fault.verdict IN ({later_verdicts})"
    )


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the declared fields, as unconverted text, from sale deliveries that contain all of them."""
    fields = (f"string(members['{name}']) AS {name}" for name in SALE_COMPLETE_V1.names)
    return _get_sales_passing_check(spark, data_dir, "missing_field").selectExpr(
        "message_id", *fields
    )


def check_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale deliveries that pass the first quality check, with their timestamp as float epoch seconds."""
    passed_df = _get_sales_passing_check(spark, data_dir, "timestamp_not_float")
    return passed_df.selectExpr(
        "message_id", "double(members['event_timestamp']) AS event_timestamp"
    )


def check_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale deliveries that pass the first two quality checks, with their event name."""
    return _get_sales_passing_check(spark, data_dir, "name_not_string").selectExpr(
        "message_id", "envelope.event_name"
    )


def check_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale deliveries that pass the first three quality checks, with their event version."""
    return _get_sales_passing_check(spark, data_dir, "bad_version").selectExpr(
        "message_id", "envelope.event_version"
    )


def parse_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date of each sale delivery that reaches the fourth quality check with a valid ``YYYY-MM-DD`` date."""
    return _get_sales_passing_check(spark, data_dir, "bad_date").selectExpr(
        "message_id", "envelope.date"
    )


def epoch_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale deliveries whose date and timestamp can be compared, with the UTC day of their timestamp."""
    return _get_sales_passing_check(
        spark, data_dir, "timestamp_out_of_range"
    ).selectExpr("message_id", "envelope.event_day")


def check_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale deliveries that pass all four quality checks, with their matching date and event day."""
    return _get_sales_passing_check(spark, data_dir, "date_mismatch").selectExpr(
        "message_id", "envelope.date", "envelope.event_day"
    )


def check_date_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the date check results for the sale messages across the candidate time zones."""
    return compare_date_check_by_zone(
        DataFolder(spark, data_dir).sales().read(), SALE_COMPLETE_V1, CANDIDATE_ZONES
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the catalogue, returning each delivery's verdict and outcome for every schema that applies to it."""
    data = DataFolder(spark, data_dir)
    pairs_df = classify_pairs(data.messages().read(), data.catalogue())
    return pairs_df.selectExpr(
        "schema_key",
        "message_id",
        "verdict",
        f"{verdict_to_outcome('verdict')} AS outcome",
    )


def apply_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast sale messages that pass the quality checks to the schema, nulling and listing fields with type mismatches."""
    classified_df = classify(
        DataFolder(spark, data_dir).sales().read(), SALE_COMPLETE_V1
    )
    passed_df = classified_df.filter("verdict IN ('accepted', 'type_mismatch')")
    return passed_df.selectExpr("message_id", "row.*", "misfit_fields")
