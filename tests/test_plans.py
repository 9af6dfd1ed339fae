"""Compare each plan that has an exact result with its brute-force reference implementation."""

import json
import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from eventsluice.plans import (
    ingestion,
    inspection,
    monitoring,
    recovery,
    reporting,
    upkeep,
)
from tests.brute_force import loads, summaries
from tests.brute_force.rules import document
from tests.support import assert_same_rows, collect_rows

LOAD_PLANS = [
    inspection.decode_utf8,
    inspection.parse_json,
    inspection.require_fields,
    inspection.project_fields,
    inspection.check_timestamp,
    inspection.check_name,
    inspection.check_version,
    inspection.parse_iso_date,
    inspection.epoch_to_date,
    inspection.check_date,
    inspection.envelope_checks,
    inspection.check_date_by_zone,
    inspection.quality_gate,
    inspection.apply_schema,
    ingestion.ingest_sales,
    ingestion.ingest_registrations,
    ingestion.ingest_by_key,
    ingestion.ingest_catalogue,
    ingestion.launch_consumers,
    ingestion.route_by_envelope,
    ingestion.land_raw_messages,
    ingestion.backfill_sales,
    ingestion.ingest_archive_strictly,
    ingestion.enforce_required_fields,
    ingestion.union_sale_versions,
    upkeep.upsert_latest_sales,
    upkeep.deduplicate_sales,
    upkeep.merge_new_registrations,
    upkeep.rebuild_sale_dates,
    upkeep.reconcile_sales,
    upkeep.redate_registrations,
    recovery.replay_dead_letters,
    recovery.dead_letter_lineage,
    recovery.repair_rejected_sales,
    recovery.unwrap_batched_sales,
]
SUMMARY_PLANS = [
    monitoring.hourly_sale_totals,
    monitoring.reject_alerts,
    monitoring.out_of_order_sales,
    monitoring.producer_freshness,
    monitoring.producer_spans,
    monitoring.registration_sales,
    reporting.validate_catalogues,
    reporting.schema_change_impact,
    reporting.verdict_counts_daily,
    reporting.producer_scorecard,
    reporting.top_offending_values,
    reporting.reject_incidents,
    reporting.producer_zone_diagnosis,
    reporting.partition_lateness,
    reporting.subscription_coverage,
    reporting.match_strays_to_schemas,
    reporting.name_version_audit,
    reporting.duplicate_report,
    reporting.undeclared_keys,
    reporting.field_kind_drift,
    reporting.infer_catalogue_entries,
    reporting.nested_path_census,
    reporting.field_profile,
    reporting.refunds_without_sale,
]


@pytest.fixture(scope="module")
def results(request, spark, data):
    """Map each selected plan to a future of its rows. Query planning dominates small jobs, so run them concurrently."""
    tests = (
        item
        for item in request.session.items
        if item.originalname == "test_plan_equals_brute_force"
    )
    selected_plans = dict.fromkeys(test.callspec.params["plan"] for test in tests)
    pool = ThreadPoolExecutor(5)
    yield {
        plan: pool.submit(lambda plan: collect_rows(plan(spark, data.path)), plan)
        for plan in selected_plans
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "plan", LOAD_PLANS + SUMMARY_PLANS, ids=lambda plan: plan.__name__
)
def test_plan_equals_brute_force(results, data, plan):
    brute_force = getattr(loads if plan in LOAD_PLANS else summaries, plan.__name__)
    assert_same_rows(results[plan].result(), brute_force(data))


def test_reject_log_equals_brute_force_after_normalizing_values(spark, data):
    def normalize_row(row, value):
        is_infinite = value in ([math.inf], [-math.inf], ["Infinity"], ["-Infinity"])
        return (
            *row[:4],
            "too large" if is_infinite else json.dumps(value, sort_keys=True),
            row[5],
        )

    def parse_offending_value(row):
        return (
            row[4]
            if row[4] is None or row[2] == "date_mismatch"
            else [document(row[4].encode())]
        )

    actual = [
        normalize_row(row, parse_offending_value(row))
        for row in collect_rows(ingestion.reject_log(spark, data.path))
    ]
    assert_same_rows(
        actual, [normalize_row(row, row[4]) for row in loads.reject_log(data)]
    )
