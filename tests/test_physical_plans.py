"""Physical plan tests for scalability: one parse per message, pruned scans, and minimal Python UDF input."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest

from eventsluice import DeliveryFiles, accepted, classify
from eventsluice.functions.outsized import may_be_outsized
from eventsluice.operators.frames import null_safe_anti_join
from eventsluice.operators.pairs import accepted_pairs
from eventsluice.plans import estimates, inspection, reporting
from eventsluice.reports.contents import find_orphaned_refunds
from eventsluice.shipped import SALE_COMPLETE_V1
from eventsluice.sources.archive import split_archive_lines, read_archive_folder
from eventsluice.sources.data_folder import DataFolder
from eventsluice.streaming.registration_sales import join_registrations_to_sales
from tests.support import (
    assert_same_rows,
    make_deliveries_df,
    make_event,
    collect_rows,
    settings_of,
)


def get_physical_plan(df) -> str:
    with settings_of(df.sparkSession, {"spark.sql.debug.maxToStringFields": "1000"}):
        with redirect_stdout(io.StringIO()) as output:
            df.explain("formatted")
    return output.getvalue()


def assert_udf_receives_only_oversized_texts(plan: str) -> None:
    udf_args = re.findall(
        r"^\(\d+\) \w*(?:Python|Pandas|Arrow)\w*\n.*\nArguments: (.*)",
        plan,
        re.MULTILINE,
    )
    assert len(udf_args) == 1 and udf_args[0].startswith("[reread(if ((((octet_length(")


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.fixture
def sales(spark, sample_data):
    return DeliveryFiles(spark, f"{sample_data.path}/sale_messages.parquet")


def test_validation_is_one_narrow_stage_with_downstream_filters(sales):
    df = accepted(
        classify(sales.read(), SALE_COMPLETE_V1).where("subscription = 'tills'")
    )
    plan = get_physical_plan(
        df.where("user_id IS NOT NULL AND column_1 > 0 AND date > '2024-01-01'")
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan
    assert_udf_receives_only_oversized_texts(plan)
    assert "EqualTo(subscription,tills)" in plan
    assert get_scanned_columns(plan) == {"subscription", "payload"}


def test_catalogue_validation_uses_one_scan_and_no_join(spark, sample_data, sales):
    plan = get_physical_plan(
        accepted_pairs(
            sales.read(), DataFolder(spark, sample_data.path).catalogue()
        ).select("schema_key")
    )
    assert plan.count("parseJson") == plan.count("ReadSchema") == 1
    assert not re.search("Exchange|Join|from_json", plan)
    assert_udf_receives_only_oversized_texts(plan)
    assert "In(subscription" in plan


@pytest.mark.parametrize(
    "job",
    [
        inspection.require_fields,
        inspection.envelope_checks,
        inspection.check_date_by_zone,
        inspection.apply_schema,
        reporting.schema_change_impact,
        reporting.verdict_counts_daily,
        reporting.producer_scorecard,
        reporting.top_offending_values,
        reporting.reject_incidents,
        reporting.producer_zone_diagnosis,
        reporting.subscription_coverage,
        reporting.match_strays_to_schemas,
        reporting.field_kind_drift,
        reporting.nested_path_census,
        reporting.field_profile,
        estimates.approx_lag_percentiles,
        estimates.approx_key_cardinality,
    ],
    ids=lambda job: job.__name__,
)
def test_report_parses_and_validates_each_message_once(spark, sample_data, job):
    plan = get_physical_plan(job(spark, sample_data.path))
    assert plan.count("parseJson") == 1
    assert plan.count(".needs") <= 2
    assert not re.search("Cartesian|NestedLoop", plan)
    assert_udf_receives_only_oversized_texts(plan)


def test_under_one_percent_of_messages_need_reparsing(sales):
    assert (
        sales.read()
        .selectExpr(f"avg(int({may_be_outsized('string(payload)')}))")
        .first()[0]
        < 0.01
    )


def test_archive_is_scanned_once(spark, sample_data):
    assert (
        get_physical_plan(
            split_archive_lines(DataFolder(spark, sample_data.path).sale_archive())
        ).count("ReadSchema")
        == 1
    )


def test_archive_folder_preserves_line_numbers_across_file_splits(spark, tmp_path):
    body = b"".join(b"%d\xff\r\n\n \t\r\n" % i for i in range(20_000))
    contents = {
        "large": b"\xef\xbb\xbf" + body + b"last",
        "plain": body,
        "small": b"a\rb",
        "void": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        files = read_archive_folder(spark, str(tmp_path))
        assert files.rdd.getNumPartitions() >= 10
        lines = split_archive_lines(files).selectExpr(
            "substring_index(file_id, '/', -1)", "line_no", "payload"
        )
        numbered_lines = [
            (name, *line)
            for name, content in contents.items()
            for line in enumerate(content.split(b"\n"), 1)
        ]
        assert_same_rows(
            lines.collect(),
            [line for line in numbered_lines if line[2].strip(b" \t\r")],
        )
        assert "ReusedExchange" in get_physical_plan(lines)


@pytest.mark.parametrize(
    "job", [estimates.approx_hot_keys, estimates.forecast_hourly_volume]
)
def test_metadata_jobs_do_not_read_payloads(spark, sample_data, job):
    assert "payload" not in get_scanned_columns(
        get_physical_plan(job(spark, sample_data.path))
    )


def test_large_archive_file_is_distributed_across_partitions(spark):
    content_expr = r"binary(array_join(transform(sequence(1, 200000), n -> sha2(string(n + id), 256)), '\n'))"
    lines = split_archive_lines(
        spark.range(1, numPartitions=1).selectExpr(
            "id AS file_id", f"{content_expr} AS content"
        )
    )
    # Partitions are sized by bytes, so the payload column must be selected here, as it is in any real load.
    row_counts = Counter(
        partition_id
        for partition_id, _ in collect_rows(
            lines.selectExpr("spark_partition_id()", "payload")
        )
    ).values()
    assert sum(row_counts) == 200_000 and max(row_counts) <= 100_000


def test_top_values_apply_partial_limit_before_shuffle(spark, sample_data):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_physical_plan(reporting.top_offending_values(spark, sample_data.path)),
    )


# Lower the AQE thresholds so that a few thousand rows with the same join key count as skew.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_refund_join_splits_skewed_partition(spark, sample_data):
    data = DataFolder(spark, sample_data.path)
    values = {
        "user_id": "1",
        "transaction_id": '"hot"',
        "amount": "3",
        "approved": "null",
        "settle_on": "null",
    }
    refunds = make_deliveries_df(spark, [make_event("refund_issued", **values)] * 5000)
    with settings_of(spark, LOW_SKEW_THRESHOLD_CONF):
        orphaned_refunds = find_orphaned_refunds(
            refunds, data.sales().read(), data.stored_sales()
        )
        assert len(orphaned_refunds.collect()) == 5000
        assert "skew=true" in get_physical_plan(orphaned_refunds)


def test_anti_join_splits_skewed_partition(spark):
    with settings_of(spark, LOW_SKEW_THRESHOLD_CONF):
        unmatched = null_safe_anti_join(
            spark.range(5000).selectExpr("id % 2 AS id", "id AS n"),
            spark.range(1, 99),
            ["id"],
        )
        assert len(unmatched.collect()) == 2500
        assert "skew=true" in get_physical_plan(unmatched)


def test_registration_sales_join_splits_skewed_partition(spark):
    events = spark.range(5000).selectExpr(
        "id > 0 AS is_sale",
        "id AS message_id",
        "string(id DIV 5000) AS ordering_key",
        "timestamp_seconds(id) AS event_timestamp",
        "string(id) AS transaction_id",
        "1D AS column_1",
        "date_from_unix_date(int(id DIV 86400)) AS date",
    )
    with settings_of(spark, LOW_SKEW_THRESHOLD_CONF):
        matches = join_registrations_to_sales(events, events)
        assert len(matches.collect()) == 4999
        assert "skew=true" in get_physical_plan(matches)
