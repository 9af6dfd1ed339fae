"""Tests that table maintenance and recovery operations are minimal in scope, crash-safe and idempotent."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr

from eventsluice import Catalogue, EventSchema, Table, accepted, classify
from eventsluice.operators import frames
from eventsluice.operators.compaction import (
    compact,
    describe_dates,
    row_checksums_match,
)
from eventsluice.operators.dead_letters import replay, trace_lineage
from eventsluice.operators.loading import (
    VersionedTable,
    load_files_strictly,
    load_with_null_checks,
)
from eventsluice.operators.maintenance import rebuild_dates, repartition_by_utc_date
from eventsluice.operators.merge import insert_absent, upsert_latest
from eventsluice.operators.recovery import load_repaired, load_unwrapped
from eventsluice.shipped import SALE_COMPLETE_V1, SALE_COMPLETE_V2
from eventsluice.sinks.table import SchemaMismatchError, UnsafeWriteError
from eventsluice.sources.data_folder import DataFolder
from tests.brute_force import loads
from tests.support import (
    NOON,
    assert_same_rows,
    crashing_before,
    make_deliveries_df,
    collect_rows,
    make_sale,
)

DAYS = [date(2024, 3, day) for day in (1, 2, 3, 4)]


def sale_on(day, **spellings):
    return make_sale(NOON + timedelta(days=day), **spellings)


@pytest.fixture
def table(lake):
    return lake.events(SALE_COMPLETE_V1)


@pytest.fixture
def typed(spark):
    return lambda *payloads: accepted(
        classify(make_deliveries_df(spark, payloads), SALE_COMPLETE_V1)
    )


@pytest.fixture
def folder(spark, awkward_data):
    return DataFolder(spark, awkward_data.path)


def test_rebuild_replaces_only_date_range_and_is_crash_safe(spark, table, typed):
    table.append(typed(*map(sale_on, range(4))))
    rows_before = collect_rows(table.read())
    unaffected_folders = table.folders([DAYS[0], DAYS[3]])
    archive_df = make_deliveries_df(
        spark, [sale_on(day, user_id='"new"') for day in (0, 1, 1)]
    )
    with crashing_before(table):
        rebuild_dates(table, archive_df, SALE_COMPLETE_V1, DAYS[1], DAYS[2])
    assert_same_rows(table.read(), rows_before)
    for _ in range(2):
        rebuild_dates(table, archive_df, SALE_COMPLETE_V1, DAYS[1], DAYS[2])
    assert_same_rows(
        table.read().select("date", "user_id"),
        [(DAYS[0], "8"), (DAYS[1], "new"), (DAYS[3], "8")],
    )
    assert table.folders([DAYS[0], DAYS[3]]) == unaffected_folders


def test_repartition_by_utc_date_rewrites_only_affected_partitions(table, typed):
    table.append(typed(sale_on(0), sale_on(3)))
    table.append(typed(sale_on(0)).selectExpr("* EXCEPT (date)", "date + 1 AS date"))
    unaffected_folders = table.folders([DAYS[3]])
    with crashing_before(table):
        repartition_by_utc_date(table)
    report_df = repartition_by_utc_date(table).select(
        "date", "rows_before", "moved_out", "moved_in", "rows_after"
    )
    assert_same_rows(
        report_df, [(DAYS[0], 1, 0, 1, 2), (DAYS[1], 1, 1, 0, 0), (DAYS[3], 1, 0, 0, 1)]
    )
    assert table.folders(DAYS[1:]) == unaffected_folders
    repartitioned_folders = table.folders()
    repartition_by_utc_date(table)
    assert table.folders() == repartitioned_folders


def test_upsert_removes_old_row_when_partition_date_changes(table, typed):
    upsert_latest(
        table, typed(sale_on(1), sale_on(3, transaction_id='"other"')), "transaction_id"
    )
    unaffected_folders = table.folders([DAYS[3]])
    for day in (2, 0):
        upsert_latest(table, typed(sale_on(day)), "transaction_id")
    assert_same_rows(
        table.read().select("transaction_id", "date"),
        [("t-0", DAYS[2]), ("other", DAYS[3])],
    )
    assert table.folders([DAYS[3]]) == unaffected_folders


@pytest.mark.parametrize("stored", [100, 1000])
def test_upsert_rewrites_one_file_regardless_of_partition_size(table, typed, stored):
    initial_df = typed(sale_on(1)).withColumn(
        "transaction_id", expr(f"explode(cast(sequence(1, {stored}) AS array<string>))")
    )
    upsert_latest(table, initial_df, "transaction_id", rows_per_file=50)
    files_before = set(table.read().inputFiles())
    batch_df = typed(
        sale_on(2, transaction_id='"7"'),
        *(sale_on(0, transaction_id=f'"{key}"') for key in range(1, 99)),
    )
    upsert_latest(table, batch_df, "transaction_id", rows_per_file=50)
    assert len(files_before - set(table.read().inputFiles())) == 1
    compact(table)
    assert_same_rows(
        describe_dates(table).select("date", "row_count", "files"),
        [(DAYS[1], stored - 1, 1), (DAYS[2], 1, 1)],
    )


def test_upsert_deduplicates_previously_appended_rows(table, typed):
    table.append(
        typed(sale_on(1), sale_on(1), sale_on(0), sale_on(1, transaction_id="null"))
    )
    upsert_latest(table, typed(sale_on(0)), "transaction_id")
    assert_same_rows(
        table.read().select("transaction_id", "date"),
        [("t-0", DAYS[1]), (None, DAYS[1])],
    )


def test_prefilter_applies_only_within_broadcast_limit(spark, monkeypatch):
    target = spark.range(1000).selectExpr("nullif(id, 0) AS id")
    batch = spark.sql("VALUES (5L), (NULL) AS batch(id)")
    assert_same_rows(frames.prefilter_by_keys(target, batch, ["id"]), [(5,), (None,)])
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 1)
    assert frames.prefilter_by_keys(target, batch, ["id"]) is target


def test_insert_absent_deduplicates_on_parsed_values(table, typed):
    insert_absent(
        table,
        typed(
            make_sale(user_id="null", column_1="2"),
            make_sale(user_id="null", column_1="2.0"),
        ),
    )
    insert_absent(
        table,
        typed(
            make_sale(user_id="null", column_1='"2"'),
            make_sale(user_id='""', column_1="2"),
        ),
    )
    assert_same_rows(table.read().select("user_id"), [(None,), ("",)])


@pytest.fixture
def fragmented(spark, table, typed):
    """Return a table with two date partitions of 40 files each. The first is large and one-third duplicates."""
    sales_df = (
        typed(make_sale())
        .selectExpr("*", "explode(sequence(1, 30000)) AS n")
        .withColumns(
            {
                "user_id": expr("IF(n % 3 = 0, 'guest', sha2(string(n), 256))"),
                "date": expr("date + int(n <= 400)"),
            }
        )
    )
    table.publish(table.stage(sales_df.drop("n").repartition(40)))
    return table


def test_compaction_sizes_files_per_partition_and_skips_compacted_files(
    fragmented, typed
):
    rows_before = collect_rows(fragmented.read())
    target_bytes = 500_000
    with crashing_before(fragmented):
        compact(fragmented, target_bytes)
    assert_same_rows(compact(fragmented, target_bytes), [(DAYS[0], 40), (DAYS[1], 40)])
    assert_same_rows(fragmented.read(), rows_before)
    assert_same_rows(
        describe_dates(fragmented).select("date", "files"), [(DAYS[0], 3), (DAYS[1], 1)]
    )

    compacted_folders = fragmented.folders()
    for _ in range(2):
        fragmented.append(typed(make_sale()))
    compact(fragmented, target_bytes)
    assert fragmented.folders()[:-1] == compacted_folders
    assert fragmented.read().count() == len(rows_before) + 2


def test_compaction_keeps_original_files_on_checksum_mismatch(fragmented, monkeypatch):
    folders_before = fragmented.folders()
    original_stage = fragmented.stage
    monkeypatch.setattr(
        fragmented,
        "stage",
        lambda df: original_stage(df.replace("guest", "ghost", "user_id")),
    )
    with pytest.raises(UnsafeWriteError, match="same rows"):
        compact(fragmented)
    assert fragmented.folders() == folders_before


def test_compaction_supports_unpartitioned_tables(spark, lake):
    log_table = lake.table("log", "id bigint")
    assert compact(log_table).isEmpty()
    for row_count in range(3):
        log_table.append(spark.range(row_count))
    compact(log_table)
    assert len(log_table.read().inputFiles()) == 1
    assert_same_rows(log_table.read(), [(0,), (0,), (1,)])


def test_row_checksums_detect_swapped_column_values(spark):
    df = spark.sql("SELECT 'x' AS a, string(NULL) AS b")
    assert not row_checksums_match(df, df.selectExpr("b AS a", "a AS b"))


def test_recovery_loads_are_idempotent_after_compaction(
    lake, table, folder, awkward_data
):
    for _ in range(2):
        load_repaired(folder.sales().read(), SALE_COMPLETE_V1, lake)
        load_unwrapped(folder.sales().read(), SALE_COMPLETE_V1, lake)
        compact(table)
    attempts = [
        *loads.repair_rejected_sales(awkward_data),
        *loads.unwrap_batched_sales(awkward_data),
    ]
    assert_same_rows(
        table.read(), [row[4:] for row in attempts if row[3] == "accepted"]
    )


def test_replay_is_idempotent_and_unparks_accepted_messages(
    lake, table, folder, awkward_data
):
    dead_letters_df = folder.dead_letters().filter(
        f"subscription = '{SALE_COMPLETE_V1.subscription}'"
    )
    for catalogue in (
        Catalogue.of(),
        Catalogue.of(SALE_COMPLETE_V1),
        Catalogue.of(SALE_COMPLETE_V1),
    ):
        replay(dead_letters_df, catalogue, lake)
    rows = [
        row
        for row in loads.replay_dead_letters(awkward_data)
        if row[2] == SALE_COMPLETE_V1.key
    ]
    assert_same_rows(
        table.read().select("event_timestamp", "date"),
        [row[5:] for row in rows if row[3] == "accepted"],
    )
    parked_df = (
        Table.find(lake.spark, lake.path("parked"))
        .read()
        .select("message_id", "verdict")
    )
    assert_same_rows(
        parked_df, [(row[0], row[3]) for row in rows if row[3] != "accepted"]
    )


def test_trace_lineage_follows_long_replay_chain(spark):
    dead_letters_df = spark.range(600).selectExpr(
        "id AS message_id",
        "timestamp_seconds(id) AS publish_time",
        "nullif(id - 1, -1) AS replay_of",
        "2 AS attempts",
    )
    lineage_df = trace_lineage(dead_letters_df).select(
        "message_id", "root_id", "hops", "total_attempts", "is_last"
    )
    assert_same_rows(lineage_df, [(i, 0, i, 2 * i + 2, i == 599) for i in range(600)])


def test_strict_load_output_matches_report(lake, table, folder):
    with crashing_before(
        lake.table(SALE_COMPLETE_V1.key, "file_id bigint", role="loaded_files")
    ):
        load_files_strictly(folder.sale_archive(), SALE_COMPLETE_V1, lake)
    report, rerun_report = (
        load_files_strictly(folder.sale_archive(), SALE_COMPLETE_V1, lake)
        for _ in range(2)
    )
    assert_same_rows(rerun_report, collect_rows(report.filter("failed")))
    discards, errors = (
        Table.find(lake.spark, f"{table.path}.{role}").read()
        for role in ("discards", "errors")
    )
    assert (table.read().count(), discards.count()) == tuple(
        report.selectExpr("sum(loaded)", "sum(discarded)").first()
    )
    assert_same_rows(
        errors,
        collect_rows(report.filter("failed").select("file_id", "line_no", "verdict")),
    )


def test_load_with_null_checks_loads_all_non_quarantined_rows(
    lake, folder, awkward_data
):
    catalogue = folder.catalogue()
    quarantine = load_with_null_checks(folder.messages().read(), catalogue, lake)
    quarantined = set(collect_rows(quarantine.read().select("schema_key", "payload")))
    for schema in catalogue:
        pairs = [pair for pair in awkward_data.accepted_pairs if pair.key == schema.key]
        expected_rows = [
            pair.outcome.row
            for pair in pairs
            if (pair.key, pair.delivery.payload) not in quarantined
        ]
        assert_same_rows(lake.events(schema).read(), expected_rows)


def test_versioned_table_stores_rejects_and_raises_on_dropped_fields(spark, lake):
    sales = VersionedTable(lake, "sales", SALE_COMPLETE_V1, SALE_COMPLETE_V2)
    rejects = sales.load(make_deliveries_df(spark, [make_sale(), b"{}"]))
    assert_same_rows(
        rejects.read().select("verdict", "payload"), [("missing_field", b"{}")]
    )
    with pytest.raises(SchemaMismatchError, match="user_id"):
        VersionedTable(
            lake,
            "other",
            SALE_COMPLETE_V1,
            EventSchema.with_body("sale_complete_v3", user_id="INTEGER"),
        )
