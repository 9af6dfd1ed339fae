"""Tests for consumer restarts, crash recovery, validation, and supported sources and sinks."""

import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eventsluice import (
    Catalogue,
    Consumer,
    EventSchema,
    LineFolders,
    catalogue_fleet,
    consume_into,
)
from eventsluice.shipped import REGISTRATION_V1, SALE_COMPLETE_V1
from eventsluice.sinks.table import SchemaMismatchError
from eventsluice.sources.data_folder import DataFolder
from eventsluice.sources.messages import kafka_to_deliveries
from eventsluice.streaming.backfill import Backfill
from eventsluice.streaming.batches import CheckpointMismatchError, await_all
from eventsluice.streaming.fleet import ConsumersFailedError, ConsumerFleet, Rollout
from eventsluice.streaming.landing import RawStore
from eventsluice.verdicts import VERDICTS
from tests.support import (
    NOON,
    assert_same_rows,
    crashing_before,
    delivery,
    publish,
    make_registration,
    collect_rows,
    make_sale,
)

RETYPED_SALE = EventSchema.with_body("sale_complete_v1", user_id="INTEGER")


def make_sale_and_reject(index):
    return [
        delivery(2 * index, make_sale(transaction_id=f'"t-{index}"')),
        delivery(2 * index + 1, b"\xff"),
    ]


def assert_loaded_exactly_once(consumer, indices):
    assert_same_rows(
        consumer.table.read().select("transaction_id"),
        [(f"t-{index}",) for index in indices],
    )
    rejects_df = consumer.rejects.read().select("message_id", "verdict", "payload")
    assert_same_rows(
        rejects_df, [(2 * index + 1, "invalid_utf8", b"\xff") for index in indices]
    )


def simulate_folder_loss(folder):
    Path(folder).rename(f"{folder}-elsewhere")


def test_restart_processes_only_new_deliveries(lake, inbox, source):
    publish(inbox, make_sale_and_reject(0))
    Consumer(SALE_COMPLETE_V1, source, lake).run()
    publish(inbox, make_sale_and_reject(1))
    query = Consumer(SALE_COMPLETE_V1, source, lake).start()
    query.awaitTermination()
    assert query.lastProgress.observedMetrics["rows"].asDict() == {
        "read": 2,
        "loaded": 1,
        "rejected": 1,
    }
    assert (
        query.lastProgress.numInputRows == 2
    ), "the batch must be read once, though it is written to two tables"
    assert_loaded_exactly_once(Consumer(SALE_COMPLETE_V1, source, lake).run(), [0, 1])


@pytest.mark.parametrize("output", ["table", "rejects"])
def test_crash_between_writes_causes_no_data_loss_or_duplicates(
    lake, inbox, source, output
):
    publish(inbox, make_sale_and_reject(0))
    consumer = Consumer(SALE_COMPLETE_V1, source, lake)
    with crashing_before(getattr(consumer, output)):
        consumer.run()
    assert getattr(consumer, output).unlisted_folders()
    assert getattr(consumer, output).read().isEmpty()
    publish(inbox, make_sale_and_reject(1))
    assert_loaded_exactly_once(Consumer(SALE_COMPLETE_V1, source, lake).run(), [0, 1])


@pytest.mark.parametrize("lost", ["checkpoints", None])
def test_missing_checkpoint_or_table_raises_mismatch_error(lake, inbox, source, lost):
    publish(inbox, make_sale_and_reject(0))
    Consumer(SALE_COMPLETE_V1, source, lake).run()
    simulate_folder_loss(lake.path(SALE_COMPLETE_V1.key, lost))
    with pytest.raises(CheckpointMismatchError):
        Consumer(SALE_COMPLETE_V1, source, lake).start()


def test_running_consumer_picks_up_new_files(lake, inbox, source):
    consumer = Consumer(SALE_COMPLETE_V1, source, lake)
    query = consumer.start(every="100 milliseconds")
    try:
        for batch_id in (0, 1):
            publish(inbox, make_sale_and_reject(batch_id))
            deadline = time.monotonic() + 120
            while (
                min(
                    table.last_batch(consumer.name)
                    for table in (consumer.table, consumer.rejects)
                )
                < batch_id
            ):
                assert not query.awaitTermination(0.2) and time.monotonic() < deadline
    finally:
        query.stop()
    assert_loaded_exactly_once(consumer, [0, 1])


def test_strict_consumer_fails_before_writing_invalid_batch(lake, inbox, source):
    publish(inbox, make_sale_and_reject(0))
    consumer = Consumer(SALE_COMPLETE_V1, source, lake, strict=True)
    with pytest.raises(StreamingQueryException, match="invalid_utf8"):
        consumer.run()
    assert_loaded_exactly_once(consumer, [])


def test_schema_key_without_underscore_requires_explicit_subscription(lake, source):
    with pytest.raises(ValueError, match="names no subscription"):
        Consumer(EventSchema.with_body("audit"), source, lake)


def test_ingests_jsonl_into_orc_with_custom_names(lake, inbox):
    (inbox / "tills").mkdir()
    (inbox / "tills" / "a.jsonl").write_bytes(make_sale() + b"\r\n" + b"\xff\r{}\n")
    orc_lake = replace(lake, file_format="orc")
    consumer = Consumer(
        SALE_COMPLETE_V1,
        LineFolders(lake.spark, str(inbox)),
        orc_lake,
        "tills",
        "shop",
        "sold",
    ).run()
    assert collect_rows(consumer.table.read().select("event_timestamp")) == [(NOON,)]
    assert collect_rows(consumer.rejects.read().select("payload")) == [(b"\xff\r{}",)]
    assert (
        len(list(Path(lake.root).glob("shop/sold/data/*/date=2024-03-01/*.orc"))) == 1
    )


def test_builtin_spark_sinks_resume_and_detect_checkpoint_mismatch(
    spark, tmp_path, inbox, source
):
    rows_sink, rejects_sink = (
        {"format": "parquet", "path": str(tmp_path / name)}
        for name in ("rows", "rejects")
    )
    for index in (0, 1):
        publish(inbox, make_sale_and_reject(index))
        await_all(
            consume_into(
                source.stream(),
                SALE_COMPLETE_V1,
                str(tmp_path / "position"),
                rows_sink,
                rejects_sink,
            )
        )
    assert_same_rows(
        spark.read.load(**rows_sink).select("transaction_id"), [("t-0",), ("t-1",)]
    )
    assert_same_rows(spark.read.load(**rejects_sink).select("message_id"), [(1,), (3,)])
    with pytest.raises(CheckpointMismatchError):
        consume_into(
            source.stream(),
            SALE_COMPLETE_V1,
            str(tmp_path / "another"),
            rows_sink,
            rejects_sink,
        )


def test_converts_kafka_records_to_deliveries(spark, source):
    kafka_df = spark.sql(
        "SELECT binary('u-1') AS key, X'FF' AS value, 'sales' AS topic, 2 AS partition, 5L AS offset, "
        "TIMESTAMP'2024-03-01 12:00:00Z' AS timestamp"
    )
    assert kafka_to_deliveries(kafka_df).dtypes == source.read().dtypes
    assert collect_rows(kafka_to_deliveries(kafka_df)) == [
        ((2 << 48) + 5, "sales", NOON, "u-1", None, b"\xff")
    ]


def test_raw_store_resumes_from_checkpoint_and_supports_replay(lake, inbox, source):
    store = RawStore(lake)
    for index in (0, 1):
        publish(
            inbox,
            [
                *make_sale_and_reject(index),
                delivery(index, make_registration(), subscription="elsewhere"),
            ],
        )
        store.start(source.stream()).awaitTermination()
    assert store.read().count() == 6
    assert_loaded_exactly_once(
        Consumer(SALE_COMPLETE_V1, store.as_source(), lake).run(), [0, 1]
    )
    simulate_folder_loss(lake.path(store.name, "checkpoints"))
    with pytest.raises(CheckpointMismatchError):
        store.start(source.stream())


def test_catalogue_refresh_starts_new_consumers_and_guards_against_schema_mismatch(
    lake, inbox, source, caplog
):
    def publish_batch(index):
        registration = delivery(
            index, make_registration(), subscription="registration_subscription"
        )
        publish(inbox, [*make_sale_and_reject(index), registration])

    current = Catalogue.of(SALE_COMPLETE_V1, REGISTRATION_V1)
    refreshed = Catalogue.of(
        RETYPED_SALE,
        EventSchema.with_body("sale_complete_v0"),
        EventSchema.with_body("audit"),
    )
    publish_batch(0)
    catalogue_fleet(current, source, lake).run()
    publish_batch(1)
    rollout = Rollout(current, refreshed, source, lake)
    rollout.fleet.run()
    assert_same_rows(
        rollout.report(source.read()),
        [
            ("sale_complete_v0", "new", 2, 2, 0),
            ("sale_complete_v1", "changed", 1, 1, 2),
            ("registration_v1", "kept", 2, 0, 0),
        ],
    )
    assert "'audit' is refused" in caplog.text
    publish_batch(2)
    with pytest.raises(ConsumersFailedError) as exc_info:
        catalogue_fleet(refreshed, source, lake).run()
    assert {key: type(error) for key, error in exc_info.value.failures.items()} == {
        "sale_complete_v1": SchemaMismatchError
    }
    assert lake.events(refreshed["sale_complete_v0"]).read().count() == 3
    assert not lake.spark.streams.active


def test_consumers_share_parsing_and_failed_consumer_resumes_independently(
    lake, inbox, source
):
    def make_fleet(strict_names):
        return ConsumerFleet(
            lake.spark,
            {
                name: Consumer(
                    SALE_COMPLETE_V1,
                    source,
                    lake,
                    table_name=name,
                    strict=name in strict_names,
                )
                for name in "abc"
            },
        )

    def count_checkpoints():
        return len(
            {
                consumer.position().checkpoint
                for consumer in make_fleet("").consumers.values()
            }
        )

    publish(inbox, [delivery(0, make_registration(), subscription="elsewhere")])
    make_fleet("c").run()
    assert count_checkpoints() == 1
    for index in (0, 1):
        publish(inbox, make_sale_and_reject(index))
        with pytest.raises(ConsumersFailedError, match="(?s)^c: .*invalid_utf8"):
            make_fleet("c").run()
    for name, consumer in make_fleet("").consumers.items():
        assert_loaded_exactly_once(consumer, [] if name == "c" else [0, 1])
    publish(inbox, make_sale_and_reject(2))
    make_fleet("").consumers["a"].run()
    for consumer in make_fleet("").run().consumers.values():
        assert_loaded_exactly_once(consumer, [0, 1, 2])


def test_reports_verdict_counts_for_every_batch_including_empty(
    lake, inbox, source, caplog
):
    consumer = Consumer(SALE_COMPLETE_V1, source, lake)
    zero_counts = dict.fromkeys(VERDICTS, 0)
    publish(inbox, make_sale_and_reject(0))
    assert consumer.run().last_counts == zero_counts | {
        "accepted": 1,
        "invalid_utf8": 1,
    }
    assert "batch 0: 1 accepted, 1 invalid_utf8" in caplog.text
    publish(inbox, [delivery(0, make_sale(), subscription="elsewhere")])
    assert consumer.run().last_counts == zero_counts


def test_backfill_loads_each_file_into_consumer_table_exactly_once(
    lake, tmp_path, inbox, source
):
    publish(inbox, make_sale_and_reject(0))
    consumer = Consumer(SALE_COMPLETE_V1, source, lake).run()
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    for name in ("a", "b"):
        (archive_dir / name).write_bytes(b"\n\xff\n" + make_sale())
        backfill = Backfill.of_folder(str(archive_dir), SALE_COMPLETE_V1, lake).run()
    trace_df = (
        backfill.run().trace().selectExpr("right(file_id, 1)", "line_no", "verdict")
    )
    assert_same_rows(
        trace_df,
        [
            (name, *line)
            for name in "ab"
            for line in [(2, "invalid_utf8"), (3, "accepted")]
        ],
    )
    assert consumer.table.read().count() == 3


def test_data_folder_supports_multi_file_tables(lake, tmp_path):
    for index in (0, 1):
        publish(tmp_path / "sale_messages.parquet", make_sale_and_reject(index))
    source = DataFolder(lake.spark, str(tmp_path)).sales()
    assert source.read().count() == 4
    assert_loaded_exactly_once(Consumer(SALE_COMPLETE_V1, source, lake).run(), [0, 1])


def test_rejects_paths_with_glob_characters_to_prevent_duplicate_reads(lake, inbox):
    with pytest.raises(ValueError, match="glob characters"):
        DataFolder(lake.spark, "data [copy]")
    for name in ("export", "export[1]"):
        (inbox / name).write_bytes(make_sale())
    backfill = Backfill.of_folder(str(inbox), SALE_COMPLETE_V1, lake)
    with pytest.raises(StreamingQueryException, match="glob characters"):
        backfill.run()
    assert backfill.table.read().isEmpty()
