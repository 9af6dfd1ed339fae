"""Tests that no task holds an entire file split of parsed messages, regardless of compression ratio."""

import pytest

from eventsluice import Catalogue, DeliveryFiles, EventSchema, catalogue_fleet
from eventsluice.operators.dead_letters import replay
from eventsluice.operators.loading import load_with_null_checks
from eventsluice.operators.tasks import BYTES_PER_TASK, limit_task_size
from eventsluice.reports import contents
from eventsluice.shipped import REGISTRATION_V1, SALE_COMPLETE_V1
from eventsluice.streaming.fleet import LaunchConfig, LaunchPlan, Rollout
from eventsluice.streaming.router import Router
from eventsluice.verdicts import VERDICTS
from tests.support import assert_same_rows, delivery, publish, make_sale, settings_of

NUM_SALES = 1500
SALES_ONLY_CATALOGUE = Catalogue.of(SALE_COMPLETE_V1)
TWO_VERSION_CATALOGUE = Catalogue.of(
    SALE_COMPLETE_V1, EventSchema.with_body("sale_complete_v0")
)
CATALOGUE_WITH_V2_SCHEMA = Catalogue.of(
    SALE_COMPLETE_V1, EventSchema.with_body("sale_complete_v2", coupon="STRING")
)


@pytest.fixture(scope="module")
def bulky(spark, tmp_path_factory) -> DeliveryFiles:
    """Create a single file split with 60 MB of padded synthetic sales (one duplicated) and one null payload."""
    folder = tmp_path_factory.mktemp("bulky")
    message_ids = [0, *range(NUM_SALES - 1)]
    sales = [
        delivery(
            message_id, make_sale(transaction_id=f'"t-{message_id}"') + b" " * 40_000
        )
        for message_id in message_ids
    ]
    publish(folder, [*sales, delivery(NUM_SALES, None)])
    source = DeliveryFiles(spark, str(folder))
    assert get_partition_row_counts(source.read()) == [NUM_SALES + 1]
    return source


def get_partition_row_counts(df) -> list[int]:
    return [
        count
        for _, count in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


@pytest.fixture
def cached_shares(spark, monkeypatch) -> list[int]:
    """Record the per-partition row counts of cached parsed messages when they are unpersisted."""
    df_class, row_counts = type(spark.range(0)), []
    original_unpersist = df_class.unpersist

    def count_and_unpersist(df):
        if "members" in df.columns:
            row_counts.extend(get_partition_row_counts(df))
        return original_unpersist(df)

    monkeypatch.setattr(df_class, "unpersist", count_and_unpersist)
    return row_counts


@pytest.fixture
def cached_bytes(spark, monkeypatch) -> list[int]:
    """Record the per-partition payload bytes of every cached DataFrame when it is unpersisted."""
    df_class = type(spark.range(0))
    partition_sizes = []
    original_unpersist = df_class.unpersist

    def measure_and_unpersist(df):
        payload_sizes = df.selectExpr(
            "spark_partition_id() AS task", "coalesce(octet_length(payload), 0) AS size"
        )
        partition_sizes.extend(
            size for _, size in payload_sizes.groupBy("task").sum("size").collect()
        )
        return original_unpersist(df)

    monkeypatch.setattr(df_class, "unpersist", measure_and_unpersist)
    return partition_sizes


def assert_partitions_balanced(
    row_counts: list[int], total: int = NUM_SALES + 1
) -> None:
    assert sum(row_counts) == total and max(row_counts) < 0.6 * total


def test_launch_plan_repartitions_large_split(lake, bulky, cached_shares):
    launches = [
        LaunchConfig(launch_id, "sale_complete_v1", target_table=f"sales_{launch_id}")
        for launch_id in (1, 2)
    ]
    plan = LaunchPlan(launches, SALES_ONLY_CATALOGUE, bulky, lake)
    plan.fleet.run()
    assert_same_rows(
        plan.report().select("launch_id", "loaded", "rejected"),
        [(1, NUM_SALES, 1), (2, NUM_SALES, 1)],
    )
    assert_partitions_balanced(cached_shares)


def test_rollout_repartitions_large_split_for_new_schemas(lake, bulky, cached_shares):
    rollout = Rollout(Catalogue.of(), TWO_VERSION_CATALOGUE, bulky, lake)
    rollout.fleet.run()
    assert_same_rows(
        rollout.report(bulky.read()),
        [(schema.key, "new", NUM_SALES, 1, 0) for schema in TWO_VERSION_CATALOGUE],
    )
    assert_partitions_balanced(cached_shares)


def test_rollout_repartitions_large_split_for_unchanged_schemas(
    lake, inbox, source, bulky, cached_shares
):
    publish(inbox, [delivery(NUM_SALES + 1, make_sale())])
    catalogue_fleet(TWO_VERSION_CATALOGUE, source, lake).run()
    cached_shares.clear()
    bulky.read().write.parquet(str(inbox), mode="append")
    rollout = Rollout(TWO_VERSION_CATALOGUE, TWO_VERSION_CATALOGUE, source, lake)
    rollout.fleet.run()
    assert_same_rows(
        rollout.report(source.read()),
        [(schema.key, "same", NUM_SALES + 1, 1, 0) for schema in TWO_VERSION_CATALOGUE],
    )
    assert_partitions_balanced(cached_shares)


def test_rollout_keeps_rejects_within_task_size_limit(
    lake, inbox, source, bulky, cached_bytes
):
    publish(inbox, [delivery(NUM_SALES + 1, make_sale(coupon='"c-1"'))])
    catalogue_fleet(CATALOGUE_WITH_V2_SCHEMA, source, lake).run()
    bulky.read().write.parquet(str(inbox), mode="append")
    rollout = Rollout(CATALOGUE_WITH_V2_SCHEMA, CATALOGUE_WITH_V2_SCHEMA, source, lake)
    rollout.fleet.run()
    assert_same_rows(
        rollout.report(source.read()),
        [
            ("sale_complete_v1", "same", NUM_SALES + 1, 1, 0),
            ("sale_complete_v2", "same", 1, NUM_SALES + 1, 0),
        ],
    )
    assert 0 < max(cached_bytes) <= BYTES_PER_TASK


def test_catalogue_load_repartitions_large_split(lake, bulky, cached_shares):
    fleet = catalogue_fleet(TWO_VERSION_CATALOGUE, bulky, lake).run()
    assert_same_rows(
        fleet.counts(),
        [(schema.key, NUM_SALES + 1, NUM_SALES, 1) for schema in TWO_VERSION_CATALOGUE],
    )
    assert_partitions_balanced(cached_shares)


@pytest.mark.parametrize("adaptive_cache", ["true", "false"])
def test_catalogue_load_keeps_rejects_within_task_size_limit(
    lake, bulky, cached_bytes, adaptive_cache
):
    with settings_of(
        lake.spark,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": adaptive_cache},
    ):
        fleet = catalogue_fleet(
            Catalogue.of(*CATALOGUE_WITH_V2_SCHEMA, REGISTRATION_V1), bulky, lake
        ).run()
    assert_same_rows(
        fleet.counts().select("label", "loaded", "rejected"),
        [
            ("sale_complete_v1", NUM_SALES, 1),
            ("sale_complete_v2", 0, NUM_SALES + 1),
            ("registration_v1", 0, 0),
        ],
    )
    zero_counts = dict.fromkeys(VERDICTS, 0)
    assert {key: consumer.last_counts for key, consumer in fleet.consumers.items()} == {
        "sale_complete_v1": zero_counts | {"accepted": NUM_SALES, "malformed_json": 1},
        "sale_complete_v2": zero_counts
        | {"missing_field": NUM_SALES, "malformed_json": 1},
        "registration_v1": zero_counts,
    }
    assert 0 < max(cached_bytes) <= BYTES_PER_TASK


def test_catalogue_load_distributes_duplicates_across_partitions(
    lake, inbox, source, cached_bytes
):
    # Redeliver one padded synthetic sale until it fills 60 MB of a single split.
    duplicates = [delivery(0, make_sale() + b" " * 40_000)] * NUM_SALES
    publish(
        inbox, [delivery(1, make_sale(coupon='"c-1"')), *duplicates, delivery(2, None)]
    )
    assert get_partition_row_counts(source.read()) == [NUM_SALES + 2]
    fleet = catalogue_fleet(CATALOGUE_WITH_V2_SCHEMA, source, lake).run()
    assert_same_rows(
        fleet.counts().select("label", "loaded", "rejected"),
        [
            ("sale_complete_v1", NUM_SALES + 1, 1),
            ("sale_complete_v2", 1, NUM_SALES + 1),
        ],
    )
    assert 0 < max(cached_bytes) <= BYTES_PER_TASK


def test_duplicate_payloads_without_ids_are_distributed_across_partitions(spark):
    # Synthetic payloads: one repeated to fill 60 MB of a partition, plus some distinct and null ones.
    payload_expr = f"CASE WHEN id < {NUM_SALES} THEN repeat(' ', 40000) WHEN id % 2 = 0 THEN string(id) END"
    lines = spark.range(0, NUM_SALES + 100, 1, 1).selectExpr(
        f"binary({payload_expr}) AS payload"
    )
    repartitioned = limit_task_size(lines)
    assert_partitions_balanced(get_partition_row_counts(repartitioned), NUM_SALES + 100)
    assert repartitioned.exceptAll(lines).isEmpty()


def test_router_repartitions_large_split(lake, bulky, cached_shares):
    router = Router(bulky.stream(), SALES_ONLY_CATALOGUE, lake)
    router.start().awaitTermination()
    assert_same_rows(
        router.routes().select("verdict", "deliveries"),
        [("accepted", NUM_SALES), ("unrouted", 1)],
    )
    assert router.tables[SALE_COMPLETE_V1].read().count() == NUM_SALES
    assert_partitions_balanced(cached_shares)


def test_load_with_null_checks_repartitions_large_split(lake, bulky, cached_shares):
    assert (
        load_with_null_checks(bulky.read(), SALES_ONLY_CATALOGUE, lake).read().isEmpty()
    )
    assert lake.events(SALE_COMPLETE_V1).read().count() == NUM_SALES
    assert_partitions_balanced(cached_shares, NUM_SALES)


def test_replay_splits_large_shuffle_partition(lake, bulky, cached_shares):
    with settings_of(lake.spark, {"spark.sql.shuffle.partitions": "1"}):
        assert replay(bulky.read(), SALES_ONLY_CATALOGUE, lake).count() == NUM_SALES
    assert lake.events(SALE_COMPLETE_V1).read().count() == NUM_SALES - 1
    assert_partitions_balanced(cached_shares, NUM_SALES)


def test_field_profile_aggregates_large_split_across_partitions(
    spark, bulky, monkeypatch
):
    row_counts_by_step = []
    original_summarize = contents.summarize

    def count_and_summarize(df, *keys, **aggregations):
        aggregated = original_summarize(df, *keys, **aggregations)
        if "string_value" in keys:
            row_counts_by_step.extend(
                [get_partition_row_counts(df), get_partition_row_counts(aggregated)]
            )
        return aggregated

    monkeypatch.setattr(contents, "summarize", count_and_summarize)
    with settings_of(spark, {"spark.sql.shuffle.partitions": "1"}):
        profile = contents.profile_fields(bulky.read(), SALES_ONLY_CATALOGUE).filter(
            "field = 'transaction_id'"
        )
        assert_same_rows(
            profile.select("row_count", "null_count", "distinct_values"),
            [(NUM_SALES, 0, NUM_SALES - 1)],
        )
    assert row_counts_by_step and all(
        max(row_counts) < 0.6 * sum(row_counts) for row_counts in row_counts_by_step
    )
