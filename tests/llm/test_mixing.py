import random
from collections import Counter
from fractions import Fraction

import pytest

from eventsluice.llm.mixing import (
    RESOLUTION,
    earliest_deadline_first,
    mix_sources,
    to_integer_shares,
)
from eventsluice.llm.queries import source_mixture
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    assert_same_rows,
    sample_folder,
    read_sample_rows,
)

SOURCE_SIZES = {"hot": 400, "books": 90, "tiny": 7, None: 30, "unwanted": 20}
ROWS = [
    (doc_id, "text", None, source)
    for doc_id, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def assert_proportional(schedule, weights):
    slot_counts = Counter()
    for num_slots, source in enumerate(schedule, 1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - Fraction(num_slots * weight, sum(weights.values())))
            < 1
            for name, weight in weights.items()
        )


def test_each_source_stays_within_one_block_of_target_share(spark):
    rng = random.Random(0)
    cases = [[1], [1] * 8, [40] * 8, [700, 1, 1]]
    cases += [
        [rng.randint(1, max_share) for _ in range(rng.randint(1, 8))]
        for max_share in (4, 40)
        for _ in range(150)
    ]
    tiers = [
        (case_id, list(Counter(shares).items())) for case_id, shares in enumerate(cases)
    ]
    mixtures_df = spark.createDataFrame(
        tiers, "mixture int, tiers array<struct<share: bigint, members: bigint>>"
    )
    schedules = [[] for _ in cases]
    for row in sorted(
        earliest_deadline_first(mixtures_df, slots=10**6).collect(),
        key=lambda row: row.slot,
    ):
        assert row.slot == len(schedules[row.mixture])
        tier_sources = [
            source
            for source, share in enumerate(cases[row.mixture])
            if share == row.share
        ]
        schedules[row.mixture].append(tier_sources[row.turn % len(tier_sources)])
    for schedule, shares in zip(schedules, cases):
        assert len(schedule) == sum(shares)
        assert_proportional(schedule, dict(enumerate(shares)))


def test_order_matches_sequential_scheduler(spark):
    weights = {"books": 11, "hot": 5, "tiny": 3, None: 2}
    mixed_df = mix_sources(
        documents(spark, ROWS),
        weights | {"absent": 9, "unwanted": 0},
        total=602,
        block_size=3,
    )
    actual = sorted(mixed_df.collect(), key=lambda row: row.position)
    assert [row.position for row in actual] == list(range(602))

    slot_counts, expected = Counter(), []
    for slot in range(201):
        released = [
            source
            for source, weight in weights.items()
            if slot_counts[source] * 21 // weight <= slot
        ]
        expected.append(
            min(
                released,
                key=lambda source: -(
                    -(slot_counts[source] + 1) * 21 // weights[source]
                ),
            )
        )
        slot_counts[expected[-1]] += 1
    assert [row.source for row in actual] == [
        source for source in expected for _ in range(3)
    ][:602]
    assert_proportional(expected, weights)
    assert all(
        row.release <= row.slot < row.deadline
        and row.target_weight == weights[row.source] / 21
        for row in actual
    )
    for source in weights:
        sampled = [(row.epoch, row.doc_id) for row in actual if row.source == source]
        assert len(set(sampled)) == len(sampled)
        assert [epoch for epoch, _ in sampled] == [
            i // SOURCE_SIZES[source] for i in range(len(sampled))
        ]


def test_order_depends_on_seed_but_not_partitioning(spark):
    def collect_order(num_partitions, seed):
        return sorted(
            mix_sources(documents(spark, ROWS).repartition(num_partitions), seed=seed)
            .select("position", "doc_id")
            .collect()
        )

    assert (
        collect_order(1, seed=1) == collect_order(5, seed=1) != collect_order(5, seed=2)
    )


def test_high_cardinality_sources_mix_identically_with_and_without_broadcast(spark):
    docs_df = spark.range(24_000).selectExpr(
        "id AS doc_id", "'' AS text", "IF(id % 2 = 0, NULL, string(id)) AS source"
    )
    broadcast_rows, shuffle_rows = (
        sorted(
            mix_sources(docs_df, block_size=1, broadcast_bytes=limit).collect(),
            key=lambda row: row.position,
        )
        for limit in (1 << 30, 0)
    )
    assert broadcast_rows == shuffle_rows and [
        row.position for row in broadcast_rows
    ] == list(range(24_000))
    assert all(row.release <= row.slot < row.deadline for row in broadcast_rows)
    counts = Counter((row.source, row.target_weight) for row in broadcast_rows)
    assert len(counts) == 12_001 and all(
        abs(count - 24_000 * weight) < 1 for (_, weight), count in counts.items()
    )


def test_unmatched_weights_or_zero_total_return_no_rows(spark):
    assert mix_sources(documents(spark, ROWS), {"absent": 1}).collect() == []
    assert mix_sources(documents(spark, ROWS), total=0).collect() == []


def test_edge_case_rows_each_get_one_position(spark):
    actual = mix_sources(documents(spark, make_edge_case_rows())).collect()
    assert_same_rows([(row.doc_id, row.text) for row in actual], make_edge_case_rows())
    assert sorted(row.position for row in actual) == list(range(len(actual)))
    assert {row.rank for row in actual} == {"clash"}
    assert mix_sources(documents(spark, [])).collect() == []


def test_mixes_sample_corpus_without_python_udfs_or_single_partition(spark):
    mixed_df = source_mixture(spark, sample_folder())
    assert sorted(row.position for row in mixed_df.collect()) == list(
        range(len(read_sample_rows()))
    )
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        term in plan
        for term in ("Python", "Arrow", "ExistingRDD", "SinglePartition", "Cartesian")
    )


def test_integer_shares_are_exact_when_representable(spark):
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2] and to_integer_shares(
        [2**0.5] * 3
    ) == [1, 1, 1]
    assert to_integer_shares([1, 1e-12]) == [RESOLUTION, 1]
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), {"a": -1})
