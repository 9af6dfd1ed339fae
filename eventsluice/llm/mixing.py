"""Mix sources to target weights with Pfair scheduling, using only DataFrame operations.

Each source is randomly ordered and split into blocks with the same number of documents. For weight ``w``,
block ``j`` (zero-based) is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``.
Each slot is assigned the released block with the earliest deadline, so after any number of slots every
source is less than one block away from its target share.

Weights are integer shares of a period, after which the schedule repeats. Only one period is scheduled, and
blocks are mapped to slots with a join and arithmetic, which avoids a global sort of the documents.
Sources with equal shares form a *tier*. They have the same deadlines and are scheduled round-robin, so the
scheduler needs one counter per tier, and a period of p slots has fewer than ``sqrt(2 p)`` tiers.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, from_json, greatest, inline, lit, sqrt

from eventsluice.runtime import materialize

RESOLUTION = 10_000
SLOTS_PER_SOURCE = 32
_BYTES_PER_ROW = 64
_SALTS = 4096
_SLOTS_PER_CHUNK = 256
_ADDED_COLUMNS = [
    "position",
    "slot",
    "block",
    "release",
    "deadline",
    "epoch",
    "target_weight",
]

# Index of the tier assigned to ``slot``, where ``done`` counts the blocks already scheduled for each tier.
_EARLIEST_DEADLINE_TIER = """array_min(transform(tiers, (tier, place) -> IF(
    done[place] DIV tier.members * period DIV tier.share <= slot,
    struct(((done[place] DIV tier.members + 1) * period + tier.share - 1) DIV tier.share AS deadline, place AS place),
    NULL))).place"""
_DONE_AFTER_SLOT = f"transform(array({_EARLIEST_DEADLINE_TIER}), chosen -> transform(done, (n, at) -> n + int(at = chosen)))[0]"


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    total: int | None = None,
    block_size: int = 4,
    seed: int = 0,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Interleave sources by weight into a training order of ``total`` rows (default: the input row count).

    Without ``weights``, each source is weighted by the square root of its row count. A source that is too
    small for its share is repeated in further epochs; one that is too large is randomly downsampled. Sources
    without a positive weight are excluded, and weights of missing sources are ignored. Ratios are rounded if
    they would need a period longer than ``RESOLUTION`` slots or ``SLOTS_PER_SOURCE`` per source, whichever
    is greater; ``target_weight`` is the effective weight. The source and schedule tables are broadcast up to
    ``broadcast_bytes`` and shuffle-joined above that; this limit does not affect the results.

    Returns the input columns plus ``position`` (zero-based, without gaps), ``slot``, ``block``, ``release``,
    ``deadline``, ``epoch`` and ``target_weight``, replacing existing columns with those names. Null is treated
    as a separate source. Texts may be null, empty or long, since only rows are counted. Duplicate rows and
    rows with null ids each count separately. Deadline ties are broken by higher weight, then by source name.
    Empty input returns no rows.
    """
    if block_size < 1 or any(
        not 0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "block_size must be positive, and weights finite and not negative"
        )
    # ``origin`` encodes the source as a non-null join key that sorts the null source last.
    df = docs.drop(*_ADDED_COLUMNS).selectExpr(
        "struct(*) AS row",
        "coalesce(concat('=', source), '~') AS origin",
        f"xxhash64({seed}, doc_id, IF(doc_id IS NULL, text, NULL)) AS draw",
    )
    source_sizes = materialize(
        df.groupBy("origin", "row.source").agg(F.expr("count(*) AS size"))
    )
    row_count, source_table_bytes = _collect_sums(
        source_sizes, "size", f"octet_length(origin) + {_BYTES_PER_ROW}"
    )
    total = row_count if total is None else total
    slots = -(-total // block_size)

    shares = (
        _sqrt_size_shares(source_sizes)
        if weights is None
        else _explicit_shares(source_sizes, weights)
    )
    sources = materialize(
        shares.selectExpr(
            "origin",
            "size",
            "share",
            "count(*) OVER (PARTITION BY share) AS members",
            "row_number() OVER (PARTITION BY share ORDER BY origin) - 1 AS member",
        )
    )
    period = max(1, *_collect_sums(sources, "share"))
    tiers = sources.agg(
        F.expr("sort_array(collect_set(struct(share, members)), false) AS tiers")
    )
    schedule = materialize(
        earliest_deadline_first(tiers, slots).withColumnRenamed("slot", "phase")
    )
    if period * _BYTES_PER_ROW <= broadcast_bytes:
        schedule = broadcast(schedule)

    df = (
        df.join(broadcast(sources), "origin")
        if source_table_bytes <= broadcast_bytes
        else _salted_join(df, sources)
    )
    # No source exceeds its share by more than one block, which bounds the number of epochs to generate.
    max_rows_expr = f"(({slots} * share) DIV {period} + 1) * {block_size}"
    return (
        _rank_within_source(df)
        .filter(f"rank < {max_rows_expr}")
        .selectExpr(
            "*", f"explode(sequence(0, ({max_rows_expr} - 1 - rank) DIV size)) AS epoch"
        )
        .selectExpr("*", f"(epoch * size + rank) DIV {block_size} AS block")
        .selectExpr("*", "block % share * members + member AS turn")
        .join(schedule, ["share", "turn"])
        .selectExpr("*", f"block DIV share * {period} + phase AS slot")
        .selectExpr(
            "*",
            f"slot * {block_size} + (epoch * size + rank) % {block_size} AS position",
        )
        .filter(f"position < {total}")
        .selectExpr(
            "row.*",
            "position",
            "slot",
            "block",
            f"block * {period} DIV share AS release",
            f"((block + 1) * {period} + share - 1) DIV share AS deadline",
            "epoch",
            f"share / {period} AS target_weight",
        )
    )


def earliest_deadline_first(mixtures: DataFrame, slots: int) -> DataFrame:
    """Schedule one period, capped at ``slots``, for each row's ``tiers`` array of (``share``, ``members``) structs.

    Returns one row per ``slot`` with the selected tier's ``share``, its zero-based ``turn`` and the other input
    columns. Ties go to the earlier tier. The first pass records the counters at the start of each chunk of
    slots and the second expands the chunks, so no single row has to hold a whole period.
    """
    states = mixtures.withColumns(
        {
            "period": F.expr(
                "aggregate(tiers, 0L, (total, tier) -> total + tier.share * tier.members)"
            ),
            "slot": F.expr("0L"),
            "done": F.expr("transform(tiers, tier -> 0L)"),
        }
    )
    for stride, max_slots in ((_SLOTS_PER_CHUNK, "period"), (1, _SLOTS_PER_CHUNK)):
        end_expr = f"least(slot + {max_slots}, period, {slots})"
        states = _every_nth_state(states.filter(f"slot < {end_expr}"), stride, end_expr)
    passthrough_columns = [name for name in mixtures.columns if name != "tiers"]
    assignments = states.withColumn("chosen", F.expr(_EARLIEST_DEADLINE_TIER))
    return assignments.selectExpr(
        *passthrough_columns,
        "tiers[chosen].share AS share",
        "done[chosen] AS turn",
        "slot",
    )


def to_integer_shares(weights: list[float]) -> list[int]:
    """Convert ``weights`` to small positive integers with the same ratios, rounding if the period would be too long."""
    total_weight = math.fsum(weights)
    max_period = _resolution(len(weights))
    ratios = [
        Fraction(weight / total_weight).limit_denominator(100 * max_period)
        for weight in weights
    ]
    period = 1 if all(ratios) else max_period
    for ratio in ratios:
        period = min(math.lcm(period, ratio.denominator), max_period)
    return [max(1, round(ratio * period)) for ratio in ratios]


def _resolution(num_sources: int) -> int:
    return max(RESOLUTION, SLOTS_PER_SOURCE * num_sources)


def _sqrt_size_shares(source_sizes: DataFrame) -> DataFrame:
    """Assign shares proportional to ``sqrt(size)``. Roots are summed as decimals so the total is order-independent."""
    num_sources, total_weight = _collect_sums(
        source_sizes, "1", "CAST(sqrt(size) AS decimal(28, 9))"
    )
    scale = _resolution(num_sources) / float(total_weight or 1)
    return source_sizes.withColumn(
        "share", greatest(lit(1), F.round(sqrt("size") * scale).cast("bigint"))
    )


def _explicit_shares(
    source_sizes: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    """Assign shares to positively weighted sources in the data. Only names in ``weights`` are collected to the driver."""
    spark = source_sizes.sparkSession
    join_condition = F.expr("string(source) <=> name")
    requested_sources = _named_numbers_df(
        spark, {name: 1 for name, weight in weights.items() if weight > 0}
    )
    matched_names = [
        row.name
        for row in source_sizes.join(requested_sources, join_condition)
        .select("name")
        .collect()
    ]
    shares = to_integer_shares([weights[name] for name in matched_names])
    return source_sizes.join(
        _named_numbers_df(spark, dict(zip(matched_names, shares))), join_condition
    ).withColumnRenamed("number", "share")


def _every_nth_state(states: DataFrame, stride: int, end_expr: str) -> DataFrame:
    """Advance each row's ``slot`` and ``done`` counters up to ``end_expr``, emitting a row every ``stride`` slots."""
    starts_expr = f"sequence(slot, {end_expr} - 1, {stride})"
    next_state_expr = f"aggregate(sequence(start, start + {stride - 1}), element_at(seen, -1), (done, slot) -> {_DONE_AFTER_SLOT})"
    snapshots_expr = f"aggregate({starts_expr}, array(done), (seen, start) -> array_append(seen, {next_state_expr}))"
    states = states.selectExpr(
        "*",
        f"posexplode(slice({snapshots_expr}, 1, size({starts_expr}))) AS (step, state)",
    )
    states = states.withColumns(
        {"slot": F.expr(f"slot + step * {stride}L"), "done": col("state")}
    )
    return states.drop("step", "state")


def _salted_join(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on a salted ``origin`` key to avoid skew. Each ``sources`` row is replicated only for salts that occur."""
    df = df.selectExpr("*", f"pmod(draw, {_SALTS}) AS salt")
    return df.join(
        df.select("origin", "salt").distinct().join(sources, "origin"),
        ["origin", "salt"],
    )


def _rank_within_source(df: DataFrame) -> DataFrame:
    """Rank each source's rows by ``draw``, splitting n rows into sqrt(n) range partitions that are ranked in parallel."""
    df = df.selectExpr("*", "floor((draw / pow(2, 64) + 0.5) * sqrt(size)) AS part")
    offset_expr = (
        "sum(`count`) OVER (PARTITION BY origin ORDER BY part) - `count` AS before"
    )
    partition_offsets = (
        df.groupBy("origin", "part").count().selectExpr("origin", "part", offset_expr)
    )
    rank_expr = "before + row_number() OVER (PARTITION BY origin, part ORDER BY draw, xxhash64(row.text)) - 1 AS rank"
    df = df.join(partition_offsets.hint("shuffle_hash"), ["origin", "part"])
    return df.selectExpr("row", "size", "share", "members", "member", rank_expr)


def _collect_sums(df: DataFrame, *exprs: str) -> tuple:
    return tuple(
        df.selectExpr(*(f"coalesce(sum({expr}), 0)" for expr in exprs)).first()
    )


def _named_numbers_df(
    spark: SparkSession, numbers: Mapping[str | None, int]
) -> DataFrame:
    """Build a (``name``, ``number``) DataFrame from a SQL literal, so executors do not need Python."""
    rows_json = json.dumps(
        [{"name": name, "number": number} for name, number in numbers.items()]
    )
    rows_expr = inline(
        from_json(lit(rows_json), "array<struct<name: string, number: bigint>>")
    )
    return spark.range(0, 1, 1, 1).select(rows_expr)
