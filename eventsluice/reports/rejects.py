"""Reports on rejected messages by time, producer and reason. ``pairs`` is the output of ``classify_pairs``."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from eventsluice.catalogue import Catalogue, group_by_subscription
from eventsluice.functions.json_values import JsonValue
from eventsluice.functions.outcomes import verdict_to_step, step_to_verdict
from eventsluice.functions.sql import constant
from eventsluice.functions.times import day_of, period_number
from eventsluice.operators.frames import add_columns, summarize
from eventsluice.operators.gate import classify
from eventsluice.operators.pairs import filter_by_subscriptions
from eventsluice.operators.payloads import parse_payloads
from eventsluice.schema import EventSchema
from eventsluice.verdicts import REJECT_VERDICTS

_COUNT_PER_VERDICT = {
    verdict: f"count_if(verdict = '{verdict}')" for verdict in REJECT_VERDICTS
}


def _most_common_verdict_sql(count_exprs: list[str]) -> str:
    """Build SQL for the reject verdict with the highest count: the earlier one on a tie, null if all are 0."""
    counts_sql = f"array({', '.join(count_exprs)})"
    return step_to_verdict(
        f"array_position({counts_sql}, nullif(array_max({counts_sql}), 0))"
    )


def compute_verdict_funnel(pairs: DataFrame) -> DataFrame:
    """Count the deliveries that ``reached`` each check and those that stopped there, per schema and publish day."""
    day_window = "PARTITION BY schema_key, publish_day"
    counts = summarize(
        pairs,
        "schema_key",
        f"{day_of('publish_time')} AS publish_day",
        "verdict",
        deliveries="count(*)",
    )
    return add_columns(
        counts.selectExpr(
            "schema_key",
            "publish_day",
            "verdict",
            f"{verdict_to_step('verdict')} AS step",
            "deliveries",
        ),
        reached=f"sum(deliveries) OVER ({day_window} ORDER BY step DESC)",
        share=f"deliveries / sum(deliveries) OVER ({day_window})",
    )


def rank_producers(pairs: DataFrame) -> DataFrame:
    """Rank each schema's producers by rejected message count, deduplicating redeliveries."""
    producer_stats = summarize(
        pairs.select(
            "schema_key", "message_id", "producer", "publish_time", "verdict"
        ).distinct(),
        "schema_key",
        "producer",
        messages="count(*)",
        rejected="count_if(verdict != 'accepted')",
        reject_share="count_if(verdict != 'accepted') / count(*)",
        top_verdict=_most_common_verdict_sql(list(_COUNT_PER_VERDICT.values())),
        last_reject="max(IF(verdict != 'accepted', publish_time, NULL))",
    )
    return add_columns(
        producer_stats,
        reject_rank="rank() OVER (PARTITION BY schema_key ORDER BY rejected DESC)",
    )


def find_top_offending_values(pairs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequently rejected values of each declared field, deduplicating redeliveries."""
    field_rejects = pairs.filter(
        "field IS NOT NULL AND verdict NOT IN ('missing_field', 'date_mismatch')"
    )
    value = JsonValue.of("members[field]")
    invalid_values = field_rejects.selectExpr(
        "schema_key",
        "field",
        f"{value.kind} AS kind",
        f"{value.exact_text} AS value_text",
        "message_id",
    )
    value_counts = summarize(
        invalid_values.distinct(),
        "schema_key",
        "field",
        "kind",
        "value_text",
        messages="count(*)",
        example_id="min(message_id)",
    )
    rank_sql = "row_number() OVER (PARTITION BY schema_key, field ORDER BY messages DESC, kind, value_text)"
    ranked = value_counts.selectExpr(
        "schema_key",
        "field",
        f"{rank_sql} AS place",
        "kind",
        "value_text",
        "messages",
        "example_id",
    )
    return ranked.filter(f"place <= {top_n}")


def find_incidents(
    pairs: DataFrame, min_rejects: int = 3, rate_multiplier: int = 2
) -> DataFrame:
    """Find runs of consecutive anomalous hours for each schema, deduplicating redeliveries.

    An anomalous hour has at least ``min_rejects`` rejects and ``rate_multiplier`` times the schema's overall reject rate.
    """
    hourly_counts = summarize(
        pairs.selectExpr(
            "schema_key",
            "message_id",
            f"{period_number('publish_time', 3600)} AS hour",
            "verdict",
        ).distinct(),
        "schema_key",
        "hour",
        messages="count(*)",
        rejected="count_if(verdict != 'accepted')",
        **_COUNT_PER_VERDICT,
    )
    # Compare the rates by cross-multiplying decimals, to avoid precision loss and overflow.
    schema_totals = {
        f"all_{column}": f"cast(sum({column}) OVER (PARTITION BY schema_key) AS decimal(18, 0))"
        for column in ("messages", "rejected")
    }
    anomalous_hours = add_columns(hourly_counts, **schema_totals).filter(
        f"rejected >= {min_rejects} AND rejected * all_messages >= {rate_multiplier} * messages * all_rejected"
    )
    return summarize(
        add_columns(
            anomalous_hours,
            run="hour - row_number() OVER (PARTITION BY schema_key ORDER BY hour)",
        ),
        "schema_key",
        "run",
        start_time="timestamp_seconds(min(hour) * 3600)",
        end_time="timestamp_seconds((max(hour) + 1) * 3600)",
        messages="sum(messages)",
        rejected="sum(rejected)",
        top_verdict=_most_common_verdict_sql(
            [f"sum({verdict})" for verdict in REJECT_VERDICTS]
        ),
    ).drop("run")


def find_missing_fields(deliveries: DataFrame, catalogue: Catalogue) -> DataFrame:
    """List the declared fields missing from each JSON object, with any ``near_key`` differing only in ASCII case."""
    schemas_by_subscription = group_by_subscription(catalogue)
    field_positions: dict[str, dict[str, list]] = {
        subscription: {} for subscription in schemas_by_subscription
    }
    for schema in catalogue.subscribed():
        for position, name in enumerate(schema.names, 1):
            field_positions[schema.subscription].setdefault(name, []).append(
                {"schema_key": schema.key, "position": position}
            )
    positions_sql = constant(
        field_positions,
        "map<string, map<string, array<struct<schema_key: string, position: int>>>>",
    )
    json_objects = parse_payloads(
        filter_by_subscriptions(deliveries, schemas_by_subscription)
    ).filter("members IS NOT NULL")
    # Both steps use codegen, so only the few messages with a missing field reach the array filter below.
    missing_fields = (
        json_objects.selectExpr(
            "message_id", "subscription", "map_keys(members) AS sent"
        )
        .selectExpr(
            "*",
            f"explode(array_except(map_keys({positions_sql}[subscription]), sent)) AS field",
        )
        .selectExpr("*", f"inline({positions_sql}[subscription][field])")
    )
    near_match_sql = f"octet_length(key) = octet_length(field) AND {_ascii_lower('key')} = lower(field)"
    return missing_fields.selectExpr(
        "schema_key",
        "message_id",
        "field",
        "position",
        f"array_min(filter(sent, key -> {near_match_sql})) AS near_key",
    )


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def sample_rejects_by_verdict(
    deliveries: DataFrame, schema: EventSchema, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` of one subscription's rejected messages per verdict, with their raw payloads.

    Sampling uses a hash of the message id, so row order and redeliveries don't affect it. Only ids
    are shuffled; a second scan fetches the payloads of the sampled messages.
    """
    rejects = (
        classify(deliveries, schema)
        .filter("verdict != 'accepted'")
        .select("verdict", "message_id")
        .distinct()
    )
    # Take the top N of each hash bucket first, so that only those rows reach the per-verdict window.
    hashed = add_columns(rejects, draw=f"xxhash64({seed}, message_id)")
    bucket_window = "PARTITION BY verdict, pmod(draw, 4096)"
    candidates = add_columns(
        hashed,
        place=f"row_number() OVER ({bucket_window} ORDER BY draw, message_id)",
        rivals=f"count(*) OVER ({bucket_window})",
    ).filter(f"place <= {sample_size}")
    sampled_ids = candidates.selectExpr(
        "message_id",
        "verdict",
        "sum(IF(place = 1, rivals, 0)) OVER (PARTITION BY verdict) AS group_size",
        "row_number() OVER (PARTITION BY verdict ORDER BY draw, message_id) AS final_place",
    ).filter(f"final_place <= {sample_size}")
    # Small enough to broadcast: at most ``sample_size`` rows for each of the eleven verdicts.
    sample = deliveries.join(broadcast(sampled_ids), "message_id")
    return sample.selectExpr(
        "message_id",
        "verdict",
        "producer",
        "publish_time",
        "bigint(length(payload)) AS payload_bytes",
        "group_size",
        "payload",
    ).distinct()
