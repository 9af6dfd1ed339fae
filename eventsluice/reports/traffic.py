"""Reports on traffic: consumer coverage, misrouted messages, versions, duplicates and hot keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from eventsluice.catalogue import Catalogue, group_by_subscription
from eventsluice.functions.findings import (
    SCHEMA_ENTRY_TYPE,
    entry_of,
    validate_against_entry,
)
from eventsluice.functions.sql import constant
from eventsluice.functions.times import day_of
from eventsluice.operators.frames import (
    add_columns,
    add_columns_evaluated_once,
    create_config_df,
    summarize,
)
from eventsluice.operators.pairs import with_validation_results
from eventsluice.runtime import materialize

# Keeps the frequent-items sketch's error below 0.05% of a subscription's deliveries.
_MAX_TRACKED_KEYS = 10_000


def _with_load_count(deliveries: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add ``loads``: the number of schemas on a delivery's subscription that accept it."""
    accepted_sql = "filter(findings, found -> found.finding.verdict = 'accepted')"
    validated = with_validation_results(deliveries, group_by_subscription(catalogue))
    return add_columns_evaluated_once(
        validated, loads=f"coalesce(array_size({accepted_sql}), 0)"
    )


def compute_coverage(deliveries: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Count the deliveries accepted by zero, one or several schemas, per subscription with traffic or consumers."""
    aggregations = {
        "deliveries": "count(*)",
        "payload_bytes": "sum(length(payload))",
        "loaded_nowhere": "count_if(loads = 0)",
        "loaded_once": "count_if(loads = 1)",
        "loaded_several": "count_if(loads > 1)",
    }
    consumer_rows = [
        {"subscription": name, "consumers": len(schemas)}
        for name, schemas in group_by_subscription(catalogue).items()
    ]
    consumers = create_config_df(
        deliveries.sparkSession, consumer_rows, "subscription string, consumers int"
    )
    traffic = summarize(
        _with_load_count(deliveries, catalogue), "subscription", **aggregations
    )
    return traffic.join(consumers, "subscription", "full").selectExpr(
        "subscription",
        *(f"coalesce({name}, 0) AS {name}" for name in ("consumers", *aggregations)),
    )


def find_candidate_schemas(deliveries: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Find other schemas that would accept unmatched deliveries, preferring the one with the most fields.

    Envelope-only schemas are excluded because they would match anything.
    """
    widest_first = sorted(
        (schema for schema in catalogue if schema.body),
        key=lambda s: (-len(s.fields), s.key),
    )
    candidates_sql = constant(
        list(map(entry_of, widest_first)), f"array<{SCHEMA_ENTRY_TYPE}>"
    )
    unmatched = _with_load_count(deliveries, catalogue).filter(
        "loads = 0 AND envelope.date = envelope.event_day"
    )
    return (
        add_columns_evaluated_once(
            unmatched,
            keys=f"filter({candidates_sql}, entry -> {validate_against_entry('entry')}.verdict = 'accepted').key",
        )
        .filter("size(keys) > 0")
        .selectExpr(
            "subscription",
            "message_id",
            "envelope.event_name",
            "keys[0] AS best_key",
            "size(keys) AS candidates",
        )
    )


def audit_names_and_versions(accepted_pairs: DataFrame) -> DataFrame:
    """Count each schema's accepted pairs by day, event name and version, flagging those that match its key."""
    key_columns = ["schema_key", "publish_day"]
    event_columns = ["event_name", "event_version"]
    events = accepted_pairs.selectExpr(
        "schema_key",
        f"{day_of('publish_time')} AS publish_day",
        "producer",
        "envelope.*",
    )
    counts = materialize(
        summarize(
            events,
            *key_columns,
            *event_columns,
            row_count="count(*)",
            producers="count(DISTINCT producer)",
        )
    )
    # Event names have unbounded cardinality, so join the totals instead of computing them over a window.
    return counts.join(
        summarize(counts, *key_columns, total="sum(row_count)"), key_columns
    ).selectExpr(
        *key_columns,
        *event_columns,
        "row_count",
        "row_count / total AS share",
        "producers",
        "concat(event_name, '_v', event_version) = schema_key AS matches_key",
    )


def count_duplicates(deliveries: DataFrame) -> DataFrame:
    """Count broker ``redeliveries`` and producer ``resends`` per subscription and publish day.

    A resend has the same payload bytes as an earlier message. Payloads are compared by SHA-256 and never
    shuffled, and each hash is aggregated to one row per day before its first publish day is computed.
    """
    messages = summarize(
        deliveries,
        "subscription",
        "message_id",
        f"{day_of('publish_time')} AS publish_day",
        "IF(length(payload) > 0, unhex(sha2(payload, 256)), NULL) AS digest",
        copies="count(*)",
    )
    daily_payload_counts = summarize(
        messages,
        "subscription",
        "digest",
        "publish_day",
        deliveries="sum(copies)",
        messages="count(*)",
        most_copies="max(copies)",
    )
    original_count_sql = "IF(publish_day = min(publish_day) OVER (PARTITION BY subscription, digest), 1, 0)"
    return summarize(
        add_columns(
            daily_payload_counts,
            resends=f"IF(digest IS NULL, 0, messages - {original_count_sql})",
        ),
        "subscription",
        "publish_day",
        deliveries="sum(deliveries)",
        messages="sum(messages)",
        redeliveries="sum(deliveries - messages)",
        resends="sum(resends)",
        most_copies="max(most_copies)",
    )


def find_hot_keys(deliveries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the ordering keys with at least ``min_share`` of a subscription's keyed deliveries, in one pass.

    Only fixed-size sketches are shuffled. Keys just below the threshold may also be reported, but none
    below half of it.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError("the sketch can only tell shares from 0.002 to 1")
    cutoff = 0.75 * min_share
    sketches = summarize(
        deliveries.filter("ordering_key IS NOT NULL"),
        "subscription",
        keyed_deliveries="count(*)",
        leaders=f"approx_top_k(ordering_key, {math.ceil(2 / min_share)}, {_MAX_TRACKED_KEYS})",
    )
    top_keys = sketches.selectExpr(
        "subscription",
        "inline(leaders) AS (ordering_key, estimate)",
        "keyed_deliveries",
    )
    return top_keys.filter(f"estimate >= {cutoff}D * keyed_deliveries")
