"""Replay and lineage tracing for messages that a broker dead-lettered after failed deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventsluice.catalogue import Catalogue
from eventsluice.operators.frames import summarize, union_all
from eventsluice.operators.gate import WORKING_COLUMNS
from eventsluice.operators.loading import append_per_schema, cache_by_schema
from eventsluice.operators.merge import insert_absent, overwrite_keys
from eventsluice.operators.pairs import classify_pairs
from eventsluice.operators.tasks import limit_task_size
from eventsluice.runtime import run_concurrently, materialize
from eventsluice.sinks.lake import Lake
from eventsluice.sinks.table import origin

_PAYLOAD_DIGEST = "sha2(payload, 256)"


def replay(dead_letters: DataFrame, catalogue: Catalogue, lake: Lake) -> DataFrame:
    """Revalidate dead letters, load the valid ones, and store the rest in the ``parked`` table.

    Messages are deduplicated by subscription and payload, and each loads once per schema however often
    it is dead-lettered or replayed. Returns one row per deduplicated message and subscribed schema.
    """
    deduplicated_df = summarize(
        dead_letters,
        "subscription",
        "payload",
        message_id="min(message_id)",
        times_parked="count(DISTINCT message_id)",
    )
    with cache_by_schema(
        classify_pairs(limit_task_size(deduplicated_df), catalogue, keep_unread=True)
    ) as pairs:
        report = materialize(
            pairs.selectExpr(
                "message_id",
                "subscription",
                "schema_key",
                "verdict",
                "times_parked",
                "IF(verdict = 'accepted', envelope.event_timestamp, NULL) AS event_timestamp",
                "IF(verdict = 'accepted', envelope.date, NULL) AS date",
            )
        )
        tables = {schema: lake.events(schema) for schema in catalogue.subscribed()}
        accepted_df = pairs.filter("verdict = 'accepted'")
        outcomes = pairs.drop(*WORKING_COLUMNS)
        parked_table = lake.table("parked", outcomes.schema)
        origin_expr = origin("payload", _PAYLOAD_DIGEST)
        run_concurrently(
            lake.spark,
            [
                partial(
                    append_per_schema,
                    accepted_df,
                    tables,
                    origin=(origin_expr,),
                    write=insert_absent,
                ),
                partial(
                    overwrite_keys,
                    parked_table,
                    outcomes,
                    ["subscription", _PAYLOAD_DIGEST],
                    keep="verdict != 'accepted'",
                ),
            ],
        )
    return report


def trace_lineage(dead_letters: DataFrame) -> DataFrame:
    """Trace each dead letter through ``replay_of`` back to its original (root) message.

    A parent must exist and be strictly older. ``broken`` flags a root with an invalid parent reference,
    and ``is_last`` flags a message that was not replayed again.

    Uses pointer jumping: each message stores aggregates for the path up to its ``next`` ancestor, and
    each iteration adds that ancestor's aggregates. Path lengths double, so a chain of length n takes
    log2(n) iterations, each of which materializes only the unresolved messages.
    """
    edges = materialize(_link_parents(dead_letters))
    resolved_dfs, paths = [], edges
    while not (unresolved_df := paths.filter("next IS NOT NULL")).isEmpty():
        extended_paths = _extend_paths(unresolved_df, union_all([*resolved_dfs, paths]))
        resolved_dfs.append(paths.filter("next IS NULL"))
        paths = materialize(extended_paths)
    parents = (
        edges.filter("next IS NOT NULL")
        .selectExpr("next AS message_id", "true AS replayed")
        .distinct()
    )
    lineage_df = union_all([*resolved_dfs, paths]).join(parents, "message_id", "left")
    return lineage_df.selectExpr(
        "* EXCEPT (next, replayed)", "replayed IS NULL AS is_last"
    )


def _link_parents(dead_letters: DataFrame) -> DataFrame:
    messages = dead_letters.select(
        "message_id", "publish_time", "replay_of", "attempts"
    ).distinct()
    parents = messages.selectExpr(
        "message_id AS parent_id", "publish_time AS parent_time"
    )
    # Avoid skew from null join keys: an original message joins on its own ID and fails the timestamp check.
    is_parent = expr(
        "coalesce(replay_of, message_id) = parent_id AND parent_time < publish_time"
    )
    return messages.join(parents, is_parent, "left").selectExpr(
        "message_id",
        "message_id AS root_id",
        "publish_time AS first_published",
        "0 AS hops",
        "bigint(coalesce(attempts, 0)) AS total_attempts",
        "replay_of IS NOT NULL AS broken",
        "parent_id AS next",
    )


def _extend_paths(unresolved_df: DataFrame, paths: DataFrame) -> DataFrame:
    joined_df = unresolved_df.alias("below").join(
        paths.alias("above"), expr("below.next = above.message_id")
    )
    return joined_df.selectExpr(
        "below.message_id",
        "above.root_id",
        "above.first_published",
        "below.hops + 1 + above.hops AS hops",
        "below.total_attempts + above.total_attempts AS total_attempts",
        "above.broken",
        "above.next",
    )
