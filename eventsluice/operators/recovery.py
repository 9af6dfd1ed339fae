"""Recover events from rejected messages.

Recovered rows are inserted into the consumer's table along with their origin, which makes reruns idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from eventsluice.functions.conversions import convert_value
from eventsluice.functions.json_values import MEMBERS_TYPE
from eventsluice.functions.nesting import unwrap_leaves
from eventsluice.functions.outsized import leaves_as_text
from eventsluice.functions.sql import first_match, struct
from eventsluice.operators.frames import add_columns, add_columns_evaluated_once
from eventsluice.operators.gate import accepted, classify_parsed
from eventsluice.operators.merge import insert_absent
from eventsluice.operators.payloads import (
    parse_payloads,
    with_envelope,
    with_member_columns,
)
from eventsluice.runtime import cached, run_concurrently, materialize
from eventsluice.schema import EventSchema
from eventsluice.sinks.lake import Lake
from eventsluice.sinks.table import Table, origin

_ROW_IF_ACCEPTED = "IF(verdict = 'accepted', row, NULL) AS row"

# A message ID is unique only within its subscription.
_MESSAGE_KEY_COLUMNS = ("subscription", "message_id")
_MESSAGE_KEY_SQL = "concat(subscription, '/', message_id)"

_REPAIRED_FIELDS = ("event_timestamp", "event_version", "date")


def repair_envelopes(deliveries: DataFrame, schema: EventSchema) -> DataFrame:
    """Repair common envelope errors and revalidate the messages.

    The repairs, in order: ``timestamp`` casts an integer or numeric string to a float; ``milliseconds``
    divides a timestamp in [1e12, 1e14) by 1000; ``version`` unquotes an integer; ``date``
    replaces slashes with hyphens. None of them applies to a message that is already accepted.

    Returns one row per repaired message: ``subscription``, ``message_id``, its original ``payload``,
    ``repairs``, ``old_verdict``, the new ``verdict``, and ``row`` if the new verdict is ``accepted``.
    """
    passthrough_columns = (*_MESSAGE_KEY_COLUMNS, "payload", "repairs")
    repairable_df = _with_repairs(
        parse_payloads(deliveries.select(*_MESSAGE_KEY_COLUMNS, "payload"))
    ).filter("repairs != ''")
    new_value = first_match(
        (f"name = '{name}'", f"cast(new_{name} AS variant)")
        for name in _REPAIRED_FIELDS
    )
    repaired_df = classify_parsed(with_envelope(repairable_df), schema).selectExpr(
        *passthrough_columns,
        "verdict AS old_verdict",
        "read_fault",
        f"transform_values(members, (name, sent) -> coalesce({new_value}, sent)) AS members",
    )
    revalidated_df = classify_parsed(with_envelope(repaired_df), schema)
    return revalidated_df.selectExpr(
        *passthrough_columns, "old_verdict", "verdict", _ROW_IF_ACCEPTED
    ).distinct()


def _with_repairs(parsed_df: DataFrame) -> DataFrame:
    """Add ``repairs`` and a ``new_<field>`` column per repairable field, which is null if there is no replacement."""
    fields_df, values = with_member_columns(
        parsed_df, _REPAIRED_FIELDS, reread=["date"]
    )
    timestamp, version, date = values.values()
    fields_df = add_columns(
        fields_df,
        seconds=convert_value(timestamp, "FLOAT"),
        version=f"IF({version.is_string}, {convert_value(version, 'INTEGER')}, NULL)",
        day=f"IF(contains({date.string}, '/'), replace({date.string}, '/', '-'), NULL)",
    )
    repair_conditions = {
        "timestamp": f"NOT {timestamp.is_float} AND seconds IS NOT NULL",
        "milliseconds": "seconds >= 1e12 AND seconds < 1e14",
        "version": "version IS NOT NULL",
        "date": "day IS NOT NULL",
    }
    repair_names_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in repair_conditions.items()
    )
    repair_columns = {
        "repairs": f"concat_ws(',', {repair_names_sql})",
        "new_event_timestamp": f"IF({repair_conditions['milliseconds']}, seconds / 1000, seconds)",
        "new_event_version": "version",
        "new_date": "day",
    }
    return add_columns_evaluated_once(fields_df, **repair_columns).select(
        *parsed_df.columns, *repair_columns
    )


def load_repaired(
    deliveries: DataFrame,
    schema: EventSchema,
    lake: Lake,
    table_name: str | None = None,
) -> Table:
    """Load the events recovered by ``repair_envelopes``, and return the audit table of all repair attempts."""
    name = schema.key if table_name is None else table_name
    with cached(repair_envelopes(deliveries, schema)) as repaired_df:
        events_table = lake.events(schema, name)
        log_table = lake.table(name, repaired_df.schema, role="repairs")
        accepted_df = accepted(repaired_df, origin("message", _MESSAGE_KEY_SQL))
        run_concurrently(
            lake.spark,
            [
                partial(insert_absent, events_table, accepted_df),
                partial(insert_absent, log_table, repaired_df),
            ],
        )
    return log_table


def unwrap_messages(deliveries: DataFrame, schema: EventSchema) -> DataFrame:
    """Flatten messages that are arrays or JSON-encoded strings, and validate their leaves.

    Returns one row per leaf: ``subscription``, ``message_id``, a 1-based ``leaf_no`` in document order,
    its nesting ``depth``, its ``verdict``, and ``row`` if the verdict is ``accepted``.
    """
    # A payload that starts with a brace can't be a wrapper, so nearly all are filtered out before parsing.
    candidates_df = (
        deliveries.filter("substr(payload, 1, 1) != binary('{')")
        .select(*_MESSAGE_KEY_COLUMNS, "payload")
        .distinct()
    )
    candidates_df = candidates_df.withColumn("outsized", leaves_as_text("payload"))
    wrappers_df = parse_payloads(candidates_df).filter("read_fault = 'not_object'")
    # Every wrapper takes at least two bytes, so half the payload length bounds the nesting depth.
    unwrapped_sql = unwrap_leaves(
        "try_parse_json(string(payload))", "int(length(payload) / 2)"
    )
    parsed_leaf_sql = struct(leaf="try_parse_json(found.leaf)", depth="found.depth")
    leaves_sql = (
        f"coalesce(transform(outsized, found -> {parsed_leaf_sql}), {unwrapped_sql})"
    )
    leaves_df = wrappers_df.selectExpr(
        *_MESSAGE_KEY_COLUMNS, f"posexplode({leaves_sql}) AS (position, found)"
    ).selectExpr(
        *_MESSAGE_KEY_COLUMNS,
        "position + 1 AS leaf_no",
        "found.*",
        f"try_cast(found.leaf AS {MEMBERS_TYPE}) AS members",
    )
    error_cases = [
        ("leaf IS NULL", "'malformed_json'"),
        ("members IS NULL", "'not_object'"),
    ]
    leaves_df = add_columns(leaves_df, read_fault=first_match(error_cases)).drop("leaf")
    return classify_parsed(with_envelope(leaves_df), schema).selectExpr(
        *_MESSAGE_KEY_COLUMNS, "leaf_no", "depth", "verdict", _ROW_IF_ACCEPTED
    )


def load_unwrapped(
    deliveries: DataFrame,
    schema: EventSchema,
    lake: Lake,
    table_name: str | None = None,
) -> DataFrame:
    """Load the accepted leaves from ``unwrap_messages``, and return all leaves."""
    leaves_df = materialize(unwrap_messages(deliveries, schema))
    insert_absent(
        lake.events(schema, table_name),
        accepted(leaves_df, origin("message", _MESSAGE_KEY_SQL, "leaf_no")),
    )
    return leaves_df
