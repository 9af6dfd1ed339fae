"""Reports on observed payload structure: keys, JSON kinds and nesting, whether or not a schema declares them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventsluice.catalogue import Catalogue, group_by_subscription
from eventsluice.functions.conversions import convert_value
from eventsluice.functions.json_values import JSON_KINDS, JsonValue
from eventsluice.functions.nesting import nested_values, json_pointer_segment
from eventsluice.functions.outsized import nested_values_by_key
from eventsluice.functions.sketches import distinct_sketch
from eventsluice.functions.sql import constant, first_match, let, struct
from eventsluice.functions.times import day_of
from eventsluice.operators.frames import add_columns, summarize
from eventsluice.operators.pairs import (
    accepted_pairs,
    entries_for_subscription_sql,
    entry_for_schema_key_sql,
    filter_by_subscriptions,
)
from eventsluice.operators.payloads import parse_payloads, with_variant_columns
from eventsluice.runtime import materialize
from eventsluice.schema import ENVELOPE_FIELDS

# From the narrowest type to the widest, which accepts any scalar.
_TYPE_INFERENCE_ORDER = ("BOOLEAN", "INTEGER", "FLOAT", "DATE", "TIMESTAMP", "STRING")

# True for exactly one ``posexplode_outer`` output row per input row.
_IS_FIRST_MESSAGE_ROW = "coalesce(position, 0) = 0"


def find_undeclared_keys(deliveries: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Find the top-level keys of accepted messages that are dropped because the schema doesn't declare them."""
    undeclared_sql = f"map_filter(members, (name, sent) -> NOT array_contains({entry_for_schema_key_sql(catalogue)}.names, name))"
    keys = accepted_pairs(deliveries, catalogue).selectExpr(
        "schema_key",
        "producer",
        "publish_time",
        f"posexplode_outer({undeclared_sql}) AS (position, json_key, member)",
    )
    counts = materialize(
        summarize(
            keys,
            "schema_key",
            "json_key",
            messages=f"count_if({_IS_FIRST_MESSAGE_ROW})",
            deliveries="count(*)",
            non_null="count_if(NOT is_variant_null(member))",
            producers="count(DISTINCT producer)",
            first_seen="min(publish_time)",
            last_seen="max(publish_time)",
        )
    )
    totals = summarize(counts, "schema_key", total="sum(messages)")
    key_stats = counts.filter("json_key IS NOT NULL").join(totals, "schema_key")
    return key_stats.selectExpr(
        "schema_key",
        "json_key",
        "deliveries",
        "non_null",
        "deliveries / total AS share",
        "producers",
        "first_seen",
        "last_seen",
    )


def compute_kind_drift(deliveries: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compare each declared field's daily distribution of JSON kinds with that of all earlier days.

    ``drift`` is the total variation distance, from 0 to 1. Versions of an event receive the same traffic,
    so kinds are counted once per subscription and then exploded to one row per schema.
    """
    kinds = ("absent", *JSON_KINDS)
    schemas_by_subscription = group_by_subscription(catalogue)
    field_names = {
        name: sorted({field for schema in schemas for field in schema.names})
        for name, schemas in schemas_by_subscription.items()
    }
    json_objects = parse_payloads(
        filter_by_subscriptions(deliveries, schemas_by_subscription)
    ).filter("members IS NOT NULL")
    fields = json_objects.selectExpr(
        "subscription", f"{day_of('publish_time')} AS publish_day", "members"
    ).selectExpr(
        "*",
        f"explode({constant(field_names, 'map<string, array<string>>')}[subscription]) AS field",
    )
    key_columns = ("subscription", "field", "publish_day")
    value = JsonValue.of("members[field]")
    kind_counts = summarize(
        fields, *key_columns, f"coalesce({value.kind}, 'absent') AS kind", n="count(*)"
    )
    daily_counts = summarize(
        kind_counts,
        *key_columns,
        deliveries="sum(n)",
        top_kind="min_by(kind, struct(-n, kind))",
        **{f"now_{kind}": f"sum(IF(kind = '{kind}', n, 0))" for kind in kinds},
    )
    history_window = "PARTITION BY subscription, field ORDER BY publish_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_history = add_columns(
        daily_counts,
        history=f"sum(deliveries) OVER ({history_window})",
        **{
            f"past_{kind}": f"sum(now_{kind}) OVER ({history_window})" for kind in kinds
        },
    )
    distance_sql = " + ".join(
        f"abs(now_{kind} / deliveries - past_{kind} / history)" for kind in kinds
    )
    new_kinds_sql = " + ".join(
        f"int(now_{kind} > 0 AND past_{kind} = 0)" for kind in kinds
    )
    matching_entries_sql = f"filter({entries_for_subscription_sql(catalogue)}, entry -> array_contains(entry.names, field))"
    return with_history.selectExpr(
        f"explode({matching_entries_sql}.key) AS schema_key",
        "field",
        "publish_day",
        "deliveries",
        "top_kind",
        f"({distance_sql}) / 2 AS drift",
        f"{new_kinds_sql} AS new_kinds",
    )


def infer_fields(
    deliveries: DataFrame, min_presence_percent: int = 50, min_match_percent: int = 95
) -> DataFrame:
    """Infer each subscription's fields: keys present in most objects, with the narrowest type most values match."""
    members = (
        parse_payloads(deliveries)
        .filter("members IS NOT NULL")
        .selectExpr(
            "subscription", "posexplode_outer(members) AS (position, field, member)"
        )
    )
    parsed, values = with_variant_columns(
        members, {"member": "member"}, reread=["member"]
    )
    counts = materialize(
        summarize(
            parsed,
            "subscription",
            "field",
            messages=f"count_if({_IS_FIRST_MESSAGE_ROW})",
            present="count(field)",
            non_null=f"count_if(NOT {values['member'].is_null})",
            **{
                f"fit_{name}": f"count({convert_value(values['member'], name)})"
                for name in _TYPE_INFERENCE_ORDER
            },
        )
    )
    common_fields = counts.join(
        summarize(counts, "subscription", objects="sum(messages)"), "subscription"
    ).filter(f"present > 0 AND present * 100 >= objects * {min_presence_percent}")
    inferred_type_sql = first_match(
        [
            *(
                (f"field = '{field}'", f"'{name}'")
                for field, name in ENVELOPE_FIELDS.items()
            ),
            ("non_null = 0", "NULL"),
            *(
                (f"fit_{name} * 100 >= non_null * {min_match_percent}", f"'{name}'")
                for name in _TYPE_INFERENCE_ORDER
            ),
        ]
    )
    match_count_sql = first_match(
        (f"proposed_type = '{name}'", f"fit_{name}") for name in _TYPE_INFERENCE_ORDER
    )
    return add_columns(common_fields, proposed_type=inferred_type_sql).selectExpr(
        "subscription",
        "field",
        "objects",
        "present",
        "non_null",
        "proposed_type",
        f"{match_count_sql} AS fitting",
    )


def count_json_paths(deliveries: DataFrame) -> DataFrame:
    """Count the values in the messages by JSON Pointer path and kind, at any nesting depth."""
    # The number of opening brackets in the payload is an upper bound on its nesting depth.
    nodes_sql = nested_values("member", r"regexp_count(string(payload), '[\\[{]')")
    node_struct_sql = struct(
        inner_path="node.path",
        inner_kind="node.kind",
        below="node.depth",
        repeated="node <=> get(nodes, index - 1)",
    )
    traversal_sql = let(
        "nodes",
        f"coalesce(outsized[name], {nodes_sql})",
        f"transform(nodes, (node, index) -> {node_struct_sql})",
    )
    parsed = parse_payloads(
        deliveries.withColumn("outsized", nested_values_by_key("payload"))
    )
    members = parsed.selectExpr(
        "subscription", "payload", "outsized", "explode(members) AS (name, member)"
    )
    values = add_columns(members, outer_kind=JsonValue.of("member").kind).selectExpr(
        "subscription",
        "name",
        "outer_kind",
        f"inline_outer(IF(outer_kind IN ('object', 'array'), {traversal_sql}, NULL))",
    )
    counts = summarize(
        values,
        "subscription",
        "name",
        "inner_path",
        "coalesce(inner_kind, outer_kind) AS kind",
        "1 + coalesce(below, 0) AS depth",
        occurrences="count(*)",
        deliveries="count_if(repeated IS NOT TRUE)",
    )
    path_sql = f"concat({json_pointer_segment('name')}, coalesce(inner_path, ''))"
    return counts.selectExpr(
        "subscription",
        f"{path_sql} AS path",
        "kind",
        "depth",
        "occurrences",
        "deliveries",
    )


def estimate_key_cardinality(deliveries: DataFrame) -> DataFrame:
    """Estimate the number of distinct string, integer and boolean values for each top-level key."""
    members = parse_payloads(deliveries).selectExpr(
        "subscription", "explode(members) AS (json_key, member)"
    )
    value = JsonValue.of("member")
    scalars = members.filter(f"{value.kind} IN ('string', 'integer', 'boolean')")
    sketches = summarize(
        scalars,
        "subscription",
        "json_key",
        value_count="count(*)",
        sketch=distinct_sketch(value.exact_text),
    )
    return sketches.selectExpr(
        "* EXCEPT (sketch)",
        "least(hll_sketch_estimate(sketch), value_count) AS distinct_estimate",
    )
