"""Multi-schema quality gate: validate deliveries against a whole catalogue.

A *pair* is a delivery combined with one schema that consumes its subscription. The catalogue is
embedded in the query plan as a literal, so there is one scan, one parse per delivery and no join, and
the generated code does not grow with the number of schemas.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from eventsluice.catalogue import Catalogue, group_by_subscription
from eventsluice.functions.conversions import convert_value
from eventsluice.functions.findings import (
    SCHEMA_ENTRY_TYPE,
    ACCEPTED_RESULT,
    entry_of,
    validate_against_entry,
    offending_value,
)
from eventsluice.functions.json_values import JsonValue
from eventsluice.functions.sql import constant, literals, struct
from eventsluice.operators.frames import (
    add_columns,
    add_columns_evaluated_once,
    quoted_columns,
)
from eventsluice.operators.payloads import (
    parse_payloads,
    with_envelope,
    with_variant_columns,
)
from eventsluice.operators.quick_checks import FastPathChecks
from eventsluice.schema import ENVELOPE_FIELDS, STORED_TYPES, EventSchema

# Maps each declared type to the column that holds its values when fields are unpivoted.
VALUE_COLUMNS = {type_name: f"{type_name.lower()}_value" for type_name in STORED_TYPES}

_GROUP_TYPE = f"struct<quick: array<string>, readers: array<struct<entry: {SCHEMA_ENTRY_TYPE}, needs: int>>>"


def entries_for_subscription_sql(catalogue: Catalogue) -> str:
    """Return SQL that looks up the array of schema entries for a row's ``subscription`` (null if none)."""
    entries = {
        name: list(map(entry_of, schemas))
        for name, schemas in group_by_subscription(catalogue).items()
    }
    return (
        f"{constant(entries, f'map<string, array<{SCHEMA_ENTRY_TYPE}>>')}[subscription]"
    )


def entry_for_schema_key_sql(catalogue: Catalogue) -> str:
    """Return SQL that looks up the schema entry for a row's ``schema_key``."""
    entries = {schema.key: entry_of(schema) for schema in catalogue}
    return f"{constant(entries, f'map<string, {SCHEMA_ENTRY_TYPE}>')}[schema_key]"


def filter_by_subscriptions(
    deliveries: DataFrame, subscriptions: Collection[str]
) -> DataFrame:
    """Filter deliveries to the given subscriptions, using a predicate that is pushed down to the scan."""
    return deliveries.filter(
        f"subscription IN ({literals(subscriptions)})" if subscriptions else "false"
    )


def with_validation_results(
    deliveries: DataFrame,
    schema_groups: Mapping[str, Sequence[EventSchema]],
    group_key_expr: str = "subscription",
) -> DataFrame:
    """Parse each delivery and validate it against every schema in the group selected by ``group_key_expr``.

    Adds ``findings``, an array of ``(schema_key, finding)`` in the group's order, or null if no group matches.
    """
    checks = FastPathChecks(schema_groups)
    group_specs = {
        name: {
            "quick": checks.fields(name),
            "readers": [
                {"entry": entry_of(schema), "needs": checks.marks_needed(name, schema)}
                for schema in schemas
            ],
        }
        for name, schemas in schema_groups.items()
    }
    group_expr = f"{constant(group_specs, f'map<string, {_GROUP_TYPE}>')}[_group]"
    parsed_df = with_envelope(parse_payloads(deliveries))
    prechecked_df = checks.with_marks(
        add_columns(
            add_columns(parsed_df, _group=group_key_expr), _quick=f"{group_expr}.quick"
        ),
        "_quick",
    )
    passes_fast_path = (
        "envelope.fault IS NULL AND (_marks & reader.needs) = reader.needs"
    )
    result_expr = struct(
        schema_key="reader.entry.key",
        finding=f"IF({passes_fast_path}, {ACCEPTED_RESULT}, {validate_against_entry('reader.entry')})",
    )
    return prechecked_df.selectExpr(
        *quoted_columns(parsed_df),
        f"transform({group_expr}.readers, reader -> {result_expr}) AS findings",
    )


def classify_pairs(
    deliveries: DataFrame, catalogue: Catalogue, keep_unread: bool = False
) -> DataFrame:
    """Return one row per pair, with ``schema_key``, ``verdict``, ``field`` and ``offending_value`` added.

    The parsed message remains available in ``members`` and ``envelope``. With ``keep_unread``, a
    delivery with no subscribed schema produces one row with a null key and the verdict ``no_schema``.
    """
    schemas_by_subscription = group_by_subscription(catalogue)
    input_df = (
        deliveries
        if keep_unread
        else filter_by_subscriptions(deliveries, schemas_by_subscription)
    )
    return _explode_findings(
        with_validation_results(input_df, schemas_by_subscription),
        otherwise="no_schema",
    )


def classify_by_envelope(deliveries: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Validate each delivery against the schema that matches its event name and version.

    The subscription is ignored. A delivery with no matching schema gets the verdict ``unrouted``.
    """
    # A version below 1 fails validation, but is still used to build the schema key.
    raw_version = JsonValue.of("members['event_version']")
    version_expr = f"coalesce(envelope.event_version, IF({raw_version.is_integer}, bigint({raw_version.variant}), NULL))"
    schemas_by_key = {schema.key: [schema] for schema in catalogue}
    validated_df = with_validation_results(
        deliveries, schemas_by_key, f"concat(envelope.event_name, '_v', {version_expr})"
    )
    return _explode_findings(validated_df, otherwise="unrouted")


def _explode_findings(validated_df: DataFrame, otherwise: str) -> DataFrame:
    return validated_df.selectExpr(
        "* EXCEPT (findings)", "inline_outer(findings)"
    ).selectExpr(
        "* EXCEPT (finding)",
        f"coalesce(finding.verdict, '{otherwise}') AS verdict",
        "finding.field",
        f"{offending_value('finding.verdict', 'finding.field')} AS offending_value",
    )


def accepted_pairs(deliveries: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the delivery-schema pairs that pass validation."""
    return classify_pairs(deliveries, catalogue).filter("verdict = 'accepted'")


def unpivot_fields(
    pairs: DataFrame, catalogue: Catalogue, *passthrough_columns: str
) -> DataFrame:
    """Unpivot accepted pairs into one row per declared field.

    Returns the ``passthrough_columns``, ``schema_key``, ``envelope``, ``field``, ``field_type`` and the
    ``VALUE_COLUMNS``. Only the value column matching the field's type can be non-null.
    """
    fields_by_schema = {
        schema.key: [
            {
                "field": field.name,
                "field_type": field.type,
                "_in_body": field in schema.body,
            }
            for field in schema.fields
        ]
        for schema in catalogue
    }
    fields_expr = constant(
        fields_by_schema,
        "map<string, array<struct<field: string, field_type: string, _in_body: boolean>>>",
    )
    exploded_df = pairs.selectExpr(
        *passthrough_columns,
        "schema_key",
        "envelope",
        "members",
        f"inline_outer({fields_expr}[schema_key])",
    )
    extracted_df, json_values = with_variant_columns(
        exploded_df, {"member": "IF(_in_body, members[field], NULL)"}, reread=["member"]
    )
    value_exprs = {
        column: f"IF(field_type = '{type_name}', {convert_value(json_values['member'], type_name)}, NULL)"
        for type_name, column in VALUE_COLUMNS.items()
    }
    for name, type_name in ENVELOPE_FIELDS.items():
        column = VALUE_COLUMNS[type_name]
        value_exprs[column] = (
            f"IF(field = '{name}', envelope.{name}, {value_exprs[column]})"
        )
    return add_columns_evaluated_once(extracted_df, **value_exprs).selectExpr(
        *passthrough_columns,
        "schema_key",
        "envelope",
        "field",
        "field_type",
        *value_exprs,
    )
