"""Single-schema quality gate: produce a verdict and a typed row for each message.

The gate is one narrow stage that parses each payload once, in both batch and streaming. Event fields
are nested in the ``row`` struct, so they cannot collide with columns such as ``payload`` or ``verdict``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventsluice.functions.conversions import STRING_ENCODED_TYPES, convert_value
from eventsluice.functions.findings import (
    validation_result,
    resolve_validation_result,
    offending_value,
)
from eventsluice.functions.outcomes import verdict_to_outcome
from eventsluice.functions.sql import first_match, literal, struct
from eventsluice.functions.times import UTC
from eventsluice.operators.frames import (
    add_columns,
    add_columns_evaluated_once,
    quoted_columns,
)
from eventsluice.operators.payloads import (
    parse_payloads,
    with_envelope,
    with_member_columns,
)
from eventsluice.schema import ENVELOPE_FIELDS, EventSchema, Field

# Intermediate columns that the gate adds for downstream steps. They are never written to a table.
WORKING_COLUMNS = (
    "read_fault",
    "members",
    "envelope",
    "row",
    "absent_field",
    "misfit_fields",
)

# Spark generates one Java method per step. With many more fields, it would be too large to JIT-compile.
_FIELDS_PER_STEP = 9


def classify(deliveries: DataFrame, schema: EventSchema, zone: str = UTC) -> DataFrame:
    """Validate the binary ``payload`` column, preserving all other columns.

    Adds ``schema_key``, ``verdict``, the failing ``field`` and its ``offending_value``, the typed ``row``
    and the other ``WORKING_COLUMNS``. ``zone`` is the time zone used for the date check.
    """
    return classify_parsed(with_envelope(parse_payloads(deliveries), zone), schema)


def classify_parsed(parsed_df: DataFrame, schema: EventSchema) -> DataFrame:
    """Like ``classify``, for rows that already have ``read_fault``, ``members`` and ``envelope``."""
    missing_field = validation_result("'missing_field'", "absent_field")
    type_mismatch = validation_result(
        "'type_mismatch'", "substring_index(misfit_fields, ',', 1)"
    )
    result_expr = resolve_validation_result(
        f"IF(absent_field IS NULL, NULL, {missing_field})",
        f"IF(misfit_fields = '', NULL, {type_mismatch})",
    )
    typed_df = add_columns(
        with_typed_row(parsed_df, schema), schema_key=literal(schema.key)
    )
    validated_df = typed_df.selectExpr("*", f"inline(array({result_expr}))")
    return add_columns(
        validated_df, offending_value=offending_value("verdict", "field")
    )


def with_typed_row(parsed_df: DataFrame, schema: EventSchema) -> DataFrame:
    """Add the typed ``row`` struct, ``absent_field`` and ``misfit_fields``.

    ``absent_field`` is the first missing field. ``misfit_fields`` is a comma-separated list of the fields
    with type mismatches, which are null in ``row``.
    """
    typed_df = parsed_df
    offsets = range(0, len(schema.fields), _FIELDS_PER_STEP)
    for start in offsets:
        typed_df = _convert_fields(
            typed_df, schema.fields[start : start + _FIELDS_PER_STEP], start
        )
    row_fields = {
        name: f"envelope.{name}" if name in ENVELOPE_FIELDS else f"_typed_{name}"
        for name in schema.names
    }
    return typed_df.selectExpr(
        *quoted_columns(parsed_df),
        f"{struct(**row_fields)} AS row",
        f"coalesce({', '.join(f'_absent_{offset}' for offset in offsets)}) AS absent_field",
        f"substr(concat({', '.join(f'_misfits_{offset}' for offset in offsets)}), 2) AS misfit_fields",
    )


def _convert_fields(
    parsed_df: DataFrame, fields: Sequence[Field], offset: int
) -> DataFrame:
    """Convert one chunk of fields to their declared types.

    Adds the ``_typed`` values, the first missing field (``_absent``), and the names of the fields with
    type mismatches (``_misfits``), each prefixed with a comma.
    """
    body_types = {
        field.name: field.type for field in fields if field.name not in ENVELOPE_FIELDS
    }
    string_encoded = [
        name
        for name, type_name in body_types.items()
        if type_name in STRING_ENCODED_TYPES
    ]
    extracted_df, json_values = with_member_columns(
        parsed_df, (field.name for field in fields), reread=string_encoded
    )
    value_exprs = {
        f"_value_{name}": convert_value(json_values[name], type_name)
        for name, type_name in body_types.items()
    }
    mismatch_exprs = (
        f"IF(_value_{name} IS NULL AND NOT {json_values[name].is_null}, '{name}', NULL)"
        for name in body_types
    )
    result_exprs = {
        f"_absent_{offset}": first_match(
            (f"{value.variant} IS NULL", f"'{name}'")
            for name, value in json_values.items()
        ),
        f"_misfits_{offset}": f"""concat_ws(',', {", ".join(["''", *mismatch_exprs])})""",
        **{f"_typed_{name}": f"_value_{name}" for name in body_types},
    }
    return add_columns_evaluated_once(
        add_columns(extracted_df, **value_exprs), **result_exprs
    )


def fail_on_errors(classified: DataFrame) -> DataFrame:
    """Fail the job on the first rejected message, excluding discards from the four quality checks."""
    error_expr = "raise_error(concat_ws(' ', 'message refused:', _verdict, field, offending_value))"
    # Raise inside the verdict expression so that downstream filters and projections cannot bypass the error.
    verdict_expr = (
        f"IF({verdict_to_outcome('_verdict')} = 'error', {error_expr}, _verdict)"
    )
    checked_df = add_columns_evaluated_once(
        classified.withColumnRenamed("verdict", "_verdict"), verdict=verdict_expr
    )
    return checked_df.selectExpr(*quoted_columns(classified))


def accepted(classified: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return the typed rows of accepted messages, with ``extra_exprs`` as additional columns."""
    return classified.filter("verdict = 'accepted'").selectExpr("row.*", *extra_exprs)


def rejected(classified: DataFrame) -> DataFrame:
    """Return the rejected deliveries, unchanged, with their schema key, verdict, field and offending value."""
    return classified.filter("verdict != 'accepted'").drop(*WORKING_COLUMNS)


def select_output_columns(classified: DataFrame) -> DataFrame:
    """Drop intermediate columns, keeping ``row`` for accepted messages and ``payload`` for rejected ones.

    Call this before a cache or shuffle to store each message once instead of three times.
    """
    return classified.selectExpr(
        f"* EXCEPT (payload, {', '.join(WORKING_COLUMNS)})",
        "IF(verdict = 'accepted', NULL, payload) AS payload",
        "IF(verdict = 'accepted', row, NULL) AS row",
    )
