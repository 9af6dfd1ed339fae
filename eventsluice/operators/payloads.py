"""Schema-independent decoding and parsing of raw payloads. All operators also support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from eventsluice.functions.conversions import convert_value, finite_or_null
from eventsluice.functions.findings import validation_result
from eventsluice.functions.json_values import (
    MEMBERS_TYPE,
    JsonValue,
    is_single_document,
    parse_with_sentinel,
)
from eventsluice.functions.outsized import parseable_substitute
from eventsluice.functions.sql import first_match, struct
from eventsluice.functions.times import UTC, day_of, from_epoch_seconds, is_zone
from eventsluice.functions.utf8 import decode_strict, valid_prefix_length
from eventsluice.operators.frames import (
    add_columns,
    add_columns_evaluated_once,
    quoted_columns,
)
from eventsluice.schema import ENVELOPE_FIELDS


def decode_payloads(deliveries: DataFrame) -> DataFrame:
    """Add ``valid``, and either ``text`` and ``char_count`` or the ``bad_offset`` of the first invalid UTF-8 byte."""
    return add_columns(
        add_columns(deliveries, valid="is_valid_utf8(string(payload))"),
        text="IF(valid, string(payload), NULL)",
        char_count="bigint(IF(valid, length(string(payload)), NULL))",
        bad_offset=f"bigint(IF(valid, NULL, {valid_prefix_length('payload')}))",
    )


def parse_payloads(deliveries: DataFrame) -> DataFrame:
    """Parse ``payload`` once, adding its top-level ``members``, or a ``read_fault`` verdict on failure."""
    # Without this setting, Spark rejects duplicate keys instead of keeping the last value.
    deliveries.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    substituted_df = deliveries.withColumn("_stand_in", parseable_substitute("payload"))
    decoded_df = add_columns(
        substituted_df, _text=f"coalesce(_stand_in.text, {decode_strict('payload')})"
    )
    parsed_df = add_columns(
        decoded_df, _parts=parse_with_sentinel("_text", MEMBERS_TYPE)
    )
    error_cases = [
        ("_text IS NULL AND payload IS NOT NULL", "'invalid_utf8'"),
        (f"NOT {is_single_document('_parts', '_text')}", "'malformed_json'"),
        ("get(_parts, 0) IS NULL", "'not_object'"),
    ]
    checked_df = add_columns(parsed_df, _fault=first_match(error_cases))
    members = first_match(
        [("_fault IS NOT NULL", "NULL"), ("_stand_in.keys IS NULL", "get(_parts, 0)")],
        "map_from_arrays(_stand_in.keys, map_values(get(_parts, 0)))",
    )
    return add_columns_evaluated_once(
        checked_df, read_fault="_fault", members=members
    ).drop("_stand_in", "_text", "_parts", "_fault")


def with_variant_columns(
    df: DataFrame, variants: Mapping[str, str], reread: Collection[str]
) -> tuple[DataFrame, dict[str, JsonValue]]:
    """Add temporary columns for the named variants and their types, so that each is looked up only once.

    Variants listed in ``reread`` also get columns for their string and numeric values, which are used repeatedly.
    """
    values = {
        name: JsonValue.of(f"_variant_{name}", f"_stored_{name}") for name in variants
    }
    df = add_columns(
        df, **{value.variant: variants[name] for name, value in values.items()}
    )
    df = add_columns(
        df,
        **{
            value.stored: JsonValue.of(value.variant).stored
            for value in values.values()
        },
    )
    scalar_columns = {}
    for name in reread:
        staged = replace(
            values[name], string=f"_string_{name}", number=f"_number_{name}"
        )
        scalar_columns |= {
            staged.string: values[name].string,
            staged.number: values[name].number,
        }
        values[name] = staged
    return add_columns(df, **scalar_columns) if scalar_columns else df, values


def with_member_columns(
    parsed_df: DataFrame, field_names: Iterable[str], reread: Collection[str]
) -> tuple[DataFrame, dict[str, JsonValue]]:
    """Apply ``with_variant_columns`` to the given declared fields of parsed messages."""
    return with_variant_columns(
        parsed_df, {name: f"members['{name}']" for name in field_names}, reread
    )


def with_envelope(parsed_df: DataFrame, zone: str = UTC) -> DataFrame:
    """Run the four quality checks and add an ``envelope`` struct column.

    The struct contains the four envelope fields, each null if it fails its own check; ``timestamp_is_float``;
    the timestamp's ``event_day`` in ``zone``; and ``fault``, the validation result of the first failed check.
    """
    if not is_zone(zone):
        raise ValueError(f"{zone!r} is not an IANA time zone name")
    fields_df, values = with_member_columns(
        parsed_df, ENVELOPE_FIELDS, reread=["event_timestamp", "event_name", "date"]
    )
    timestamp, name, version, date = values.values()
    fields_df = add_columns(
        fields_df,
        _time=f"IF({timestamp.is_float}, {from_epoch_seconds(timestamp.number)}, NULL)",
        # Booleans are cast to integers: true is 1 and false is 0.
        _version=f"IF({version.is_integer} OR {version.is_boolean}, try_cast({version.variant} AS bigint), NULL)",
        _date=convert_value(date, "DATE"),
    )
    checks = (
        (f"{timestamp.is_float} IS NOT TRUE", "timestamp_not_float", "event_timestamp"),
        (f"{name.string} IS NULL", "name_not_string", "event_name"),
        ("(_version >= 1) IS NOT TRUE", "bad_version", "event_version"),
        ("_date IS NULL", "bad_date", "date"),
        ("_time IS NULL", "timestamp_out_of_range", "event_timestamp"),
        (f"_date != {day_of('_time', zone)}", "date_mismatch", "date"),
    )
    envelope = struct(
        event_timestamp="_time",
        event_name=name.string,
        event_version="IF(_version >= 1, _version, NULL)",
        date="_date",
        timestamp_is_float=f"{timestamp.is_float} IS TRUE",
        event_day=day_of("_time", zone),
        fault=first_match(
            (condition, validation_result(f"'{verdict}'", f"'{field}'"))
            for condition, verdict, field in checks
        ),
    )
    return add_columns_evaluated_once(fields_df, envelope=envelope).selectExpr(
        *quoted_columns(parsed_df), "envelope"
    )


def check_envelopes(deliveries: DataFrame, zone: str = UTC) -> DataFrame:
    """Report each of the four quality checks independently for every payload that is a JSON object."""
    objects_df = parse_payloads(deliveries).filter("members IS NOT NULL")
    return with_envelope(objects_df, zone).selectExpr(
        *quoted_columns(deliveries),
        "envelope.timestamp_is_float AS timestamp_ok",
        "envelope.event_name IS NOT NULL AS name_ok",
        "envelope.event_version IS NOT NULL AS version_ok",
        "envelope.date AS partition_date",
        "envelope.event_day",
        "(envelope.date = envelope.event_day) IS TRUE AS date_ok",
    )


def explode_members(deliveries: DataFrame) -> DataFrame:
    """Explode ``payload`` into one row per top-level key, or one row with a null key if it has none."""
    # Only the few scalar documents are reparsed to determine their JSON type. Any too long to parse are floats.
    top_kind = first_match(
        [
            ("read_fault IS NULL", "'object'"),
            ("read_fault != 'not_object'", "read_fault"),
            (r"string(payload) RLIKE '\\A\\s*\\['", "'array'"),
        ],
        f"coalesce({JsonValue.of('try_parse_json(string(payload))').kind}, 'float')",
    )
    passthrough_columns = quoted_columns(deliveries.drop("payload"))
    documents_df = parse_payloads(deliveries).selectExpr(
        *passthrough_columns, f"{top_kind} AS top_kind", "members"
    )
    members_df = documents_df.selectExpr(
        *passthrough_columns,
        "top_kind",
        "explode_outer(members) AS (json_key, _member)",
    )
    value = JsonValue.of("_member")
    return members_df.selectExpr(
        "* EXCEPT (_member)",
        f"{value.kind} AS kind",
        f"{value.exact_text} AS text_value",
        f"{finite_or_null(value.number)} AS number_value",
    )
