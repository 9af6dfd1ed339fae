"""Message parsing and validation rules, built on Python's json and datetime modules."""

from __future__ import annotations

import hashlib
import json
import math
import re
import sys
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import cache
from typing import NamedTuple
from zoneinfo import ZoneInfo

# These rules recurse once or twice per level of nesting.
sys.setrecursionlimit(10_000)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
TYPES = ("STRING", "INTEGER", "FLOAT", "BOOLEAN", "DATE", "TIMESTAMP")
ENVELOPE_FIELDS = {
    "event_timestamp": "TIMESTAMP",
    "event_name": "STRING",
    "event_version": "INTEGER",
    "date": "DATE",
}
VERDICT_ORDER = (
    "invalid_utf8 malformed_json not_object missing_field timestamp_not_float name_not_string bad_version "
    "bad_date timestamp_out_of_range date_mismatch type_mismatch accepted"
).split()
DISCARD_VERDICTS = {
    "timestamp_not_float",
    "name_not_string",
    "bad_version",
    "date_mismatch",
}


def with_envelope(**body: str) -> dict[str, str]:
    return {
        "event_timestamp": "TIMESTAMP",
        "event_name": "STRING",
        "event_version": "INTEGER",
        **body,
        "date": "DATE",
    }


_SALE_BODY = dict(
    user_id="STRING",
    transaction_id="STRING",
    column_1="FLOAT",
    column_2="TIMESTAMP",
    column_3="BOOLEAN",
)
SALE_FIELDS = with_envelope(**_SALE_BODY)
SALE_V2_FIELDS = with_envelope(**_SALE_BODY, currency="STRING", quantity="INTEGER")
REGISTRATION_FIELDS = with_envelope(
    first_name="STRING",
    last_name="STRING",
    integer_1="INTEGER",
    string_2="STRING",
    timestamp_3="TIMESTAMP",
)
REFUND_FIELDS = with_envelope(
    user_id="STRING",
    transaction_id="STRING",
    amount="FLOAT",
    approved="BOOLEAN",
    settle_on="DATE",
)


class JsonFloat(float):
    """A float that preserves its original JSON literal."""

    def __new__(cls, spelling: str):
        number = super().__new__(cls, spelling)
        number.spelling = spelling
        return number


class ParseFailure(NamedTuple):
    verdict: str


class ValidationResult(NamedTuple):
    verdict: str
    field: str | None = None
    row: tuple | None = None
    misfits: tuple = ()

    @property
    def accepted(self) -> bool:
        return self.verdict == "accepted"


def _parse_integer(spelling: str):
    return int(spelling) if -(2**63) <= int(spelling) < 2**63 else JsonFloat(spelling)


def _reject_constant(constant: str):
    raise ValueError(constant)


def _replace_surrogates(value):
    if isinstance(value, dict):
        return {
            _replace_surrogates(key): _replace_surrogates(item)
            for key, item in value.items()
        }
    if isinstance(value, list):
        return list(map(_replace_surrogates, value))
    return value.encode(errors="replace").decode() if isinstance(value, str) else value


@cache
def document(payload: bytes | None):
    try:
        text = (payload or b"").decode()
    except UnicodeDecodeError:
        return ParseFailure("invalid_utf8")
    try:
        return _replace_surrogates(
            json.loads(
                text,
                parse_int=_parse_integer,
                parse_float=JsonFloat,
                parse_constant=_reject_constant,
            )
        )
    except ValueError:
        return ParseFailure("malformed_json")


def digest(payload: bytes | None) -> str | None:
    return None if payload is None else hashlib.sha256(payload).hexdigest()


def kind(value) -> str:
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "integer",
        type(None): "null",
    }
    return json_types.get(type(value), "float")


def exact_text(value) -> str | None:
    return (
        value
        if isinstance(value, str)
        else json.dumps(value) if isinstance(value, int) else None
    )


def _format_float(number: JsonFloat) -> str:
    """Strip trailing zeros from plain decimals; format numbers with an exponent or over 38 digits as Java doubles."""
    decimal_value = Decimal(number.spelling)
    if (
        "e" not in number.spelling.lower()
        and len(decimal_value.as_tuple().digits) <= 38
        and decimal_value.as_tuple().exponent >= -38
    ):
        text = f"{decimal_value:f}"
        return (
            "0"
            if decimal_value == 0
            else text.rstrip("0").rstrip(".") if "." in text else text
        )
    if math.isinf(number):
        return "Infinity" if number > 0 else "-Infinity"
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(float(number))
    mantissa, exponent = f"{Decimal(repr(float(number))).normalize():E}".split("E")
    return f"{mantissa}{'' if '.' in mantissa else '.0'}E{int(exponent)}"


def convert(value, type_name: str):
    """Cast a JSON value to the given type, returning None if the cast fails."""
    try:
        return _convert(value, type_name)
    except (ValueError, OverflowError):
        return None


def _convert(value, type_name: str):
    def matches(pattern: str) -> bool:
        return isinstance(value, str) and bool(re.fullmatch(pattern, value, re.ASCII))

    is_number = kind(value) in ("integer", "float")
    if type_name == "STRING":
        return (
            _format_float(value) if isinstance(value, JsonFloat) else exact_text(value)
        )
    if type_name == "INTEGER" and (kind(value) == "integer" or matches(r"-?\d+")):
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    if type_name == "FLOAT" and (is_number or matches(r"-?\d+(\.\d+)?([eE][+-]?\d+)?")):
        return float(value) if math.isfinite(float(value)) else None
    if type_name == "BOOLEAN":
        return {"true": True, "false": False}.get(exact_text(value))
    if type_name == "DATE" and matches(r"\d{4}-\d\d-\d\d"):
        return date.fromisoformat(value)
    if type_name == "TIMESTAMP" and is_number:
        seconds = math.floor(float(value))
        micros = math.floor((Fraction(float(value)) - seconds) * 10**6 + Fraction(1, 2))
        return EPOCH + timedelta(seconds=seconds, microseconds=min(micros, 999_999))
    if type_name == "TIMESTAMP" and matches(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    ):
        timestamp = datetime.fromisoformat(value)
        return (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        )
    return None


def to_local_date(timestamp: datetime, time_zone: str) -> date | None:
    try:
        return timestamp.astimezone(ZoneInfo(time_zone)).date()
    except OverflowError:
        return None


def validate_document(
    doc, fields: dict[str, str], time_zone: str = "UTC"
) -> ValidationResult:
    """Validate a parsed document against a schema."""
    if isinstance(doc, ParseFailure):
        return ValidationResult(doc.verdict)
    if not isinstance(doc, dict):
        return ValidationResult("not_object")
    for name in fields:
        if name not in doc:
            return ValidationResult("missing_field", name)
    row = {name: convert(doc[name], type_name) for name, type_name in fields.items()}
    version = doc["event_version"]
    event_time = row["event_timestamp"]
    for is_valid, verdict, name in (
        (
            kind(doc["event_timestamp"]) == "float",
            "timestamp_not_float",
            "event_timestamp",
        ),
        (kind(doc["event_name"]) == "string", "name_not_string", "event_name"),
        (isinstance(version, int) and version >= 1, "bad_version", "event_version"),
        (row["date"], "bad_date", "date"),
        (event_time, "timestamp_out_of_range", "event_timestamp"),
        (
            event_time and to_local_date(event_time, time_zone) == row["date"],
            "date_mismatch",
            "date",
        ),
    ):
        if not is_valid:
            return ValidationResult(verdict, name)
    row["event_version"] = int(version)
    mismatched_fields = tuple(
        name for name in fields if row[name] is None and doc[name] is not None
    )
    return ValidationResult(
        "type_mismatch" if mismatched_fields else "accepted",
        next(iter(mismatched_fields), None),
        tuple(row.values()),
        mismatched_fields,
    )


def find_entry_error(field_list) -> str | None:
    if not field_list:
        return "empty_schema"
    names = [field and field["name"] for field in field_list]
    if not all(name and name.isascii() and name.isidentifier() for name in names):
        return "bad_name"
    if len(set(map(str.upper, names))) != len(names):
        return "repeated_name"
    field_types = {field["name"]: field["type"] for field in field_list}
    if set(field_types.values()) - set(TYPES):
        return "unknown_type"
    return (
        "bad_envelope"
        if any(
            field_types.get(name) != ENVELOPE_FIELDS[name] for name in ENVELOPE_FIELDS
        )
        else None
    )


def source_of(key: str) -> str | None:
    return re.sub(r"_[^_]*\Z", "_subscription", key) if "_" in key else None
