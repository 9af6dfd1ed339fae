"""Fallback parsing with Python's ``json`` for the rare documents that Spark rejects or parses incorrectly.

Spark rejects valid JSON with about 1,000 nesting levels, a number over 1,000 digits, or a key over 50,000
characters. It also treats keys that differ only in lone surrogates as distinct, although they decode to the
same string. A cheap JVM-side prefilter selects candidate payloads; all others are sent to Python as null.
"""

from __future__ import annotations

import json
import json.scanner
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from eventsluice.functions.sql import literal
from eventsluice.functions.utf8 import decode_strict

# Pickle this module by value so executors need only the standard Arrow UDF dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sizes that are safely within Spark's parser limits. A number has up to three runs of digits.
_SAFE_DEPTH = 990
_SAFE_DIGITS = 330
_SAFE_KEY_LENGTH = 50_000
_LONE_SURROGATE = r"(?i)\\ud[89ab]..(?!\\ud[c-f])|\\ud[c-f](?<!\\ud[89ab].{6})"


class _RawNumber(bytes):
    """The original literal of a JSON number, which determines whether it is an integer or a float."""


def may_be_outsized(text: str) -> str:
    """Build a SQL predicate matching every text that needs fallback parsing, with few false positives."""
    size = f"octet_length({text})"
    bracket_count = f"{size} - octet_length(replace(replace({text}, '['), '{{'))"
    long_number_pattern = literal(f"[0-9](?<![0-9]{{2}})[0-9]{{{_SAFE_DIGITS}}}")
    exceeds_limits = f"{size} > {_SAFE_KEY_LENGTH} OR {bracket_count} > {_SAFE_DEPTH} OR {text} RLIKE {long_number_pattern}"
    has_lone_surrogate = rf"contains({text}, '\\u') AND replace({text}, '\\\\', '  ') RLIKE {literal(_LONE_SURROGATE)}"
    return f"({size} > {_SAFE_DEPTH} AND ({exceeds_limits}) OR {has_lone_surrogate})"


def parseable_substitute(payload: str) -> Column:
    """Rewrite a potentially oversized document as a ``text`` that Spark can parse; return null for other payloads.

    Top-level keys are replaced by indices that sort in the order of the original ``keys``. In nested values, containers
    beyond Spark's depth limit are emptied and overlong keys are truncated. This doesn't affect verdicts or typed rows.
    """

    def rewrite_document(document: object) -> dict:
        keys = list(document) if isinstance(document, dict) else None
        if keys:
            document = {
                f"{index:010}": value for index, value in enumerate(document.values())
            }
        return {"text": _serialize_within_limits(document), "keys": keys}

    return _reparse_payload(
        payload,
        may_be_outsized,
        rewrite_document,
        pa.struct({"text": pa.string(), "keys": pa.list_(pa.string())}),
    )


def nested_values_by_key(payload: str) -> Column:
    """Compute ``nested_values`` for each member of a potentially oversized object; return null for other payloads."""

    def walk_members(document: object) -> list:
        members = document.items() if isinstance(document, dict) else ()
        return [(key, sorted(_iter_nested_values(value))) for key, value in members]

    node_type = pa.struct(
        {"path": pa.string(), "kind": pa.string(), "depth": pa.int32()}
    )
    return _reparse_payload(
        payload,
        may_be_outsized,
        walk_members,
        pa.map_(pa.string(), pa.list_(node_type)),
    )


def leaves_as_text(payload: str) -> Column:
    """Compute ``unwrap_leaves`` as JSON strings for a wrapper that may be or contain oversized JSON; otherwise null."""

    def needs_fallback(text: str) -> str:
        return rf"{may_be_outsized(text)} OR contains({text}, '\\u')"

    leaf_type = pa.struct({"leaf": pa.string(), "depth": pa.int32()})
    return _reparse_payload(
        payload,
        needs_fallback,
        lambda document: list(_iter_leaves(document)),
        pa.list_(leaf_type),
    )


def _reparse_payload(
    payload: str,
    predicate: Callable[[str], str],
    transform: Callable[[object], object],
    return_type: pa.DataType,
) -> Column:
    """Apply ``transform`` to each payload that matches the SQL ``predicate`` and is exactly one JSON document."""

    def reparse_text(text: str) -> object:
        # Each nesting level takes at least one character and a few Python frames, but no native stack.
        original_limit = sys.getrecursionlimit()
        sys.setrecursionlimit(min(original_limit + 3 * len(text), 2**31 - 1))
        try:
            return next(map(transform, _parse_documents(text)), None)
        finally:
            sys.setrecursionlimit(original_limit)

    def reparse_batch(texts):
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), return_type)
        return pa.array(
            [text and reparse_text(text) for text in texts.to_pylist()], return_type
        )

    candidate_text = expr(
        f"IF({predicate(f'string({payload})')}, {decode_strict(payload)}, NULL)"
    )
    return arrow_udf(reparse_batch, from_arrow_type(return_type))(candidate_text)


def _parse_documents(text: str) -> list:
    """Return the parsed document in a single-element list, or an empty list if the text isn't standard JSON."""
    decoder = json.JSONDecoder(
        parse_int=_parse_number,
        parse_float=_parse_number,
        parse_constant=_reject_constant,
        object_pairs_hook=lambda pairs: {
            _replace_lone_surrogates(key): value for key, value in pairs
        },
    )
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    try:
        return [decoder.decode(text)]
    except ValueError:
        return []


def _parse_number(spelling: str) -> _RawNumber:
    return _RawNumber(spelling, "ascii")


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _replace_lone_surrogates(text: str) -> str:
    """Replace each lone surrogate with a question mark."""
    return text.encode(errors="replace").decode()


def _serialize_within_limits(value: object, max_depth: int = _SAFE_DEPTH) -> str:
    if isinstance(value, dict):
        pairs = [(k[: _SAFE_KEY_LENGTH // 2], v) for k, v in value.items() if max_depth]
        return (
            "{"
            + ",".join(
                [
                    f"{json.dumps(k)}:{_serialize_within_limits(v, max_depth - 1)}"
                    for k, v in pairs
                ]
            )
            + "}"
        )
    if isinstance(value, list):
        return (
            "["
            + ",".join(
                [
                    _serialize_within_limits(item, max_depth - 1)
                    for item in value
                    if max_depth
                ]
            )
            + "]"
        )
    if isinstance(value, _RawNumber):
        return (
            value.decode()
            if len(value) <= _SAFE_DIGITS
            else f"{float(value):.17e}".replace("inf", "1e999")
        )
    return json.dumps(value)


def _json_kind(value: object) -> str:
    if isinstance(value, _RawNumber):
        is_int64 = (
            len(value) <= 20
            and value.lstrip(b"-").isdigit()
            and -(2**63) <= int(value) < 2**63
        )
        return "integer" if is_int64 else "float"
    return {dict: "object", list: "array", str: "string", bool: "boolean"}.get(
        type(value), "null"
    )


def _iter_nested_values(value: object) -> Iterator[tuple[str, str, int]]:
    stack = [("", value, 0)]
    while stack:
        path, value, depth = stack.pop()
        yield path, _json_kind(value), depth
        if isinstance(value, dict):
            stack += [
                (
                    f"{path}/{key.replace('~', '~0').replace('/', '~1')}",
                    value[key],
                    depth + 1,
                )
                for key in value
            ]
        elif isinstance(value, list):
            stack += [(f"{path}/~*", item, depth + 1) for item in value]


def _iter_leaves(document: object) -> Iterator[tuple[str, int]]:
    stack = [(document, 0)]
    while stack:
        value, depth = stack.pop()
        if isinstance(value, str):
            value = _parse_documents(_replace_lone_surrogates(value)) or ""
        if isinstance(value, list):
            stack += [(item, depth + 1) for item in reversed(value)]
        else:
            yield _serialize_within_limits(value), depth
