"""Helpers for safely embedding identifiers and Python values in SQL strings."""

from __future__ import annotations

import json
from collections.abc import Iterable

# "$" is escaped because the SQL parser would otherwise substitute "${...}".
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape a Python string as a SQL string literal."""
    return "'" + text.translate(_ESCAPES) + "'"


def literals(values: Iterable[str]) -> str:
    """Build comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def constant(value: list | dict, sql_type: str) -> str:
    """Encode nested configuration as an expression of the given type, constant-folded during query planning."""
    return f"from_json({literal(json.dumps(value))}, {literal(sql_type)})"


def struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def first_match(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression that returns the value of the first matching ``(condition, value)`` pair."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def iterate_levels(
    initial_state: str, step: str, condition: str, max_depth: str
) -> str:
    """Traverse nested data within a row, one level at a time, and return the final ``state``.

    While ``condition`` holds, ``step`` computes the next state from ``state`` and the zero-based
    ``level``. ``max_depth`` must be an upper bound on the nesting depth.
    """
    return f"aggregate(sequence(0, {max_depth}), {initial_state}, (state, level) -> IF({condition}, {step}, state))"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
