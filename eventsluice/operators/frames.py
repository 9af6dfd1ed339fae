"""Small DataFrame helpers shared by operators and reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from eventsluice.functions.sql import constant, quote, struct

MAX_BROADCAST_KEYS = 2_000_000


def quoted_columns(rows: DataFrame) -> list[str]:
    """Return the column names, quoted for use in SQL expressions."""
    return [quote(name) for name in rows.columns]


def add_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Append columns defined by SQL expressions."""
    return rows.selectExpr(
        "*", *(f"{expr} AS {quote(name)}" for name, expr in columns.items())
    )


def add_columns_evaluated_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Append expensive columns, evaluating each only once per row.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which would
    parse a payload once per reference. The generator used here blocks that predicate pushdown.
    Filters on other columns are still pushed down to the scan.
    """
    return rows.selectExpr("*", f"inline(array({struct(**columns)}))")


def summarize(rows: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates, all given as SQL expressions."""
    aggregates = [F.expr(f"{expr} AS {quote(name)}") for name, expr in measures.items()]
    return rows.groupBy(*map(F.expr, keys)).agg(*aggregates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column position."""
    return reduce(DataFrame.union, dfs)


def null_safe_anti_join(
    rows: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows whose key expressions have no match in ``right``, using null-safe equality."""
    right_keys = right.selectExpr(
        *(f"{key} AS `seen {index}`" for index, key in enumerate(keys))
    )
    join_condition = " AND ".join(
        f"{key} <=> `seen {index}`" for index, key in enumerate(keys)
    )
    # Spark only handles skew on the left side of an anti join, so deduplicate the right side first.
    return rows.join(right_keys.distinct(), F.expr(join_condition), "left_anti")


def prefilter_by_keys(stored: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Filter ``stored`` to the keys in ``rows`` before any shuffle. False positives are possible.

    Only key hashes are broadcast, and only for up to ``MAX_BROADCAST_KEYS`` rows. Above that limit,
    ``stored`` is returned unfiltered and the downstream join shuffles both sides.
    """
    if rows.count() > MAX_BROADCAST_KEYS:
        return stored
    key_hash = f"xxhash64({', '.join(keys)})"
    broadcast_hashes = broadcast(rows.selectExpr(f"{key_hash} AS `wanted key`"))
    return stored.join(
        broadcast_hashes, F.expr(f"{key_hash} = `wanted key`"), "left_semi"
    )


def create_config_df(spark: SparkSession, rows: list[dict], columns: str) -> DataFrame:
    """Create a DataFrame from job configuration without starting Python workers."""
    return spark.sql(f"SELECT inline({constant(rows, f'array<struct<{columns}>>')})")
