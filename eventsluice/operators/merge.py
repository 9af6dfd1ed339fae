"""Merge rows into a table, reading and rewriting only the partitions that they can affect.

The input is evaluated more than once, so callers should cache it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from eventsluice.functions.sql import quote
from eventsluice.operators.frames import (
    MAX_BROADCAST_KEYS,
    quoted_columns,
    prefilter_by_keys,
    summarize,
    null_safe_anti_join,
)
from eventsluice.runtime import cached
from eventsluice.sinks.table import ORIGIN, ORIGIN_NAME, Batch, Table, folder_of

ROWS_PER_UPSERTED_FILE = 100_000

_FILE_COLUMN = "stored file"
_FILE_SQL = f"concat('load-id=', substring_index(_metadata.file_path, '/load-id=', -1)) AS {quote(_FILE_COLUMN)}"


def get_distinct_dates(rows: DataFrame, column: str = "date") -> list[str]:
    """Return a date column's distinct values as strings. One row per date is small enough to collect."""
    return [
        day
        for (day,) in rows.select(column)
        .distinct()
        .selectExpr(f"string({column})")
        .collect()
    ]


def get_affected_folders(table: Table, rows: DataFrame) -> list[str]:
    """Return the folders in the partitions that ``rows`` belong to, or all folders if unpartitioned."""
    folders = table.folders()
    return (
        table.folders(get_distinct_dates(rows, table.partition_by))
        if folders and table.partition_by
        else folders
    )


def insert_absent(table: Table, rows: DataFrame, batch: Batch | None = None) -> None:
    """Deduplicate ``rows`` and append those not already in the table, using null-safe equality.

    Rows are matched on ``ORIGIN`` if they have that column, and on all columns otherwise.
    """
    if table.holds(batch):
        return
    new_rows = rows.distinct()
    folders = get_affected_folders(table, rows)
    if folders:
        has_origin = ORIGIN_NAME in rows.columns
        keys = [ORIGIN] if has_origin else quoted_columns(rows)
        new_rows = null_safe_anti_join(
            new_rows,
            prefilter_by_keys(table.scan(folders, has_origin), rows, keys),
            keys,
        )
    table.append(new_rows, batch)


def overwrite_keys(
    table: Table,
    rows: DataFrame,
    keys: list[str],
    batch: Batch | None = None,
    keep: str = "true",
) -> None:
    """Upsert ``rows``, replacing stored rows with the same keys. The keys must determine the partition.

    A row that fails the ``keep`` predicate deletes the matching stored rows and is not inserted.
    """
    if table.holds(batch):
        return
    folders = get_affected_folders(table, rows)
    table.replace(
        folders,
        null_safe_anti_join(table.scan(folders), rows, keys).union(rows.filter(keep)),
        batch,
    )


def upsert_latest(
    table: Table,
    events: DataFrame,
    key: str,
    batch: Batch | None = None,
    rows_per_file: int = ROWS_PER_UPSERTED_FILE,
) -> None:
    """Upsert ``events``, keeping the latest stored or incoming row per non-null ``key`` by ``event_timestamp``.

    Ties go to the greater row in column order, so the result is independent of arrival order. An update may
    change a row's date, so all partitions are scanned for the batch's keys, but only matches are shuffled.
    Only files with a superseded row are rewritten, so an update rewrites at most ``rows_per_file`` rows.
    """
    if table.holds(batch):
        return
    events, columns, published_paths = (
        events.filter(f"{quote(key)} IS NOT NULL"),
        quoted_columns(events),
        set(table.folders()),
    )

    def get_source_paths(stored_df: DataFrame) -> set[str]:
        """Return the published files or folders containing these rows. Collects at most one row per file."""
        return {
            path if path in published_paths else folder_of(path)
            for (path,) in stored_df.select(_FILE_COLUMN).distinct().collect()
        }

    def scan_matching_rows(paths: Collection[str]) -> DataFrame:
        return prefilter_by_keys(
            table.scan(paths).selectExpr("*", _FILE_SQL), events, [quote(key)]
        )

    def replace_files(old_paths: Collection[str], rows: DataFrame) -> None:
        staged_paths = table.scan(
            table.stage(rows, maxRecordsPerFile=rows_per_file)
        ).inputFiles()
        table.publish(
            sorted(path[path.rindex("load-id=") :] for path in staged_paths),
            old_paths,
            batch,
        )

    # This first scan reads only the key column.
    matched_paths = (
        get_source_paths(scan_matching_rows(published_paths))
        if published_paths
        else set()
    )
    if not matched_paths:
        return replace_files([], table.arrange(get_latest_per_key(events, key)))
    with cached(scan_matching_rows(matched_paths)) as matched_df, cached(
        get_latest_per_key(matched_df.drop(_FILE_COLUMN).union(events), key)
    ) as latest_df:
        # A key is unchanged if its only stored row is the latest. Plain appends may have left duplicate keys.
        single_row_keys = summarize(
            matched_df, quote(key), **{"row copies": "count(*)"}
        ).filter("`row copies` = 1")
        with cached(
            null_safe_anti_join(
                latest_df, matched_df.join(single_row_keys, key, "left_semi"), columns
            )
        ) as changed_df:
            stale_paths, changed_keys = get_source_paths(
                matched_df.join(changed_df, key, "left_semi")
            ), changed_df.select(key)
            (estimated_bytes,) = changed_keys.selectExpr(
                f"coalesce(sum(octet_length(string({quote(key)})) + 8), 0)"
            ).first()
            changed_keys = (
                broadcast(changed_keys)
                if estimated_bytes <= 8 * MAX_BROADCAST_KEYS
                else changed_keys
            )
            unchanged_df = table.scan(stale_paths).join(changed_keys, key, "left_anti")
            replace_files(
                stale_paths,
                unchanged_df.selectExpr(*columns).union(table.arrange(changed_df)),
            )


def get_latest_per_key(events: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces skewed keys before the shuffle."""
    order_columns = [
        "event_timestamp",
        *(
            quote(name)
            for name in events.columns
            if name not in (key, "event_timestamp")
        ),
    ]
    latest_df = summarize(
        events,
        quote(key),
        **{"winning row": f"max(struct({', '.join(order_columns)}))"},
    )
    return latest_df.selectExpr(quote(key), "`winning row`.*").selectExpr(
        *quoted_columns(events)
    )
