"""Compact the small files produced by streaming appends without changing the table's data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from eventsluice.operators.frames import (
    add_columns,
    quoted_columns,
    create_config_df,
    summarize,
)
from eventsluice.sinks.table import (
    Table,
    UnsafeWriteError,
    get_partition_value,
    folder_of,
)

TARGET_FILE_BYTES = 128 << 20

# Temporary column names contain a space so they cannot collide with table columns.
_TASK_ALLOCATION_SCHEMA = "`partition value` string, `first task` int, `task count` int"


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite small files into files of about ``target_bytes``; return ``files_before`` per ``day``.

    Folders whose files are already large are skipped, so a few late rows don't trigger a rewrite of
    the whole partition. The new files are published only if they contain the same rows as the old
    ones. Consumers can keep appending during compaction.
    """
    folders = table.folders()
    folder_stats = summarize(
        table.files(folders), "day", "folder", files="count(*)", size="sum(length)"
    )
    is_large = f"size / files >= {target_bytes / 4} AND sum(size) OVER (PARTITION BY day) > {target_bytes}"
    # Collects one row per date, listing only the skipped folders. Streaming appends never produce those.
    date_stats = summarize(
        add_columns(folder_stats, large=is_large),
        "string(day) AS day",
        files_before="sum(files)",
        small_files="sum(IF(large, 0, files))",
        needed=f"greatest(1, ceil(sum(IF(large, 0, size)) / {target_bytes}))",
        large="collect_list(IF(large, folder, NULL))",
    ).collect()

    target_file_counts = dict(
        sorted(
            (row.day or "", row.needed)
            for row in date_stats
            if row.small_files > row.needed
        )
    )
    if target_file_counts:
        skipped = {folder for row in date_stats for folder in row.large}
        to_compact = [
            name
            for name in folders
            if get_partition_value(name) in target_file_counts
            and folder_of(name) not in skipped
        ]
        _rewrite_partitions(table, to_compact, target_file_counts)
    report_rows = [
        {"day": row.day, "files_before": row.files_before} for row in date_stats
    ]
    return create_config_df(table.spark, report_rows, "day date, files_before bigint")


def _rewrite_partitions(
    table: Table, folders: list[str], target_file_counts: dict[str, int]
) -> None:
    """Rewrite ``folders`` with one task per output file, so large partitions are written in parallel."""
    allocations, num_tasks = [], 0
    for day, file_count in target_file_counts.items():
        allocations.append(
            {"partition value": day, "first task": num_tasks, "task count": file_count}
        )
        num_tasks += file_count
    # One row per date, so this is small enough to broadcast.
    allocation_df = broadcast(
        create_config_df(table.spark, allocations, _TASK_ALLOCATION_SCHEMA)
    )
    source_df = table.scan(folders, with_origin=True)
    # Salt by position in the scan task rather than by content, so duplicate rows are spread out too.
    # The files are immutable, so a retried task generates the same IDs.
    salted_df = source_df.selectExpr(
        "*",
        f"""string({table.partition_by or "''"}) AS `partition value`""",
        "xxhash64(monotonically_increasing_id()) AS `row draw`",
    )
    task_id = expr("int(`first task` + pmod(`row draw`, `task count`))")
    repartitioned_df = salted_df.join(allocation_df, "partition value").repartitionById(
        num_tasks, task_id
    )
    staged_folders = table.stage(
        repartitioned_df.selectExpr(*quoted_columns(source_df))
    )
    if not row_checksums_match(source_df, table.scan(staged_folders, with_origin=True)):
        raise UnsafeWriteError(
            f"the compacted files of {table.path} don't hold the same rows; the old ones stay"
        )
    table.publish(staged_folders, folders)


def row_checksums_match(left: DataFrame, right: DataFrame) -> bool:
    """Check that row counts and sums of row hashes match, without shuffling the rows."""
    # xxhash64 ignores nulls, so hash a null flag for each column as well.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in quoted_columns(left))
    row_hash = f"cast(xxhash64({hash_inputs}) AS decimal(20, 0))"
    signed_hashes = left.selectExpr("1 AS n", f"{row_hash} AS checksum").union(
        right.selectExpr("-1", f"-{row_hash}")
    )
    return not any(
        summarize(signed_hashes, rows="sum(n)", checksum="sum(checksum)").first()
    )


def describe_dates(table: Table) -> DataFrame:
    """Return a typed table's total and distinct row counts, event time range and data file count per date."""
    folders = table.folders()
    df = table.scan(folders)
    row_stats = summarize(
        summarize(df, *quoted_columns(df), **{"row copies": "count(*)"}),
        "date",
        row_count="sum(`row copies`)",
        distinct_rows="count(*)",
        first_event="min(event_timestamp)",
        last_event="max(event_timestamp)",
    )
    return row_stats.join(
        summarize(table.files(folders), "day AS date", files="count(*)"), "date"
    )
