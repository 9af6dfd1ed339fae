"""Repair jobs for tables partitioned by ``date``.

Each job stages its new folders and publishes them atomically, so an interrupted run leaves the
table unchanged and is safe to retry.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventsluice.functions.times import day_of
from eventsluice.operators.frames import quoted_columns, summarize
from eventsluice.operators.gate import accepted, classify
from eventsluice.operators.merge import get_distinct_dates
from eventsluice.runtime import materialize
from eventsluice.schema import EventSchema
from eventsluice.sinks.table import Table, get_partition_value


def rebuild_dates(
    table: Table,
    messages: DataFrame,
    schema: EventSchema,
    start_date: date,
    end_date: date,
) -> None:
    """Overwrite the partitions in an inclusive date range with deduplicated, valid rows from raw ``messages``.

    Dates in the range with no valid messages end up empty. Other partitions aren't read.
    """
    accepted_df = accepted(classify(messages, schema)).filter(
        f"date BETWEEN DATE'{start_date}' AND DATE'{end_date}'"
    )
    folders = [
        folder
        for folder in table.folders()
        if str(start_date) <= get_partition_value(folder) <= str(end_date)
    ]
    table.replace(folders, accepted_df.distinct())


def reconcile(archived_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compare archived and stored typed rows as multisets; count ``missing`` and ``surplus`` rows per date."""
    columns = quoted_columns(stored_df)
    combined_df = archived_df.selectExpr(*columns, "true AS `in archive`").union(
        stored_df.selectExpr(*columns, "false")
    )
    row_counts = summarize(
        combined_df,
        *columns,
        **{
            "archived copies": "count_if(`in archive`)",
            "stored copies": "count_if(NOT `in archive`)",
        },
    )
    return summarize(
        row_counts.selectExpr("date", "`archived copies` AS a", "`stored copies` AS s"),
        "date",
        archived="sum(a)",
        stored="sum(s)",
        missing="sum(greatest(a - s, 0))",
        surplus="sum(greatest(s - a, 0))",
        never_stored="count_if(s = 0)",
        never_archived="count_if(a = 0)",
    )


def repartition_by_utc_date(table: Table) -> DataFrame:
    """Move each row to the partition for its timestamp's UTC date, and report the rows moved per date."""
    utc_date_expr = day_of("event_timestamp")
    folders = table.folders()
    move_counts = materialize(
        summarize(
            table.scan(folders),
            "date AS source",
            f"{utc_date_expr} AS target",
            n="count(*)",
        )
    )
    affected_dates = set(
        get_distinct_dates(
            move_counts.filter("source != target").selectExpr(
                "explode(array(source, target)) AS date"
            )
        )
    )
    if affected_dates:
        folders = [
            folder
            for folder in folders
            if get_partition_value(folder) in affected_dates
        ]
        table.replace(
            folders,
            table.scan(folders, with_origin=True).withColumn(
                "date", expr(utc_date_expr)
            ),
        )
    partition_changes = move_counts.selectExpr(
        """inline(array(
            named_struct('date', source, 'held', n, 'lost', IF(source = target, 0L, n), 'gained', 0L),
            named_struct('date', target, 'held', 0L, 'lost', 0L, 'gained', IF(source = target, 0L, n))))"""
    )
    return summarize(
        partition_changes.unionByName(
            table.read().select("date", "event_timestamp"), allowMissingColumns=True
        ),
        "date",
        rows_before="sum(held)",
        moved_out="sum(lost)",
        moved_in="sum(gained)",
        rows_after="count(event_timestamp)",
        first_event="min(event_timestamp)",
        last_event="max(event_timestamp)",
    )
