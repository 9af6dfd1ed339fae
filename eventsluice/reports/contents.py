"""Reports on ingested tables: column profiles, referential integrity and active users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventsluice.catalogue import Catalogue, group_by_subscription
from eventsluice.functions.outcomes import verdict_to_step, step_to_verdict
from eventsluice.functions.sketches import distinct_sketch
from eventsluice.functions.sql import quote
from eventsluice.operators.frames import add_columns, summarize
from eventsluice.operators.gate import classify
from eventsluice.operators.pairs import (
    accepted_pairs,
    unpivot_fields,
    filter_by_subscriptions,
)
from eventsluice.operators.tasks import (
    TASK_COLUMN,
    repartition_by_keys,
    repartition_messages,
    measure_tasks,
)
from eventsluice.shipped import REFUND_ISSUED_V1, SALE_COMPLETE_V1
from eventsluice.sinks.lake import Lake
from eventsluice.sinks.table import Batch


def profile_fields(deliveries: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute the exact null count, distinct count and range of every declared field over the accepted pairs.

    Ranges use the value for numbers, the length for strings, 0 or 1 for booleans, epoch days for dates
    and epoch seconds for timestamps.
    """
    tasks, _ = measure_tasks(
        filter_by_subscriptions(deliveries, group_by_subscription(catalogue))
    )
    field_values = unpivot_fields(
        repartition_messages(accepted_pairs(deliveries, catalogue), tasks),
        catalogue,
        TASK_COLUMN,
    )
    field_columns = ("schema_key", "field", "field_type")
    integral_sql = "coalesce(integer_value, bigint(boolean_value), unix_date(date_value), unix_micros(timestamp_value))"
    value_columns = (*field_columns, "string_value", "float_value", "whole")
    # A task holds all its distinct values, so both stages scale with input size. The first pre-aggregates hot values.
    partial_counts = summarize(
        add_columns(field_values, whole=integral_sql),
        TASK_COLUMN,
        *value_columns,
        n="count(*)",
    ).drop(TASK_COLUMN)
    value_counts = summarize(
        repartition_by_keys(partial_counts, tasks, *value_columns),
        TASK_COLUMN,
        *value_columns,
        n="sum(n)",
    )
    measure_sql = "coalesce(float_value, length(string_value), IF(field_type = 'TIMESTAMP', whole / 1e6, whole))"
    return summarize(
        value_counts.selectExpr(*field_columns, "n", f"{measure_sql} AS measure"),
        *field_columns,
        row_count="sum(n)",
        null_count="sum(IF(measure IS NULL, n, 0))",
        distinct_values="count(measure)",
        min_measure="min(measure)",
        max_measure="max(measure)",
    )


def find_orphaned_refunds(
    refunds: DataFrame, sales: DataFrame, stored_sales: DataFrame
) -> DataFrame:
    """Return accepted refund messages whose sale is neither stored nor accepted among the ``sales`` deliveries.

    ``rejected_sales`` and ``sale_verdict`` show whether the sale was rejected, and the furthest check it reached.
    """
    accepted_refunds = (
        classify(refunds, REFUND_ISSUED_V1)
        .filter("verdict = 'accepted' AND row.transaction_id IS NOT NULL")
        .selectExpr("message_id", "row.transaction_id", "row.amount")
        .distinct()
    )
    # Accepted sales need no message id, so partial aggregation collapses a hot transaction's before the shuffle.
    sale_attempts = (
        classify(sales, SALE_COMPLETE_V1)
        .filter(
            "verdict = 'accepted' OR schema_of_variant(members['transaction_id']) = 'STRING'"
        )
        .selectExpr(
            "row.transaction_id",
            "verdict",
            "IF(verdict = 'accepted', NULL, message_id) AS rejected_id",
        )
        .union(stored_sales.selectExpr("transaction_id", "'accepted'", "NULL"))
    )
    transactions = summarize(
        sale_attempts,
        "transaction_id AS sold_id",
        rejects="count(DISTINCT rejected_id)",
        furthest=f"max({verdict_to_step('verdict')})",
    )
    # Spark splits a skewed join key only if both sides are shuffled for the join. With a plain "=" the right
    # side would reuse the aggregate's partitioning, and all refunds for one id would go to a single task.
    return (
        accepted_refunds.join(transactions, expr("transaction_id <=> sold_id"), "left")
        .selectExpr(
            "message_id",
            "transaction_id",
            "amount",
            "coalesce(rejects, 0) AS rejected_sales",
            f"{step_to_verdict('furthest')} AS sale_verdict",
        )
        .filter("sale_verdict IS DISTINCT FROM 'accepted'")
    )


class ActiveUsers:
    """Distinct users per day and trailing week, estimated from one small HyperLogLog sketch per date."""

    def __init__(self, lake: Lake, name: str, user_field: str = "user_id"):
        self.user = quote(user_field)
        self.summaries = lake.table(
            name, "date date, row_count bigint, users binary", role="users"
        )

    def add(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Merge typed rows for new or existing dates into the daily summaries."""
        new_summaries = summarize(
            rows, "date", row_count="count(*)", users=distinct_sketch(self.user)
        )
        folders = self.summaries.folders()
        combined = self.summaries.scan(folders).union(new_summaries)
        merged = summarize(
            combined, "date", row_count="sum(row_count)", users="hll_union_agg(users)"
        )
        self.summaries.replace(folders, merged, batch)

    def estimates(self) -> DataFrame:
        """Return ``row_count``, ``users_day`` and the rolling 7-day ``users_week`` for each date with rows."""
        exploded = self.summaries.read().selectExpr(
            "*", "explode(sequence(0, 6)) AS age"
        )
        return summarize(
            exploded,
            "date + age AS date",
            row_count="max(IF(age = 0, row_count, NULL))",
            users_day="max(IF(age = 0, hll_sketch_estimate(users), NULL))",
            users_week="hll_sketch_estimate(hll_union_agg(users))",
        ).filter("row_count IS NOT NULL")
