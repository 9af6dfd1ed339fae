"""Task sizing for jobs that cache, sort or group parsed messages.

File splits are sized by compressed bytes and can grow twentyfold once decompressed and parsed. These jobs
therefore sum a batch's payload lengths first, without parsing, and derive the number of tasks from the total.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from eventsluice.operators.frames import add_columns, summarize

BYTES_PER_TASK = 48 << 20
TASK_COLUMN = "_task_number"

# Even an empty message uses some memory.
_ROW_OVERHEAD_BYTES = 100

# With this many buckets, each holds few distinct messages, so an oversized one suggests a heavily duplicated message.
_NUM_BUCKETS = 4096
_SKEW_THRESHOLD_BYTES = BYTES_PER_TASK // 8


def limit_task_size(deliveries: DataFrame) -> DataFrame:
    """Limit each task to roughly ``BYTES_PER_TASK``, shuffling the batch only if a task exceeds that size."""
    num_tasks, max_task_bytes = measure_tasks(deliveries)
    if max_task_bytes <= BYTES_PER_TASK:
        return deliveries
    skew_condition = _build_skew_condition(deliveries)
    if skew_condition is None:
        return repartition_messages(deliveries, num_tasks).drop(TASK_COLUMN)
    # Hashing can't separate duplicates. Use round-robin partitioning for skewed rows only, since it requires a sort.
    non_skewed_df = repartition_messages(
        deliveries.filter(f"NOT ({skew_condition})"), num_tasks
    ).drop(TASK_COLUMN)
    return non_skewed_df.union(deliveries.filter(skew_condition).repartition(num_tasks))


def measure_tasks(deliveries: DataFrame) -> tuple[int, int]:
    """Return the required task count (a multiple of the core count) and the raw bytes of the largest current task."""
    total_bytes, max_task_bytes = (
        _compute_task_sizes(deliveries)
        .selectExpr("coalesce(sum(size), 0)", "coalesce(max(size), 0)")
        .first()
    )
    num_cores = deliveries.sparkSession.sparkContext.defaultParallelism
    return (
        num_cores * max(1, math.ceil(total_bytes / BYTES_PER_TASK / num_cores)),
        max_task_bytes,
    )


def repartition_messages(messages: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition messages evenly. Duplicates are co-located only if they already share a partition, or by chance."""
    # Round-robin partitioning would make Spark sort each split first.
    return repartition_by_keys(
        messages, num_tasks, "spark_partition_id()", *_get_identity_columns(messages)
    )


def repartition_by_keys(df: DataFrame, num_tasks: int, *keys: str) -> DataFrame:
    """Hash-partition rows by key expressions, adding ``TASK_COLUMN``. Groupings that include it need no further shuffle."""
    return add_columns(
        df, **{TASK_COLUMN: f"pmod(hash({', '.join(keys)}), {num_tasks})"}
    ).repartitionById(num_tasks, TASK_COLUMN)


def _get_identity_columns(messages: DataFrame) -> list[str]:
    return [name for name in ("message_id", "payload") if name in messages.columns]


def _compute_task_sizes(deliveries: DataFrame, **keys: str) -> DataFrame:
    """Compute the raw ``size`` in bytes of each task's messages, optionally grouped by additional key expressions."""
    keyed_df = add_columns(
        deliveries.select(_get_identity_columns(deliveries)),
        task="spark_partition_id()",
        **keys,
    )
    size_sql = (
        f"sum(coalesce(bigint(octet_length(payload)), 0) + {_ROW_OVERHEAD_BYTES})"
    )
    return summarize(keyed_df, "task", *keys, size=size_sql)


def _build_skew_condition(deliveries: DataFrame) -> str | None:
    """Return a SQL predicate matching messages in hash buckets that are skewed in any task, or None if there are none."""
    bucket_sql = (
        f"pmod(hash({', '.join(_get_identity_columns(deliveries))}), {_NUM_BUCKETS})"
    )
    skewed_buckets_df = _compute_task_sizes(deliveries, bucket=bucket_sql).filter(
        f"size > {_SKEW_THRESHOLD_BYTES}"
    )
    # Collects at most one row per bucket.
    bucket_ids = [
        str(bucket_id)
        for (bucket_id,) in skewed_buckets_df.select("bucket").distinct().collect()
    ]
    return f"{bucket_sql} IN ({', '.join(bucket_ids)})" if bucket_ids else None
