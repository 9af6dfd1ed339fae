"""Spark session utilities: shared scratch space, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_SETTINGS_ROWS = 10_000
MAX_CONCURRENT_ACTIONS = 12

# Performance overrides of Spark's defaults for these jobs. They don't affect results.
DEFAULT_SPARK_CONF = {
    # A small batch still spans many dates, and its files should be written by several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a few months of partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A cached batch with few rows should not be written by as many tasks as a large one.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # With isolation, each stream would get its own class loader and recompile the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Keep one sketch per producer or key in memory, instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}


def build_session(app_name: str = "eventsluice") -> SparkSession:
    """Build a session for command-line jobs. The master and resources are left to ``spark-submit``."""
    return apply_default_conf(
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Unlike the default encoding, this one has statistics that allow data skipping on timestamps.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .getOrCreate()
    )


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply the ``DEFAULT_SPARK_CONF`` settings that are not already set on the session."""
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        root = tempfile.mkdtemp(prefix="eventsluice-")
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, so that reuse doesn't recompute them.

    Unlike a cache, the copy survives executor loss and holds no memory after the job returns.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for a ``with`` block, so that concurrent actions don't each compute them."""
    rows.persist()
    try:
        rows.selectExpr("1").write.save(format="noop", mode="append")
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_settings(settings: DataFrame) -> list[dict]:
    """Collect a configuration table to the driver, raising ``ValueError`` if it exceeds ``MAX_SETTINGS_ROWS``."""
    rows = settings.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"a configuration table may hold at most {MAX_SETTINGS_ROWS} rows"
        )
    return [row.asDict(recursive=True) for row in rows]
