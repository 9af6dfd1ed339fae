"""Plans that recover events from rejected messages and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventsluice.operators.dead_letters import replay, trace_lineage
from eventsluice.operators.recovery import load_repaired, load_unwrapped
from eventsluice.shipped import SALE_COMPLETE_V1
from eventsluice.sinks.lake import Lake
from eventsluice.sources.data_folder import DataFolder


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead letters against the refreshed catalogue, loading those that now pass validation."""
    data = DataFolder(spark, data_dir)
    return replay(data.dead_letters(), data.refreshed_catalogue(), Lake.scratch(spark))


def dead_letter_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every dead letter back to its original message, to identify messages stuck in a retry loop."""
    return trace_lineage(DataFolder(spark, data_dir).dead_letters())


def repair_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the envelopes of rejected sale messages, load those that pass revalidation, and return the repair log."""
    log_table = load_repaired(
        DataFolder(spark, data_dir).sales().read(),
        SALE_COMPLETE_V1,
        Lake.scratch(spark),
    )
    return log_table.read().selectExpr(
        "message_id", "repairs", "old_verdict", "verdict AS new_verdict", "row.*"
    )


def unwrap_batched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sale events sent inside arrays or as JSON-encoded strings, and return all extracted leaves."""
    deliveries = DataFolder(spark, data_dir).sales(spread=False).read()
    leaves_df = load_unwrapped(deliveries, SALE_COMPLETE_V1, Lake.scratch(spark))
    return leaves_df.selectExpr("message_id", "leaf_no", "depth", "verdict", "row.*")
