"""Plans based on approximate aggregation, sampling or machine learning."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventsluice.functions.times import timestamp_literal
from eventsluice.models.causes import summarize_causes
from eventsluice.models.outliers import score_events
from eventsluice.models.risk import RejectRiskModel, label_messages
from eventsluice.models.volume import forecast_week
from eventsluice.operators.gate import accepted, classify
from eventsluice.operators.pairs import accepted_pairs
from eventsluice.reports.clocks import compute_lag_percentiles
from eventsluice.reports.contents import ActiveUsers
from eventsluice.reports.rejects import sample_rejects_by_verdict
from eventsluice.reports.structure import estimate_key_cardinality
from eventsluice.reports.traffic import find_hot_keys
from eventsluice.runtime import materialize
from eventsluice.shipped import SALE_COMPLETE_V1
from eventsluice.sinks.lake import Lake
from eventsluice.sources.data_folder import DataFolder

TRAINING_CUTOFF = datetime(2024, 3, 11, tzinfo=UTC)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and trailing-week distinct users of the stored and newly accepted sales."""
    data = DataFolder(spark, data_dir)
    users = ActiveUsers(Lake.scratch(spark), SALE_COMPLETE_V1.key)
    users.add(
        data.stored_sales().union(
            accepted(classify(data.sales().read(), SALE_COMPLETE_V1))
        )
    )
    return users.estimates()


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between event time and publish time, per schema and producer."""
    data = DataFolder(spark, data_dir)
    return compute_lag_percentiles(
        accepted_pairs(data.messages().read(), data.catalogue())
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ordering keys with at least 1% of a subscription's traffic, which would bottleneck its consumer."""
    return find_hot_keys(DataFolder(spark, data_dir).messages(spread=False).read())


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every message key, to distinguish identifiers from categorical fields."""
    return estimate_key_cardinality(DataFolder(spark, data_dir).messages().read())


def sample_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an unbiased, reproducible sample of 20 rejected sale messages per verdict for manual review."""
    sample_df = sample_rejects_by_verdict(
        DataFolder(spark, data_dir).sales().read(), SALE_COMPLETE_V1
    )
    table = Lake.scratch(spark).table(
        SALE_COMPLETE_V1.key, sample_df.schema, role="sample"
    )
    table.append(sample_df)
    return table.read().drop("payload")


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each subscription's hourly volume for the week starting at the cutoff, alongside the actual counts."""
    return forecast_week(
        DataFolder(spark, data_dir).messages(spread=False).read(), cutoff
    )


def learn_reject_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a reject risk model on sale messages published before the cutoff, and score those at or after it."""
    labeled_df = materialize(
        label_messages(DataFolder(spark, data_dir).sales().read(), SALE_COMPLETE_V1)
    )
    model = RejectRiskModel.fit(
        labeled_df.filter(f"publish_time < {timestamp_literal(cutoff)}")
    )
    return model.score(
        labeled_df.filter(f"publish_time >= {timestamp_literal(cutoff)}")
    ).select("message_id", "rejected", "risk")


def cluster_reject_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rejected messages and dead letters by likely cause, returning one row per cluster."""
    data = DataFolder(spark, data_dir)
    return summarize_causes(
        data.messages().read(), data.dead_letters(), data.catalogue()
    )


def score_unusual_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for every accepted message, relative to the values seen for its schema."""
    data = DataFolder(spark, data_dir)
    return score_events(data.messages().read(), data.catalogue())
