"""Land raw deliveries unparsed, so that any consumer can replay them later."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from eventsluice.functions.times import day_of
from eventsluice.operators.frames import add_columns
from eventsluice.sinks.lake import Lake
from eventsluice.sources.messages import DELIVERY_COLUMNS, DeliveryFiles
from eventsluice.streaming.batches import start_sink


@dataclass(frozen=True)
class RawStore:
    """Stores raw deliveries partitioned by subscription and UTC publish date.

    The store is append-only with a single writer, so it uses Spark's built-in exactly-once file sink,
    which downstream queries can read as a stream.
    """

    lake: Lake
    name: str = "raw_messages"

    @property
    def path(self) -> str:
        return self.lake.path(self.name)

    def start(self, deliveries: DataFrame, every: str | None = None) -> StreamingQuery:
        partition_columns = ["subscription", "publish_day"]
        raw_df = add_columns(deliveries, publish_day=day_of("publish_time")).hint(
            "rebalance", *partition_columns
        )
        sink = {
            "path": self.path,
            "format": self.lake.file_format,
            "partitionBy": partition_columns,
        }
        return start_sink(
            raw_df,
            f"land-{self.name}",
            self.lake.path(self.name, "checkpoints"),
            sink,
            every,
        )

    def read(self) -> DataFrame:
        raw_df = self.lake.spark.read.load(
            self.path, self.lake.file_format, f"{DELIVERY_COLUMNS}, publish_day date"
        )
        # Partition paths don't distinguish empty strings from nulls, and a subscription is never null.
        return raw_df.withColumn("subscription", expr("coalesce(subscription, '')"))

    def as_source(self) -> DeliveryFiles:
        """Return the store as a consumer source. Filtering by subscription prunes the other partitions."""
        return DeliveryFiles(self.lake.spark, self.path, self.lake.file_format)
