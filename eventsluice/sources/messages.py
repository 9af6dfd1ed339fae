"""Delivery sources. A *delivery* is one received copy of a message; a broker may redeliver messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from eventsluice.functions.sql import literal

DELIVERY_COLUMNS = (
    "message_id bigint, subscription string, publish_time timestamp, "
    "ordering_key string, producer string, payload binary"
)

# Approximate micro-batch size when processing a backlog, unless another per-trigger limit is set.
BATCH_BYTES = 16 << 30

# A file stream duplicates its entire batch once for each file whose path contains one of these characters.
GLOB_CHARACTERS = r"[\\{}\[\]*?]"


class Source(Protocol):
    """The interface that consumers use to read from a message broker."""

    def stream(self, subscription: str) -> DataFrame:
        """Stream a subscription's deliveries. Columns besides ``payload`` are preserved on rejected rows."""


@dataclass(frozen=True)
class DeliveryFiles:
    """A source that reads files with the ``DELIVERY_COLUMNS`` schema from a folder or glob pattern.

    The file paths themselves must not contain ``GLOB_CHARACTERS``; those written by Spark don't.
    ``options`` are passed to Spark's reader; ``maxBytesPerTrigger`` limits the micro-batch size.
    ``names`` restricts the read to specific files or folders under ``path``.
    ``dedicated`` means the files contain a single subscription, so the subscription filter is skipped.
    ``tasks`` repartitions the rows before parsing, for input with fewer file splits than cores.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    names: Sequence[str] = ()
    dedicated: bool = False
    tasks: int | None = None

    def read(self, subscription: str | None = None) -> DataFrame:
        """Read the deliveries as a batch, optionally for a single subscription."""
        paths = [f"{self.path}/{name}" for name in self.names] or self.path
        return self._load(self.spark.read, paths, subscription)

    def stream(self, subscription: str | None = None) -> DataFrame:
        """Streaming version of ``read`` that picks up new files."""
        pattern = build_stream_glob(self.path, self.names) if self.names else self.path
        return self._load(
            self.spark.readStream.options(**build_stream_options(self.options)),
            pattern,
            subscription,
        )

    def _load(
        self, reader, paths: str | list[str], subscription: str | None
    ) -> DataFrame:
        deliveries_df = reader.load(
            paths, self.file_format, DELIVERY_COLUMNS, **self.options
        )
        if subscription is not None and not self.dedicated:
            deliveries_df = deliveries_df.filter(
                f"subscription = {literal(subscription)}"
            )
        return deliveries_df.repartition(self.tasks) if self.tasks else deliveries_df


def is_multiplexed(source: Source) -> bool:
    """Return whether all subscriptions share the same files, and so can share a stream and checkpoint."""
    return isinstance(source, DeliveryFiles) and not source.dedicated


def build_stream_options(overrides: Mapping[str, str]) -> dict[str, str]:
    """Build file stream options. Spark's default ``maxFileAge`` would skip files a week older than the newest."""
    has_limit = any(name.lower().endswith("pertrigger") for name in overrides)
    return {
        "maxFileAge": "36500d",
        **({} if has_limit else {"maxBytesPerTrigger": str(BATCH_BYTES)}),
        **overrides,
    }


def build_stream_glob(folder: str, names: Sequence[str]) -> str:
    """Build a glob matching ``names`` in a folder. File streams accept a glob or folder, not a file or list."""
    return f"{folder}/{{{','.join(names)}}}"


@dataclass(frozen=True)
class LineFolders:
    """A source of text files with one payload per line, in one folder per subscription under ``root``."""

    spark: SparkSession
    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, subscription: str) -> DataFrame:
        # By default, the text reader also treats a lone carriage return as a line terminator.
        reader = self.spark.readStream.option("lineSep", "\n")
        lines_df = reader.load(
            f"{self.root}/{subscription}", "text", **build_stream_options(self.options)
        )
        return lines_df.selectExpr(
            f"{literal(subscription)} AS subscription", "binary(value) AS payload"
        )


@dataclass(frozen=True)
class KafkaTopics:
    """A Kafka source with one topic per subscription. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, subscription: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            **self.options,
        }
        return kafka_to_deliveries(
            self.spark.readStream.load(
                format="kafka", subscribe=subscription, **options
            )
        )


def kafka_to_deliveries(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the delivery schema. ``message_id`` packs the partition above a 48-bit offset."""
    return kafka_df.selectExpr(
        "shiftleft(bigint(partition), 48) + offset AS message_id",
        "topic AS subscription",
        "timestamp AS publish_time",
        "string(key) AS ordering_key",
        "string(NULL) AS producer",
        "value AS payload",
    )
