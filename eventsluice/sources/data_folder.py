"""Input for the built-in plans: a folder of Parquet tables with conventional names."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventsluice.catalogue import Catalogue
from eventsluice.runtime import collect_settings, apply_default_conf
from eventsluice.shipped import REGISTRATION_V1, SALE_COMPLETE_V1
from eventsluice.sinks.folder import Folder
from eventsluice.sources.messages import (
    GLOB_CHARACTERS,
    DeliveryFiles,
    build_stream_glob,
)

ARCHIVE_COLUMNS = "file_id bigint, exported_at timestamp, content binary"
CATALOGUE_COLUMNS = "schema_key string, field_list array<struct<name: string, type: string, mode: string>>"
DEAD_LETTER_COLUMNS = "message_id bigint, subscription string, publish_time timestamp, replay_of bigint, attempts int, payload binary"
LAUNCH_COLUMNS = "launch_id bigint, schema_key string, subscription string, dataset string, target_table string, time_zone string"

# Spark's minimum file split size is 4 MB, but parsing far less compressed data is enough to keep a core busy.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


@dataclass(frozen=True)
class DataFolder:
    """Reads the tables listed in the README, each a file or folder at ``<path>/<name>.parquet``.

    Message tables too small to yield one file split per core are repartitioned to parallelize parsing.
    Jobs that do no parsing, or that shuffle before parsing, should pass ``spread=False``.
    """

    spark: SparkSession
    path: str

    def __post_init__(self):
        if re.search(GLOB_CHARACTERS, str(self.path)):
            raise ValueError(
                f"Spark would stream the files of {self.path!r} twice; use a path without glob characters"
            )
        apply_default_conf(self.spark)

    def sales(self, spread: bool = True) -> DeliveryFiles:
        return self._deliveries(["sale_messages"], spread, dedicated=True)

    def registrations(self, spread: bool = True) -> DeliveryFiles:
        return self._deliveries(["registration_messages"], spread, dedicated=True)

    def others(self, spread: bool = True) -> DeliveryFiles:
        return self._deliveries(["other_messages"], spread)

    def messages(self, spread: bool = True) -> DeliveryFiles:
        """Return a source with the deliveries of all subscriptions."""
        return self._deliveries(
            ["sale_messages", "registration_messages", "other_messages"], spread
        )

    def dead_letters(self) -> DataFrame:
        return self._read("dead_letters", DEAD_LETTER_COLUMNS)

    def sale_archive(self, streaming: bool = False) -> DataFrame:
        if streaming:
            pattern = build_stream_glob(self.path, ["sale_archive.parquet"])
            files_df = self.spark.readStream.load(pattern, "parquet", ARCHIVE_COLUMNS)
        else:
            files_df = self._read("sale_archive", ARCHIVE_COLUMNS)
        num_partitions = self._tasks("sale_archive")
        return files_df.repartition(num_partitions) if num_partitions else files_df

    def stored_sales(self) -> DataFrame:
        return self._read("stored_sales", SALE_COMPLETE_V1.struct)

    def stored_registrations(self) -> DataFrame:
        return self._read("stored_registrations", REGISTRATION_V1.struct)

    def catalogue(self) -> Catalogue:
        return Catalogue.from_table(self._read("schema_catalogue", CATALOGUE_COLUMNS))

    def refreshed_catalogue(self) -> Catalogue:
        return Catalogue.from_table(self._read("catalogue_refresh", CATALOGUE_COLUMNS))

    def launches(self) -> list[dict]:
        return collect_settings(self._read("consumer_launches", LAUNCH_COLUMNS))

    def _deliveries(
        self, table_names: list[str], spread: bool, dedicated: bool = False
    ) -> DeliveryFiles:
        num_partitions = self._tasks(*table_names) if spread else None
        file_names = [f"{name}.parquet" for name in table_names]
        return DeliveryFiles(
            self.spark,
            self.path,
            names=file_names,
            dedicated=dedicated,
            tasks=num_partitions,
        )

    def _read(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.load(
            f"{self.path}/{table_name}.parquet", "parquet", schema
        )

    def _tasks(self, *table_names: str) -> int | None:
        """Return the target partition count, or None if the tables' file splits give enough parallelism."""
        folder = Folder(self.spark, self.path)
        total_bytes = sum(folder.size(f"{name}.parquet") for name in table_names)
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            total_bytes // _MIN_BYTES_PER_TASK,
        )
        return (
            num_partitions
            if num_partitions > 1 + total_bytes // _MIN_SPLIT_BYTES
            else None
        )
