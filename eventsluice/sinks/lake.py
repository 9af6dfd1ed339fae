"""Resolve ``dataset.table`` names to tables under a common root folder."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from eventsluice.functions.sql import quote
from eventsluice.runtime import new_scratch_path
from eventsluice.schema import EventSchema
from eventsluice.sinks.folder import Folder
from eventsluice.sinks.table import Table

DEFAULT_DATASET = "lake"


@dataclass(frozen=True)
class Lake:
    """A dataset under a root path shared by the whole cluster, such as an HDFS folder or a bucket.

    The table ``sales`` is stored at ``<root>/<dataset>/sales``. Its auxiliary data is stored in sibling
    folders such as ``sales.rejects`` and ``sales.checkpoints``.
    """

    spark: SparkSession
    root: str
    dataset: str = DEFAULT_DATASET
    file_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return an empty lake in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def in_dataset(self, dataset: str) -> Lake:
        return replace(self, dataset=dataset)

    def path(self, name: str, role: str | None = None) -> str:
        suffix = f".{role}" if role else ""
        return f"{self.root.rstrip('/')}/{_escape_folder_name(self.dataset)}/{_escape_folder_name(name)}{suffix}"

    def events(self, schema: EventSchema, name: str | None = None) -> Table:
        """Return the typed table for a schema, partitioned by ``date``. ``name`` defaults to the schema key."""
        return self.table(
            schema.key if name is None else name, schema.struct, partition_by="date"
        )

    def table(
        self,
        name: str,
        columns: StructType | str,
        role: str | None = None,
        partition_by: str | None = None,
    ) -> Table:
        """Return a table with the given columns. ``role`` selects an auxiliary table, such as its rejects."""
        schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        return Table(
            self.spark, self.path(name, role), schema, partition_by, self.file_format
        )

    def register_views(self) -> None:
        """Register the current snapshot of each table in the dataset as a temp view named after its folder."""
        dataset_folder = Folder(
            self.spark, f"{self.root.rstrip('/')}/{_escape_folder_name(self.dataset)}"
        )
        for name in dataset_folder.list():
            if table := Table.find(self.spark, f"{dataset_folder.path}/{name}"):
                table.read().createOrReplaceTempView(quote(name))


def checkpoint_path(table: Table, writer_name: str) -> str:
    """Return the checkpoint location for a stream that writes to ``table``."""
    return f"{table.path}.checkpoints/{_escape_folder_name(writer_name)}"


def _escape_folder_name(name: str) -> str:
    """Hex-escape characters that are special in paths, since names come from catalogues and CLI flags."""
    return (
        re.sub(r"[^A-Za-z0-9_-]|^_", lambda match: f"~{ord(match[0]):x}~", name) or "~"
    )
