"""A file-based table with atomic commits: data is staged first, then published in a manifest.

Spark's plain file writers can't append exactly once from ``foreachBatch`` or overwrite partitions
atomically. Each write therefore goes to new folders and is then committed by publishing a small JSON
manifest that lists them::

    <table>/data/load-id=<id>/date=<day>/part-*.parquet
    <table>/listings/<version>.json

An append reads only the latest manifest and writes a new one, regardless of the table's history. A
replacement also records the removed folders, or a snapshot of the retained folders if there are fewer;
readers replay manifests only from the latest snapshot. Readers never see uncommitted writes. Replaced
folders stay on disk for in-flight readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventsluice.functions.sql import literal, quote, struct
from eventsluice.sinks.folder import Folder

# Optional row-level lineage struct, stored alongside the declared columns.
# It is only read on request, and its name cannot collide with an event field.
ORIGIN_NAME = "@origin"
ORIGIN = quote(ORIGIN_NAME)
_ORIGIN_TYPE = (
    StructType()
    .add("kind", StringType())
    .add("id", StringType())
    .add("part", LongType())
)


def origin(kind: str, identifier: str, part: str = "NULL") -> str:
    """Build the SQL for the ``ORIGIN`` column, e.g. line ``part`` of the ``file`` with the given identifier."""
    return f"{struct(kind=literal(kind), id=f'string({identifier})', part=f'bigint({part})')} AS {ORIGIN}"


class UnsafeWriteError(RuntimeError):
    """Raised when a write would lose, hide or corrupt rows. The table is left unchanged."""


class SchemaMismatchError(UnsafeWriteError):
    """Raised when the DataFrame schema or the declared schema does not match the table's."""


class Batch(NamedTuple):
    """Identifies a micro-batch by writer and number. A table commits each batch at most once."""

    writer: str
    number: int


class Table:
    """A table at ``path`` with a fixed schema, optionally partitioned by one non-null date column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self._folder = Folder(spark, path)
        self._known = (0, {"layout": self._layout(), "batches": {}})
        self._current: tuple[int, list[str]] = (0, [])

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Table | None:
        """Open the table at ``path`` using its stored layout, or return None if it does not exist."""
        folder = Folder(spark, path)
        if not folder.exists(_manifest_name(1)):
            return None
        layout = json.loads(folder.read_text(_manifest_name(1)))["layout"]
        schema = StructType.fromDDL(", ".join(layout["columns"]))
        return cls(spark, path, schema, layout["partition_by"], layout["format"])

    @property
    def path(self) -> str:
        return self._folder.path

    def create(self) -> Table:
        """Create the table if it does not exist. Raise if an existing table has a different layout."""
        if self._listing()[0] == 0:
            existing_entries = set(self._folder.list()) - {"listings"}
            if "_spark_metadata" in existing_entries:
                raise UnsafeWriteError(
                    f"{self.path} belongs to a streaming file sink, whose readers would miss the rows"
                )
            if existing_entries and self._listing()[0] == 0:
                raise UnsafeWriteError(
                    f"{self.path} already holds files that aren't a table"
                )
            self.publish([])
        return self

    def folders(self, days: Iterable | None = None) -> list[str]:
        """Return the table's active folders (or individual files), optionally filtered to the given days."""
        folders = self._catch_up()
        if days is None:
            return list(folders)
        partition_values = set(map(str, days))
        return [
            folder
            for folder in folders
            if get_partition_value(folder) in partition_values
        ]

    def last_batch(self, writer: str) -> int:
        """Return the writer's latest committed batch number, or -1 if there is none."""
        return self._listing()[1]["batches"].get(writer, -1)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.last_batch(batch.writer)

    def read(
        self, days: Iterable | None = None, with_origin: bool = False
    ) -> DataFrame:
        """Read the current snapshot. Passing ``days`` prunes other partitions before files are listed.

        ``with_origin`` adds the ``ORIGIN`` column, which is null for rows loaded without one.
        """
        return self.scan(self.folders(days), with_origin)

    def scan(self, folders: Collection[str], with_origin: bool = False) -> DataFrame:
        """Read the given folders, whether or not they have been committed."""
        schema = StructType(list(self.schema))
        if with_origin:
            schema.add(ORIGIN_NAME, _ORIGIN_TYPE)
        if not folders:
            return self._no_rows(schema)
        df = self._load(
            self.spark.read.format(self.file_format).schema(schema), folders
        )
        return df.selectExpr(*map(quote, schema.names))

    def files(self, folders: Collection[str]) -> DataFrame:
        """Return the ``folder``, ``day`` and ``length`` in bytes of each data file in the given folders."""
        if not folders:
            return self._no_rows(
                StructType.fromDDL("folder string, day date, length bigint")
            )
        files_df = self._load(self.spark.read.format("binaryFile"), folders)
        return files_df.selectExpr(
            "regexp_extract(path, '.*/(load-id=.*)/', 1) AS folder",
            "try_cast(substring_index(folder, '=', -1) AS date) AS day",
            "length",
        )

    def append(
        self, df: DataFrame, batch: Batch | None = None, arranged: bool = False
    ) -> None:
        """Append rows, creating the table if it does not exist. Existing rows are not modified."""
        self.replace([], df, batch, arranged)

    def replace(
        self,
        folders: Collection[str],
        df: DataFrame,
        batch: Batch | None = None,
        arranged: bool = False,
    ) -> None:
        """Atomically replace the given folders with ``df``, preserving concurrent appends.

        Unless ``arranged`` is set, the data is first rebalanced by the partition column, so a small
        partition is written as one file and a large one is split across several tasks.
        """
        if not self.holds(batch):
            self.publish(
                self.stage(df if arranged else self.arrange(df)), folders, batch
            )

    def arrange(self, df: DataFrame) -> DataFrame:
        return (
            df.hint("rebalance", self.partition_by)
            if self.partition_by
            else df.hint("rebalance")
        )

    def stage(self, df: DataFrame, **options: object) -> list[str]:
        """Write ``df`` without repartitioning or committing it, and return the staged folders."""
        self.create()
        columns = _column_definitions(
            field for field in df.schema if field.name != ORIGIN_NAME
        )
        if columns != _column_definitions(self.schema):
            raise SchemaMismatchError(
                f"{self.path} has the columns {_column_definitions(self.schema)}, not {columns}"
            )
        # The "x" prefix stops Spark from inferring a numeric type for the id.
        load_dir = f"load-id=x{uuid.uuid4().hex}"
        df.write.save(
            f"{self.path}/data/{load_dir}",
            self.file_format,
            partitionBy=self.partition_by,
            **options,
        )
        return self._folders_of(load_dir)

    def publish(
        self,
        added: list[str],
        removed: Collection[str] = (),
        batch: Batch | None = None,
    ) -> None:
        """Commit staged folders in place of ``removed`` ones, retrying if a concurrent writer commits first."""
        removed = set(removed)
        while True:
            version, manifest = self._listing()
            if batch and batch.number <= manifest["batches"].get(batch.writer, -1):
                return
            new_manifest = {
                "layout": manifest["layout"],
                "batches": manifest["batches"]
                | ({batch.writer: batch.number} if batch else {}),
                "added": added,
            }
            if removed:
                current = self.folders()
                if not removed.issubset(current):
                    raise UnsafeWriteError(
                        f"another job has replaced the same rows of {self.path}; run again"
                    )
                retained = [folder for folder in current if folder not in removed]
                new_manifest |= (
                    {"folders": retained}
                    if len(retained) <= len(removed)
                    else {"removed": sorted(removed)}
                )
            if self._folder.create_text(
                _manifest_name(version + 1), json.dumps(new_manifest)
            ):
                self._known = (version + 1, new_manifest)
                return

    def unlisted_folders(self) -> list[str]:
        """Return the paths of replaced, abandoned or in-progress writes, for use by a retention policy."""
        stored = {
            folder
            for load_dir in self._folder.list("data")
            for folder in self._folders_of(load_dir) or [load_dir]
        }
        referenced = set(map(folder_of, self.folders()))
        return [f"{self.path}/data/{folder}" for folder in sorted(stored - referenced)]

    def _catch_up(self) -> list[str]:
        """Replay the manifests committed since the cached version and return the active folders."""
        (cached_version, folders), latest_version, manifests = (
            self._current,
            self._listing()[0],
            [],
        )
        for version in range(latest_version, cached_version, -1):
            manifests.append(
                json.loads(self._folder.read_text(_manifest_name(version)))
            )
            if "folders" in manifests[-1]:
                folders = manifests[-1]["folders"]
                break
        added = [
            folder
            for manifest in reversed(manifests)
            for folder in manifest.get("added", ())
        ]
        removed = {
            folder for manifest in manifests for folder in manifest.get("removed", ())
        }
        folders = [folder for folder in folders + added if folder not in removed]
        self._current = (latest_version, folders)
        return folders

    def _folders_of(self, load_dir: str) -> list[str]:
        if not self.partition_by:
            return [load_dir]
        names = self._folder.list(f"data/{load_dir}")
        return [
            f"{load_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _load(self, reader, folders: Collection[str]) -> DataFrame:
        return reader.load(
            [f"{self.path}/data/{folder}" for folder in folders],
            basePath=f"{self.path}/data",
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        """Return an empty DataFrame. ``LIMIT 0`` lets the optimizer eliminate joins against it."""
        null_columns = (
            f"cast(NULL AS {field.dataType.simpleString()}) AS {quote(field.name)}"
            for field in schema
        )
        return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")

    def _layout(self) -> dict:
        return {
            "columns": _column_definitions(self.schema),
            "partition_by": self.partition_by,
            "format": self.file_format,
        }

    def _listing(self) -> tuple[int, dict]:
        """Return the latest version and its manifest. Versions are contiguous, which allows exponential search."""
        cached_version, manifest = self._known
        latest_version, step = cached_version, 1
        while step:
            if self._folder.exists(_manifest_name(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version > cached_version:
            manifest = json.loads(
                self._folder.read_text(_manifest_name(latest_version))
            )
            if manifest["layout"] != self._layout():
                raise SchemaMismatchError(
                    f"{self.path} is laid out as {manifest['layout']}, not {self._layout()}"
                )
            self._known = (latest_version, manifest)
        return latest_version, manifest


def get_partition_value(folder: str) -> str:
    """Return a folder's partition value, or an empty string if the table is unpartitioned."""
    return folder.partition("/")[2].partition("=")[2].partition("/")[0]


def folder_of(name: str) -> str:
    """Return the folder for a manifest entry: the entry itself, or its parent if it is a file."""
    return name.partition("/part-")[0]


def _manifest_name(version: int) -> str:
    return f"listings/{version:012d}.json"


def _column_definitions(fields: Iterable[StructField]) -> list[str]:
    return [f"{quote(field.name)} {field.dataType.simpleString()}" for field in fields]
