"""Write streams to tables, computing each micro-batch once and committing it exactly once."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventsluice.runtime import cached
from eventsluice.sinks.folder import Folder
from eventsluice.sinks.lake import checkpoint_path
from eventsluice.sinks.table import Batch, Table, UnsafeWriteError


class CheckpointMismatchError(UnsafeWriteError):
    """Raised when an output and its checkpoint are inconsistent, so starting would skip or duplicate rows."""


def start_batch_writer(
    stream_df: DataFrame,
    name: str,
    tables: Sequence[Table],
    write: Callable[[DataFrame, Batch], None],
    every: str | None = None,
    updates: bool = False,
    cache: bool = True,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write`` per micro-batch. ``write`` must forward the ``Batch`` to its tables.

    When Spark retries a failed batch, output ``tables`` that already committed it skip the write.
    ``checkpoint`` defaults to a path next to the first table, under ``name``. Set ``updates`` for streaming
    aggregations, where each batch contains the changed rows. Other streams can disable ``cache`` if
    their batches are read only once, or from shuffle output.
    """
    checkpoint = checkpoint or checkpoint_path(tables[0], name)
    validate_checkpoint(name, tables, checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if cache else nullcontext():
            write(batch_df, Batch(name, batch_id))

    return start_foreach_batch(stream_df, name, checkpoint, write_batch, every, updates)


def validate_checkpoint(name: str, tables: Sequence[Table], checkpoint: str) -> None:
    """Create any missing output tables, and raise if they are inconsistent with the writer's checkpoint."""
    checkpoint_folder = Folder(tables[0].spark, checkpoint)
    last_batch_id = max(table.create().last_batch(name) for table in tables)
    if last_batch_id >= 0 and not checkpoint_folder.exists(f"offsets/{last_batch_id}"):
        raise CheckpointMismatchError(
            f"{tables[0].path} holds batch {last_batch_id} of {name}, which {checkpoint} doesn't know"
        )
    if tables[0].last_batch(name) < 0 and checkpoint_folder.list("commits"):
        raise CheckpointMismatchError(
            f"{tables[0].path} lacks the batches that {checkpoint} has marked as written"
        )


def start_foreach_batch(
    stream_df: DataFrame,
    name: str,
    checkpoint: str,
    write: Callable[[DataFrame, int], None],
    every: str | None = None,
    updates: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``write`` with each micro-batch and its batch ID."""
    writer = _build_stream_writer(stream_df, name, checkpoint, every).foreachBatch(
        write
    )
    return writer.start(outputMode="update" if updates else "append")


def start_sink(
    stream_df: DataFrame,
    name: str,
    checkpoint: str,
    sink_options: Mapping[str, object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes to a built-in Spark sink, passing ``sink_options`` to ``DataStreamWriter.start``."""
    spark = stream_df.sparkSession
    # With a fresh checkpoint, a file sink would treat new batches as already committed and silently drop them.
    if "path" in sink_options and Folder(spark, sink_options["path"]).list(
        "_spark_metadata"
    ):
        if not Folder(spark, checkpoint).list("offsets"):
            raise CheckpointMismatchError(
                f"{sink_options['path']} holds batches that {checkpoint} doesn't know"
            )
    return _build_stream_writer(stream_df, name, checkpoint, every).start(
        **sink_options
    )


def _build_stream_writer(
    stream_df: DataFrame, name: str, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Build a writer with its trigger and checkpoint. A hash suffix keeps query names unique within a session."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.queryName(
            f"{name} [{zlib.crc32(checkpoint.encode()):08x}]"
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
