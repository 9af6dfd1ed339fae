"""Backfill a typed table from archive files, recording each row's source file and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventsluice.functions.sql import quote
from eventsluice.operators.gate import classify, select_output_columns, rejected
from eventsluice.operators.loading import append_outcomes, repartition_outcomes
from eventsluice.runtime import cached
from eventsluice.schema import EventSchema
from eventsluice.sinks.lake import Lake
from eventsluice.sinks.table import ORIGIN, Batch, origin
from eventsluice.sources.archive import split_archive_lines, stream_archive_folder
from eventsluice.streaming.batches import start_batch_writer


class Backfill:
    """A batch load run as an ``availableNow`` stream, so that the checkpoint tracks processed files.

    ``files`` is a stream of input for ``split_archive_lines``. Rows go to the same table a consumer writes to.
    """

    def __init__(
        self,
        files: DataFrame,
        schema: EventSchema,
        lake: Lake,
        table_name: str | None = None,
    ):
        name = schema.key if table_name is None else table_name
        self._files, self._schema = files, schema
        self.table = lake.events(schema, name)
        empty_outcomes_df = self._outcomes(lake.spark.createDataFrame([], files.schema))
        self.rejects = lake.table(
            name, rejected(empty_outcomes_df).schema, role="backfill_rejects"
        )

    @classmethod
    def of_folder(
        cls,
        folder: str,
        schema: EventSchema,
        lake: Lake,
        table_name: str | None = None,
        **options: str,
    ) -> Backfill:
        """Create a backfill from a folder of line-delimited files, each identified by its path."""
        return cls(
            stream_archive_folder(lake.spark, folder, **options),
            schema,
            lake,
            table_name,
        )

    def run(self) -> Backfill:
        """Load all files not processed by a previous run."""
        output_tables = [self.table, self.rejects]
        start_batch_writer(
            self._files, "backfill", output_tables, self.write_batch, cache=False
        ).awaitTermination()
        return self

    def write_batch(self, files: DataFrame, batch: Batch) -> None:
        with cached(self._outcomes(files)) as outcomes_df:
            append_outcomes(
                outcomes_df,
                self.table,
                self.rejects,
                batch,
                (origin("file", "file_id", "line_no"),),
            )

    def _outcomes(self, files: DataFrame) -> DataFrame:
        return repartition_outcomes(
            select_output_columns(classify(split_archive_lines(files), self._schema))
        )

    def trace(self) -> DataFrame:
        """Return each backfilled line's lineage: ``file_id``, ``line_no``, ``verdict`` and, if accepted, ``row``."""
        rejected_df = self.rejects.read().select("file_id", "line_no", "verdict")
        backfilled_df = self.table.read(with_origin=True).filter(
            f"{ORIGIN}.kind = 'file'"
        )
        accepted_df = backfilled_df.selectExpr(
            f"cast({ORIGIN}.id AS {rejected_df.schema['file_id'].dataType.simpleString()}) AS file_id",
            f"{ORIGIN}.part AS line_no",
            "'accepted' AS verdict",
            f"struct({', '.join(map(quote, self.table.schema.names))}) AS row",
        )
        return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
