"""Read a mixed stream once and route each event to a table based on its name and version."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventsluice.catalogue import Catalogue
from eventsluice.operators.frames import summarize
from eventsluice.operators.gate import rejected
from eventsluice.operators.loading import append_per_schema, cache_by_schema
from eventsluice.operators.pairs import classify_by_envelope
from eventsluice.operators.tasks import limit_task_size
from eventsluice.runtime import run_concurrently
from eventsluice.sinks.lake import Lake
from eventsluice.sinks.table import Batch
from eventsluice.streaming.batches import start_batch_writer

_ROUTE_COLUMNS = ("subscription", "schema_key", "verdict")


class Router:
    """Writes each delivery to exactly one destination: the typed table for its schema key, or ``rejects``."""

    def __init__(
        self,
        deliveries: DataFrame,
        catalogue: Catalogue,
        lake: Lake,
        name: str = "router",
    ):
        self.name = name
        self._deliveries = deliveries
        self._catalogue = catalogue
        classified = self._classify(deliveries)
        self.tables = {schema: lake.events(schema) for schema in catalogue}
        self.rejects = lake.table(name, rejected(classified).schema, role="rejects")
        self._tally = lake.table(name, _tally(classified).schema, role="tally")

    def start(self, every: str | None = None) -> StreamingQuery:
        outputs = [self.rejects, self._tally, *self.tables.values()]
        return start_batch_writer(
            self._deliveries, self.name, outputs, self.write_batch, every, cache=False
        )

    def write_batch(self, deliveries: DataFrame, batch: Batch) -> None:
        with cache_by_schema(self._classify(limit_task_size(deliveries))) as classified:
            run_concurrently(
                classified.sparkSession,
                [
                    partial(
                        append_per_schema,
                        classified.filter("verdict = 'accepted'"),
                        self.tables,
                        batch,
                    ),
                    partial(self.rejects.append, rejected(classified), batch),
                    partial(self._tally.append, _tally(classified), batch),
                ],
            )

    def _classify(self, deliveries: DataFrame) -> DataFrame:
        return classify_by_envelope(deliveries, self._catalogue).selectExpr(
            "* EXCEPT (payload)", "IF(verdict = 'accepted', NULL, payload) AS payload"
        )

    def routes(self) -> DataFrame:
        """Return the number of ``deliveries`` written per subscription, schema key and verdict."""
        return summarize(
            self._tally.read(), *_ROUTE_COLUMNS, deliveries="sum(deliveries)"
        )


def _tally(classified: DataFrame) -> DataFrame:
    return summarize(classified, *_ROUTE_COLUMNS, deliveries="count(*)")
