"""Run multiple consumers in one Spark session, from a catalogue, launch configs or a catalogue refresh."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventsluice.catalogue import Catalogue
from eventsluice.functions.sql import literal, quote
from eventsluice.functions.times import UTC, day_of, is_zone
from eventsluice.operators.frames import create_config_df, summarize, union_all
from eventsluice.runtime import run_concurrently
from eventsluice.schema import default_subscription
from eventsluice.sinks.lake import Lake
from eventsluice.sources.messages import Source, is_multiplexed
from eventsluice.streaming.cohort import SharedStreamGroup
from eventsluice.streaming.consumer import Consumer, job_name

log = logging.getLogger(__name__)

# Maps each catalogue change type to the consumer's rollout status.
_ROLLOUT_STATUS = {
    "added": "new",
    "same": "same",
    "removed": "kept",
    "changed": "changed",
}


class ConsumersFailedError(RuntimeError):
    """One or more consumers failed at startup or while running. Raised after all others have finished."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(
            "; ".join(f"{label}: {error}" for label, error in sorted(failures.items()))
        )
        self.failures = failures


@dataclass(frozen=True)
class ConsumerFleet:
    """Runs labelled consumers concurrently, each with its own name and stream position.

    Consumers at the same position in a source share one scan and parse. If a consumer fails at startup or
    while running, the error is logged immediately, its position is preserved, and the others continue.
    """

    spark: SparkSession
    consumers: Mapping[str, Consumer]

    def run(self, every: str | None = None) -> ConsumerFleet:
        """Run until all queries terminate, then raise ``ConsumersFailedError`` if any consumer failed."""
        failures: dict[str, Exception] = {}
        active_queries: dict[SharedStreamGroup, StreamingQuery] = {}

        def record_failures(errors: Mapping[str, Exception]) -> None:
            failures.update(errors)
            for label, error in errors.items():
                log.error("the consumer %s has stopped: %s", label, error)

        def start_group(members: Mapping[str, Consumer]) -> None:
            group = SharedStreamGroup(members)
            try:
                active_queries[group] = group.start(every)
            except Exception as error:
                record_failures(dict.fromkeys(members, error))

        try:
            run_concurrently(
                self.spark,
                [
                    partial(start_group, members)
                    for members in self._by_position(record_failures)
                ],
            )
            while active_queries:
                for group in list(active_queries):
                    try:
                        if active_queries[group].awaitTermination(1):
                            del active_queries[group]
                    except StreamingQueryException as error:
                        del active_queries[group]
                        record_failures(
                            group.failures or dict.fromkeys(group.members, error)
                        )
                        if remaining := {
                            label: member
                            for label, member in group.members.items()
                            if label not in failures
                        }:
                            start_group(remaining)
        finally:
            for query in active_queries.values():
                query.stop()
        if failures:
            raise ConsumersFailedError(failures)
        return self

    def _by_position(
        self, on_failure: Callable[[Mapping[str, Exception]], None]
    ) -> list[dict[str, Consumer]]:
        """Group consumers by stream and position, reporting those that can't start to ``on_failure``."""

        def get_group_key(label: str, consumer: Consumer) -> tuple | None:
            try:
                position = consumer.position()
            except Exception as error:
                return on_failure({label: error})
            stream_key = id(consumer.source), (
                None if is_multiplexed(consumer.source) else consumer.subscription
            )
            return stream_key, None if position.at_beginning else position.checkpoint

        groups: dict[tuple, dict[str, Consumer]] = {}
        for label, group_key in zip(self.consumers, self._each(get_group_key)):
            if group_key:
                groups.setdefault(group_key, {})[label] = self.consumers[label]
        return list(groups.values())

    def counts(self) -> DataFrame:
        """Return the ``read``, ``loaded`` and ``rejected`` row counts per ``label``, computed from the tables."""
        labels = create_config_df(
            self.spark,
            [{"label": label} for label in self.consumers],
            "label string, loaded boolean",
        )
        written_df = union_all(
            [labels, *self._each(lambda label, consumer: consumer.written(label))]
        )
        return summarize(
            written_df,
            "label",
            read="count(loaded)",
            loaded="count_if(loaded)",
            rejected="count_if(NOT loaded)",
        )

    def daily_counts(self) -> DataFrame:
        """Count written rows, and null values in loaded rows, per schema key, verdict and day.

        The day is ``date`` for loaded rows and the UTC date of ``publish_time`` for rejects.
        """
        empty_df = create_config_df(
            self.spark, [], "schema_key string, verdict string, day date, nulls int"
        )
        written_df = union_all(
            [
                empty_df,
                *self._each(lambda label, consumer: _read_dated_outcomes(consumer)),
            ]
        )
        return summarize(
            written_df,
            "schema_key",
            "verdict",
            "day",
            row_count="count(*)",
            null_values="sum(nulls)",
        )

    def _each(self, action) -> list:
        return run_concurrently(
            self.spark, [partial(action, *item) for item in self.consumers.items()]
        )


def _read_dated_outcomes(consumer: Consumer) -> DataFrame:
    key = literal(consumer.schema.key)
    null_checks = ", ".join(f"{quote(name)} IS NULL" for name in consumer.schema.names)
    loaded_df = consumer.table.read().selectExpr(
        key, "'accepted'", "date", f"size(array_remove(array({null_checks}), false))"
    )
    return loaded_df.union(
        consumer.rejects.read().selectExpr(key, "verdict", day_of("publish_time"), "0")
    )


def catalogue_fleet(catalogue: Catalogue, source: Source, lake: Lake) -> ConsumerFleet:
    """Create one consumer per valid catalogue entry, labelled by schema key. Skipped entries are logged."""
    _log_rejected_entries(catalogue)
    return ConsumerFleet(
        lake.spark,
        {
            schema.key: Consumer(schema, source, lake)
            for schema in catalogue.subscribed()
        },
    )


def _log_rejected_entries(catalogue: Catalogue) -> None:
    unsubscribed = {
        schema.key: "its key names no subscription"
        for schema in catalogue
        if not schema.subscription
    }
    for key, reason in {**catalogue.refused, **unsubscribed}.items():
        log.warning("catalogue entry %r is refused: %s", key, reason)


@dataclass(frozen=True)
class LaunchConfig:
    """Launch options for one consumer; None selects the default."""

    launch_id: int
    schema_key: str
    subscription: str | None = None
    dataset: str | None = None
    target_table: str | None = None
    time_zone: str | None = None


class LaunchPlan:
    """Resolves defaults and validates launch configs. ``fleet`` holds the consumers of the valid ones."""

    def __init__(
        self,
        launches: Iterable[LaunchConfig],
        catalogue: Catalogue,
        source: Source,
        lake: Lake,
    ):
        self.decisions: list[dict] = []
        consumers, used_targets = {}, set()
        for launch in sorted(launches, key=lambda launch: launch.launch_id):
            key = launch.schema_key
            subscription = _flag_or_default(
                launch.subscription, default_subscription(key)
            )
            dataset = _flag_or_default(launch.dataset, lake.dataset)
            table = _flag_or_default(launch.target_table, key)
            zone = _flag_or_default(launch.time_zone, UTC)
            target = f"{dataset}.{table}"
            failure_conditions = {
                "no_schema": key not in catalogue,
                "no_source": subscription is None,
                "bad_zone": not is_zone(zone),
                "target_taken": target in used_targets,
            }
            status = next(
                (reason for reason, failed in failure_conditions.items() if failed),
                "ran",
            )
            if status == "ran":
                used_targets.add(target)
                consumer = Consumer(
                    catalogue[key], source, lake, subscription, dataset, table, zone
                )
                consumers[str(launch.launch_id)] = consumer
            else:
                log.warning("launch %s is refused: %s", launch.launch_id, status)
            self.decisions.append(
                {
                    "launch_id": launch.launch_id,
                    "job_name": job_name(key, lake.file_format),
                    "source": subscription,
                    "target": target,
                    "status": status,
                }
            )
        self.fleet = ConsumerFleet(lake.spark, consumers)

    def report(self) -> DataFrame:
        """Return each launch's status, with ``loaded`` and ``rejected`` row counts for those that ran."""
        columns = "launch_id bigint, job_name string, source string, target string, status string"
        counts = self.fleet.counts().selectExpr(
            "bigint(label) AS launch_id", "loaded", "rejected"
        )
        return create_config_df(self.fleet.spark, self.decisions, columns).join(
            counts, "launch_id", "left"
        )


def _flag_or_default(flag: str | None, default: str | None) -> str | None:
    return default if flag is None else flag


class Rollout:
    """Determines which consumers can run after a catalogue refresh and collects them in ``fleet``.

    A ``new`` key starts from the beginning of its subscription, and a ``same`` key resumes. A ``kept`` key
    is missing or invalid in the refreshed catalogue and resumes with its previous schema. A ``changed``
    key no longer matches its table and stays stopped, so its deliveries remain pending.
    """

    def __init__(
        self, current: Catalogue, refreshed: Catalogue, source: Source, lake: Lake
    ):
        _log_rejected_entries(refreshed)
        changes = current.changes_to(refreshed)
        self.statuses = {
            change.key: _ROLLOUT_STATUS[change.change] for change in changes
        }
        consumers = {
            change.key: Consumer(change.old or change.new, source, lake)
            for change in changes
        }
        for key in (
            key for key, status in self.statuses.items() if status == "changed"
        ):
            log.warning(
                "the consumer of %r stays stopped: its schema no longer matches its table",
                key,
            )
        self._everyone = ConsumerFleet(lake.spark, consumers)
        self.fleet = ConsumerFleet(
            lake.spark,
            {
                key: consumers[key]
                for key in consumers
                if self.statuses[key] != "changed"
            },
        )

    def report(self, deliveries: DataFrame) -> DataFrame:
        """Return each key's ``status``, ``loaded`` and ``rejected`` counts, and number of ``pending`` deliveries."""
        status_rows = [
            {
                "label": key,
                "status": self.statuses[key],
                "subscription": consumer.subscription,
            }
            for key, consumer in self._everyone.consumers.items()
        ]
        return (
            create_config_df(
                self.fleet.spark,
                status_rows,
                "label string, status string, subscription string",
            )
            .join(self._everyone.counts(), "label")
            .join(
                summarize(deliveries, "subscription", arrived="count(*)"),
                "subscription",
                "left",
            )
            .selectExpr(
                "label AS schema_key",
                "status",
                "loaded",
                "rejected",
                "coalesce(arrived, 0) - read AS pending",
            )
        )
