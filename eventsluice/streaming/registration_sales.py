"""Join the registration and sale streams to find the sales that follow a user's registration."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventsluice.functions.times import MICROS_PER_HOUR, micros_between
from eventsluice.operators.frames import prefilter_by_keys, null_safe_anti_join
from eventsluice.operators.gate import classify
from eventsluice.operators.merge import get_distinct_dates
from eventsluice.runtime import cached, run_concurrently
from eventsluice.shipped import REGISTRATION_V1, SALE_COMPLETE_V1
from eventsluice.sinks.lake import Lake
from eventsluice.sinks.table import Batch
from eventsluice.streaming.batches import start_batch_writer


class RegistrationSales:
    """Joins each accepted registration to accepted sales with the same ordering key in the next 24 hours.

    Spark's stream-stream outer join requires a watermark, which would drop late events. Instead, past events
    are stored in a date-partitioned table, and each batch shuffles only potential matches and duplicates.
    """

    def __init__(self, lake: Lake, name: str = "registration_sales"):
        self.matches = lake.table(
            name,
            "registration_id bigint, sale_id bigint, ordering_key string, registered_at timestamp, "
            "sold_at timestamp, transaction_id string, column_1 double",
        )
        self.seen = lake.table(
            name,
            "is_sale boolean, message_id bigint, ordering_key string, event_timestamp timestamp, "
            "transaction_id string, column_1 double, date date",
            role="seen",
            partition_by="date",
        )

    def start(
        self, registrations: DataFrame, sales: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        common_columns = ("message_id", "ordering_key", "row.event_timestamp")
        sale_events = (
            classify(sales.filter("ordering_key IS NOT NULL"), SALE_COMPLETE_V1)
            .filter("verdict = 'accepted'")
            .selectExpr(
                "true AS is_sale",
                *common_columns,
                "row.transaction_id",
                "row.column_1",
                "row.date",
            )
        )
        registration_events = (
            classify(registrations, REGISTRATION_V1)
            .filter("verdict = 'accepted'")
            .selectExpr("false AS is_sale", *common_columns, "row.date")
        )
        events = sale_events.unionByName(registration_events, allowMissingColumns=True)
        return start_batch_writer(
            events,
            "registration-sales",
            [self.matches, self.seen],
            self.write_batch,
            every,
        )

    def write_batch(self, events: DataFrame, batch: Batch) -> None:
        """Write matches before marking events as seen, so a retried batch produces the same matches."""
        if self.seen.holds(batch):
            return
        with ExitStack() as stack:
            seen_events = self.seen.read([])
            if self.seen.folders():
                seen_events = stack.enter_context(cached(self.related(events)))
            new_events = stack.enter_context(
                cached(
                    null_safe_anti_join(
                        events.distinct(), seen_events, ["is_sale", "message_id"]
                    )
                )
            )
            new_matches = join_registrations_to_sales(
                new_events, seen_events.union(new_events)
            ).union(join_registrations_to_sales(seen_events, new_events))
            _, staged = run_concurrently(
                events.sparkSession,
                [
                    lambda: self.matches.append(new_matches, batch),
                    lambda: self.seen.stage(self.seen.arrange(new_events)),
                ],
            )
            self.seen.publish(staged, batch=batch)

    def related(self, events: DataFrame) -> DataFrame:
        """Return stored events that duplicate ``events`` or could match them by event type, key and date.

        May include false positives. A hot user's new sale fetches their registrations, but not their earlier sales.
        """
        candidate_dates = events.selectExpr(
            "explode(array(date - 1, date, date + 1)) AS date"
        )
        dedup_key = "xxhash64(0, is_sale, ordering_key, message_id)"
        match_keys = (
            f"xxhash64(1, NOT is_sale, ordering_key, {day})"
            for day in ("date", "date + IF(is_sale, -1, 1)")
        )
        lookup_keys = events.selectExpr(
            f"explode(array({dedup_key}, {', '.join(match_keys)})) AS handle"
        )
        candidates = self.seen.read(get_distinct_dates(candidate_dates)).selectExpr(
            "*",
            f"explode(array({dedup_key}, xxhash64(1, is_sale, ordering_key, date))) AS handle",
        )
        return (
            prefilter_by_keys(candidates, lookup_keys, ["handle"])
            .drop("handle")
            .distinct()
        )

    def read(self) -> DataFrame:
        """Return all matches, plus one row with null sale columns for each unmatched registration."""
        matches = self.matches.read()
        registrations = _select_registrations(self.seen.read()).drop("date")
        unmatched = null_safe_anti_join(registrations, matches, ["registration_id"])
        return matches.unionByName(unmatched, allowMissingColumns=True)


def _select_registrations(events: DataFrame) -> DataFrame:
    return events.filter("NOT is_sale").selectExpr(
        "message_id AS registration_id",
        "ordering_key",
        "event_timestamp AS registered_at",
        "date",
    )


def join_registrations_to_sales(
    left_events: DataFrame, right_events: DataFrame
) -> DataFrame:
    """Join the registrations in ``left_events`` to the sales in ``right_events``.

    Including the date in the join key splits a hot user by day, and adaptive query execution splits any
    partition that is still skewed.
    """
    registrations = _select_registrations(left_events).selectExpr(
        "* EXCEPT (date)", "explode(array(date, date + 1)) AS date"
    )
    elapsed_micros = micros_between("registered_at", "event_timestamp")
    return (
        right_events.filter("is_sale")
        .join(registrations, ["ordering_key", "date"])
        .filter(f"{elapsed_micros} >= 0 AND {elapsed_micros} < {24 * MICROS_PER_HOUR}")
        .selectExpr(
            "registration_id",
            "message_id AS sale_id",
            "ordering_key",
            "registered_at",
            "event_timestamp AS sold_at",
            "transaction_id",
            "column_1",
        )
    )
