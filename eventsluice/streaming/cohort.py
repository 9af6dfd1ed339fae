"""Run consumers with the same source and offsets as a single query that scans and parses the input once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventsluice.operators.pairs import filter_by_subscriptions
from eventsluice.operators.payloads import parse_payloads
from eventsluice.operators.tasks import limit_task_size
from eventsluice.runtime import cached, run_concurrently
from eventsluice.sinks.table import Batch
from eventsluice.sources.messages import is_multiplexed
from eventsluice.streaming.batches import start_foreach_batch
from eventsluice.streaming.consumer import Consumer
from eventsluice.streaming.positions import get_shared_checkpoint


class SharedStreamGroup:
    """A group of consumers that share one streaming query.

    If one consumer fails to write a batch, the others still write it. The query then fails, with the
    errors recorded in ``failures`` by consumer label.
    """

    def __init__(self, members: Mapping[str, Consumer]):
        self.members = members
        self.failures: dict[str, Exception] = {}

    def start(self, every: str | None = None) -> StreamingQuery:
        first, *others = consumers = list(self.members.values())
        if not others:
            return first.start(every)
        if is_multiplexed(first.source):
            subscriptions = sorted({consumer.subscription for consumer in consumers})
            stream_df = filter_by_subscriptions(first.source.stream(), subscriptions)
        else:
            stream_df = first.source.stream(first.subscription)
        checkpoint = get_shared_checkpoint(
            [consumer.position() for consumer in consumers]
        )
        return start_foreach_batch(
            stream_df,
            f"{first.name} and {len(others)} more",
            checkpoint,
            self._write,
            every,
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = limit_task_size(batch_df)
        if "subscription" in batch_df.columns:
            # Sort by subscription so each consumer can skip other subscriptions' data when scanning the cache.
            batch_df = batch_df.sortWithinPartitions("subscription")
        with cached(parse_payloads(batch_df)) as parsed_df:
            run_concurrently(
                parsed_df.sparkSession,
                [
                    partial(self._hand_to, label, parsed_df, batch_id)
                    for label in self.members
                ],
            )
        if self.failures:
            raise RuntimeError(
                f"batch {batch_id} was not written by {', '.join(self.failures)}"
            )

    def _hand_to(self, label: str, parsed_df: DataFrame, batch_id: int) -> None:
        consumer = self.members[label]
        consumer_df = (
            filter_by_subscriptions(parsed_df, [consumer.subscription])
            if is_multiplexed(consumer.source)
            else parsed_df
        )
        try:
            # Cache while task sizes are still bounded: shuffling by date sends all rejects to one partition,
            # which is split based only on its compressed size.
            with cached(consumer.outcomes_of(consumer_df)) as outcomes_df:
                consumer.write_batch(
                    outcomes_df, Batch(consumer.name, batch_id), arranged=False
                )
        except Exception as error:
            self.failures[label] = error
