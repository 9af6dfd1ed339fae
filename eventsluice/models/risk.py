"""Estimate the probability that a message is rejected, using only broker metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventsluice.operators.frames import summarize
from eventsluice.operators.gate import classify
from eventsluice.runtime import materialize
from eventsluice.schema import EventSchema

# Smoothing pseudo-counts: the weight, in messages, given to the parent level's estimate.
_PRODUCER_PRIOR = 8
_LENGTH_PRIOR = 25


def label_messages(deliveries: DataFrame, schema: EventSchema) -> DataFrame:
    """Return one row per message of a subscription, with its features and the ``rejected`` label."""
    # Truncated, wrapped and padded payloads stand out by length. Bucket short lengths exactly, then in 10% steps.
    payload_length = "length(payload)"
    length_band = f"coalesce(IF({payload_length} < 512, {payload_length}, 512 + int(log(1.1D, {payload_length} / 512))), -1)"
    return (
        classify(deliveries, schema)
        .selectExpr(
            "message_id",
            "publish_time",
            "producer",
            f"{length_band} AS length_band",
            "verdict != 'accepted' AS rejected",
        )
        .distinct()
    )


@dataclass(frozen=True)
class RejectRiskModel:
    """Rejection rates at three levels (overall, producer, payload length), each smoothed towards its parent."""

    overall: float
    producers: DataFrame
    lengths: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> RejectRiskModel:
        """Fit the model on the output of ``label_messages``. With empty input, every risk is 0.5."""
        length_counts = materialize(
            summarize(
                labelled,
                "producer",
                "length_band",
                seen="count(*)",
                failed="count_if(rejected)",
            )
        )
        producer_counts = summarize(
            length_counts, "producer", seen="sum(seen)", failed="sum(failed)"
        )
        (overall_rate,) = summarize(
            length_counts, overall="coalesce(sum(failed) / sum(seen), 0.5D)"
        ).first()
        return cls(overall_rate, producer_counts, length_counts)

    def score(self, messages: DataFrame) -> DataFrame:
        """Add a ``risk`` column. A null producer is its own category; unseen values fall back to the parent level."""
        producer_rate = _smoothed_rate(
            "producers", f"{self.overall!r}D", _PRODUCER_PRIOR
        )
        length_join_condition = "messages.producer <=> lengths.producer AND messages.length_band = lengths.length_band"
        return (
            messages.alias("messages")
            .join(
                self.producers.alias("producers"),
                expr("messages.producer <=> producers.producer"),
                "left",
            )
            .join(self.lengths.alias("lengths"), expr(length_join_condition), "left")
            .selectExpr(
                "messages.*",
                f"{_smoothed_rate('lengths', producer_rate, _LENGTH_PRIOR)} AS risk",
            )
        )


def _smoothed_rate(counts_alias: str, prior: str, weight: int) -> str:
    return f"(coalesce({counts_alias}.failed, 0) + {weight} * {prior}) / (coalesce({counts_alias}.seen, 0) + {weight})"
