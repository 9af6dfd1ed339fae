"""Reports on event time: time zone effects, late-arriving data and publish lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventsluice.functions.sql import literal, struct
from eventsluice.functions.times import day_of, micros_between, period_number
from eventsluice.operators.frames import add_columns, summarize
from eventsluice.operators.payloads import parse_payloads, with_envelope
from eventsluice.runtime import materialize
from eventsluice.schema import ENVELOPE_FIELDS, EventSchema

_QUARTERS_PER_DAY = 96
# UTC offsets in use, from -12:00 to +14:00, in quarters of an hour.
_FIRST_OFFSET, _LAST_OFFSET = -48, 56

# The sketch's rank error at this size is about 0.07%.
_QUANTILE_SKETCH_SIZE = 4096


def compare_date_check_by_zone(
    deliveries: DataFrame, schema: EventSchema, zones: Sequence[str]
) -> DataFrame:
    """Count date check passes and failures per time zone and local day, with gains and losses relative to UTC."""
    preconditions = [
        *(f"members['{field.name}'] IS NOT NULL" for field in schema.body),
        *(f"envelope.{name} IS NOT NULL" for name in ENVELOPE_FIELDS),
    ]
    local_days_sql = ", ".join(
        struct(zone=literal(zone), event_day=day_of("envelope.event_timestamp", zone))
        for zone in zones
    )
    dates_by_zone = (
        with_envelope(parse_payloads(deliveries))
        .filter(" AND ".join(preconditions))
        .selectExpr(
            "envelope.date",
            "envelope.event_day AS utc_day",
            f"inline(array({local_days_sql}))",
        )
    )
    return summarize(
        dates_by_zone,
        "zone",
        "event_day",
        kept="count_if(date = event_day)",
        discarded="count_if(date != event_day)",
        gained="count_if(date = event_day AND date != utc_day)",
        lost="count_if(date != event_day AND date = utc_day)",
    )


def infer_producer_utc_offsets(deliveries: DataFrame) -> DataFrame:
    """Infer the UTC offset, in minutes, that matches the most ``date`` values for each producer.

    Whether an offset matches a delivery depends only on the event's 15-minute bucket, counted from
    the start of its ``date``, so candidate offsets are evaluated against per-bucket counts.
    """
    quarter_sql = f"{period_number('envelope.event_timestamp', 900)} - unix_date(envelope.date) * {_QUARTERS_PER_DAY}L"
    bucketed = with_envelope(parse_payloads(deliveries)).selectExpr(
        "producer", f"{quarter_sql} AS quarter"
    )
    # No offset matches a bucket beyond these bounds, so clamp those buckets and count them together.
    clamped_sql = f"least(greatest(quarter, {-_LAST_OFFSET - 1}), {_QUARTERS_PER_DAY - _FIRST_OFFSET})"
    quarter_counts = summarize(
        bucketed.filter("quarter IS NOT NULL"),
        "producer",
        f"{clamped_sql} AS quarter",
        n="count(*)",
    )
    offset_counts = summarize(
        quarter_counts.selectExpr(
            "*", f"explode(sequence({_FIRST_OFFSET}, {_LAST_OFFSET})) AS shift"
        ),
        "producer",
        "shift",
        deliveries="sum(n)",
        explained=f"sum(IF(quarter + shift BETWEEN 0 AND {_QUARTERS_PER_DAY - 1}, n, 0))",
    )
    return summarize(
        offset_counts,
        "producer",
        deliveries="max(deliveries)",
        explained_utc="max(IF(shift = 0, explained, NULL))",
        best_offset="15 * min_by(shift, struct(-explained, abs(shift), shift))",
        explained_best="max(explained)",
    )


def compute_lateness_per_date(
    accepted_pairs: DataFrame, percentile: int = 99
) -> DataFrame:
    """Compute the lateness of accepted pairs per date partition, and their publish time at ``percentile``.

    The percentile is exact without sorting a whole partition: per-minute counts locate the minute that
    contains it, and only that minute's publish times are sorted.
    """
    key_columns = ("schema_key", "date")
    date_window = "PARTITION BY schema_key, date"
    arrivals = materialize(
        accepted_pairs.selectExpr("schema_key", "envelope.date", "publish_time")
    )
    arrivals = add_columns(arrivals, minute=period_number("publish_time", 60))
    minute_counts = summarize(
        arrivals, *key_columns, "minute", n="count(*)", latest="max(publish_time)"
    )
    delay_days_sql = "floor(minute / 1440) - unix_date(date)"
    lateness_buckets = {
        "early": "< 0",
        "same_day": "= 0",
        "next_day": "= 1",
        "later": "> 1",
    }
    percentile_minutes = add_columns(
        minute_counts,
        before=f"sum(n) OVER ({date_window} ORDER BY minute) - n",
        row_count=f"sum(n) OVER ({date_window})",
        last_published=f"max(latest) OVER ({date_window})",
        **{
            name: f"sum(IF({delay_days_sql} {condition}, n, 0)) OVER ({date_window})"
            for name, condition in lateness_buckets.items()
        },
    ).filter(
        f"before * 100 < row_count * {percentile} AND (before + n) * 100 >= row_count * {percentile}"
    )
    count_columns = ("row_count", *lateness_buckets)
    # Materializing gives these few rows a known size, so Spark can broadcast them instead of shuffling.
    publish_time_counts = summarize(
        arrivals.join(materialize(percentile_minutes), [*key_columns, "minute"]),
        *key_columns,
        *count_columns,
        "last_published",
        "before",
        "publish_time",
        n="count(*)",
    )
    percentile_reached = add_columns(
        publish_time_counts,
        arrived=f"before + sum(n) OVER ({date_window} ORDER BY publish_time)",
    ).filter(f"arrived * 100 >= row_count * {percentile}")
    return summarize(
        percentile_reached,
        *key_columns,
        *count_columns,
        settled_at="min(publish_time)",
        last_published="max(last_published)",
    )


def compute_lag_percentiles(accepted_pairs: DataFrame) -> DataFrame:
    """Compute the event-to-publish lag of accepted pairs, in microseconds, per schema and producer.

    The count, min and max are exact. Each percentile is an observed lag, selected by a mergeable KLL sketch.
    """
    lags = accepted_pairs.selectExpr(
        "schema_key",
        "producer",
        f"{micros_between('envelope.event_timestamp', 'publish_time')} AS lag",
    )
    sketches = summarize(
        lags,
        "schema_key",
        "producer",
        row_count="count(*)",
        min_lag="min(lag)",
        sketch=f"kll_sketch_agg_bigint(lag, {_QUANTILE_SKETCH_SIZE})",
        max_lag="max(lag)",
    )
    percentiles = [
        f"kll_sketch_get_quantile_bigint(sketch, {rank / 100}D) AS p{rank}"
        for rank in (50, 95, 99)
    ]
    return sketches.selectExpr(
        "schema_key", "producer", "row_count", "min_lag", *percentiles, "max_lag"
    )
