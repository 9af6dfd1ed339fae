"""Forecast each subscription's hourly volume for the coming week."""

from __future__ import annotations

from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame

from eventsluice.functions.sql import constant
from eventsluice.functions.times import timestamp_literal, period_number
from eventsluice.operators.frames import add_columns, summarize
from eventsluice.runtime import materialize

HOURS_PER_WEEK = 168

# Candidate parameters for the backtest, most conservative first. ``reach`` is the maximum weight of an hour's
# own history, and each ``*_trust`` value is the hourly volume at which it gets half of that weight.
_PARAM_GRID = [
    {"reach": reach, "shared_trust": shared_trust, "own_trust": own_trust}
    for reach, shared_trust, own_trust in product(
        (0.25, 0.5, 0.75, 1.0), (1000, 100, 10, 1), (1000, 100, 10, 1)
    )
]


def forecast_week(deliveries: DataFrame, cutoff: datetime, weeks: int = 3) -> DataFrame:
    """Forecast the 168 hours from ``cutoff``, which must be on the hour, using the preceding ``weeks`` of history.

    Medians across weeks keep recurring peaks and ignore one-off bursts, but are noisy at low volume.
    Three estimates are therefore blended by volume: a day-of-week times hour-of-day profile of all
    traffic, that traffic's median for the hour, and the subscription's own median. A backtest holds out the
    most recent week and selects the most conservative blend whose error is within 1% of the best.

    Returns ``hour_start``, ``forecast`` and the ``actual`` count so far for each subscription seen
    before the cutoff. Later deliveries affect only ``actual``.
    """
    if weeks < 2:
        raise ValueError("a backtest needs at least two weeks")
    hourly_df = materialize(_hourly_history(deliveries, cutoff, weeks))
    backtest_df = hourly_df.selectExpr(
        "subscription",
        "slot",
        "history[0] AS actual",
        f"slice(history, 2, {weeks}) AS history",
    )
    errors = summarize(
        _forecast_candidates(backtest_df, weeks - 1, _PARAM_GRID),
        "candidate",
        error="sum(abs(actual - forecast))",
    )
    errors = dict(errors.collect())
    best_index = min(
        (
            candidate
            for candidate, error in errors.items()
            if error <= 1.01 * min(errors.values())
        ),
        default=0,
    )
    return _forecast_candidates(hourly_df, weeks, [_PARAM_GRID[best_index]]).selectExpr(
        "subscription",
        f"timestamp_seconds(unix_seconds({timestamp_literal(cutoff)}) + slot * 3600) AS hour_start",
        "actual",
        "forecast",
    )


def _forecast_candidates(
    hourly_df: DataFrame, weeks: int, candidates: list[dict]
) -> DataFrame:
    """Compute each hour's ``forecast`` from its ``history``, once per parameter set, indexed by ``candidate``."""
    shared_history = ", ".join(
        f"sum(history[{week}]) OVER (PARTITION BY slot)" for week in range(weeks)
    )
    hourly_df = add_columns(
        add_columns(hourly_df, shared=f"array({shared_history})"),
        own_mean=_mean("history", weeks),
    )
    subscription_window = "PARTITION BY subscription"
    shared_mean = _mean("shared", weeks)
    hourly_df = add_columns(
        hourly_df,
        share=f"try_divide(sum(own_mean) OVER ({subscription_window}), sum({shared_mean}) OVER ({subscription_window}))",
        profile=f"""try_divide(
            sum({shared_mean}) OVER ({subscription_window}, slot DIV 24) * sum({shared_mean}) OVER ({subscription_window}, slot % 24),
            sum({shared_mean}) OVER ({subscription_window}))""",
    )
    candidates_expr = constant(
        candidates, "array<struct<reach: double, shared_trust: int, own_trust: int>>"
    )
    hourly_df = hourly_df.selectExpr(
        "*", f"posexplode({candidates_expr}) AS (candidate, blend)"
    )
    hourly_df = add_columns(
        hourly_df,
        prior=f"share * {_blend(_median('shared', weeks), 'profile', 'blend.shared_trust')}",
    )
    return add_columns(
        hourly_df,
        forecast=f"coalesce({_blend(_median('history', weeks), 'prior', 'blend.own_trust')}, 0D)",
    )


def _hourly_history(deliveries: DataFrame, cutoff: datetime, weeks: int) -> DataFrame:
    """Return one row per subscription and hour of the week (``slot``), with zero-filled counts for each week."""
    hour_offset = f"{period_number('publish_time', 3600)} - {period_number(timestamp_literal(cutoff), 3600)}"
    # Clamp out-of-range hours into two overflow buckets to bound the size of each subscription's map.
    clamped_offset = f"least(greatest({hour_offset}, {-weeks * HOURS_PER_WEEK - 1}), {HOURS_PER_WEEK})"
    counts = summarize(
        deliveries, "subscription", f"int({clamped_offset}) AS hour", n="count(*)"
    )
    subscriptions = summarize(
        counts,
        "subscription",
        first_hour="min(hour)",
        counts="map_from_entries(collect_list(struct(hour, n)))",
    ).filter("first_hour < 0")
    history = ", ".join(
        f"coalesce(counts[slot - {(week + 1) * HOURS_PER_WEEK}], 0)"
        for week in range(weeks)
    )
    return subscriptions.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot"
    ).selectExpr(
        "subscription",
        "slot",
        "coalesce(counts[slot], 0) AS actual",
        f"array({history}) AS history",
    )


def _mean(counts: str, length: int) -> str:
    return (
        "("
        + " + ".join(f"{counts}[{index}]" for index in range(length))
        + f") / {length}"
    )


def _median(counts: str, length: int) -> str:
    return f"(sort_array({counts})[{(length - 1) // 2}] + sort_array({counts})[{length // 2}]) / 2"


def _blend(observed: str, expected: str, half_weight_volume: str) -> str:
    """Return SQL that blends ``expected`` with ``observed``, weighting the latter more as expected volume grows."""
    return f"({expected} + blend.reach * ({observed} - {expected}) * {expected} / ({expected} + {half_weight_volume}))"
