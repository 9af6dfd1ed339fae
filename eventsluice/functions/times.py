"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime
from functools import cache
from zoneinfo import available_timezones

from eventsluice.functions.sql import literal

UTC = "UTC"
MICROS_PER_HOUR = 3_600_000_000

# Epoch seconds at the start of year 1 and year 10000.
MIN_EPOCH_SECOND = -62_135_596_800
END_EPOCH_SECOND = 253_402_300_800

# IANA aliases that the JVM doesn't support, mapped to their canonical zones.
_JVM_ZONE_ALIASES = {"ROC": "Asia/Taipei"}


@cache
def _zone_names() -> frozenset[str]:
    # Exclude two tz database files that don't identify a geographic time zone.
    return frozenset(available_timezones() - {"Factory", "localtime"})


def is_zone(name: str) -> bool:
    """Check whether ``name`` exactly matches an IANA time zone name."""
    return name == UTC or name in _zone_names()


def timestamp_literal(dt: datetime) -> str:
    """Format a timezone-aware ``datetime`` as a SQL timestamp literal."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return f"TIMESTAMP'{dt.isoformat()}'"


def period_number(timestamp: str, period_seconds: int) -> str:
    """Return the number of whole periods of the given length between the epoch and a timestamp."""
    return f"floor(unix_seconds({timestamp}) / {period_seconds})"


def day_of(timestamp: str, zone: str = UTC) -> str:
    """Return a timestamp's calendar date in the given time zone."""
    local_ts = (
        timestamp
        if zone == UTC
        else f"from_utc_timestamp({timestamp}, {literal(_JVM_ZONE_ALIASES.get(zone, zone))})"
    )
    return f"date_from_unix_date(int({period_number(local_ts, 86_400)}))"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds({period_number(timestamp, 3600)} * 3600)"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def from_epoch_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp; return null outside years 1 to 9999.

    The range check shifts each bound to the point where a long overflows. Unlike comparisons, this references
    ``micros`` only once, which keeps the generated method small enough for the JVM to compile.
    """
    max_shift = 2**63 - END_EPOCH_SECOND * 10**6
    min_shift = 2**63 + MIN_EPOCH_SECOND * 10**6
    return f"timestamp_micros(try_subtract(try_add({micros}, {max_shift}L) - {max_shift}L, {min_shift}L) + {min_shift}L)"


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds (a double) to a timestamp; return null outside years 1 to 9999.

    Rounds to the nearest microsecond, but never up to the next second, since that could change the date.
    """
    fraction_micros = (
        f"least(999999, floor(({seconds} - floor({seconds})) * 1e6 + 0.5D))"
    )
    return (
        f"IF({seconds} >= {MIN_EPOCH_SECOND}D AND {seconds} < {END_EPOCH_SECOND}D, "
        f"timestamp_micros(floor({seconds}) * 1000000 + {fraction_micros}), NULL)"
    )
