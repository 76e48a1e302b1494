"""Arithmetic on the shop's zone-less clock. Nothing here depends on the session's time zone."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The smallest step between two timestamps.
MICROSECOND = timedelta(microseconds=1)

_EPOCH = datetime(1970, 1, 1)
_EPOCH_MARGIN = timedelta(days=1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def start_of_day(at: datetime, days_later: int = 0) -> datetime:
    """The start of the day that lies ``days_later`` days after ``at``."""
    return datetime.combine(at.date() + timedelta(days=days_later), time())


def timestamp_ntz_lit(at: datetime) -> Column:
    """A zone-less timestamp literal. ``F.lit`` would attach the machine's zone."""
    if at.tzinfo is not None:
        raise ValueError(f"times are read off the shop's clock and carry no zone: {at}")
    return F.expr(f"TIMESTAMP_NTZ '{at.isoformat(sep=' ')}'")


def to_calendar_date(at: Column | str) -> Column:
    """The calendar date of a timestamp."""
    return _to_column(at).cast("date")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """The whole seconds from one timestamp to another."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def floor_time_slot(
    at: Column | str, width: timedelta, origin: datetime = _EPOCH
) -> Column:
    """On a grid of ``width`` steps counted from ``origin``, the last point at or before ``at``."""
    ticks = _micros_since(origin, at)
    step = F.lit(width // MICROSECOND)
    return F.call_function("div", ticks - F.pmod(ticks, step), step)


def ceil_time_slot(
    at: Column | str, width: timedelta, origin: datetime = _EPOCH
) -> Column:
    """On a grid of ``width`` steps counted from ``origin``, the first point at or after ``at``."""
    return floor_time_slot(at, width, origin + MICROSECOND) + 1


def slot_start(slot: Column | str, width: timedelta) -> Column:
    """The time at which a :func:`time_slot` begins."""
    return timestamp_ntz_lit(_EPOCH) + F.lit(width) * _to_column(slot)


def to_watermark_time(at: Column | str) -> Column:
    """A shop time as a watermark needs it: with a zone, and after 1970 however early it is.

    All times are moved on by the same span, so only their order and distances mean anything.
    """
    return F.timestamp_micros(
        _micros_since(datetime.min, _to_column(at) + F.lit(_EPOCH_MARGIN))
    )


def from_watermark_time(instant: Column | str) -> Column:
    """The inverse of :func:`to_instant`."""
    return (
        timestamp_ntz_lit(datetime.min)
        + F.lit(MICROSECOND) * F.unix_micros(instant)
        - F.lit(_EPOCH_MARGIN)
    )


def _micros_since(origin: datetime, at: Column | str) -> Column:
    return F.call_function(
        "div", _to_column(at) - timestamp_ntz_lit(origin), F.lit(MICROSECOND)
    )
