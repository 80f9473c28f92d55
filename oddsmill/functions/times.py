"""Date and time expressions that are independent of the session and system time zones."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval, to_date, upper, when

from oddsmill.functions.values import as_text, json_type

EPOCH = datetime(1970, 1, 1)

# Inclusive bounds of the years 1 to 9999 in epoch seconds, at microsecond precision.
EPOCH_SECONDS_RANGE = ("-62135596800", "253402300799.999999")

# A date with an optional UTC time and up to six fractional digits. Zero padding is optional,
# and matching is case-insensitive.
DATE_PATTERN = (
    r"(?i)^(?!0000)\d{4}-\d{1,2}-\d{1,2}(T\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?Z)?\z"
)

SECONDS = "decimal(18,6)"
MICROSECONDS_PER = {"millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000}


def as_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return as_utc(datetime.now(timezone.utc))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A plain ``F.lit`` is zoned and blocks predicate pushdown."""
    return lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def in_lookback_window(column: str, as_of: datetime, lookback: timedelta) -> Column:
    """Return true for timestamps at or after ``as_of - lookback``, including those after ``as_of``."""
    return col(column) >= timestamp_ntz_literal(as_of - lookback)


def lookback_start_date(as_of: datetime, lookback: timedelta) -> date:
    """Return the earliest date covered by ``in_lookback_window``."""
    return as_utc(as_of - lookback).date()


def time_bucket(column: str, unit: str) -> Column:
    """Truncate a timestamp to the start of its ``day`` or ``hour``."""
    midnight = to_date(column).cast("timestamp_ntz")
    if unit == "day":
        return midnight
    if unit == "hour":
        return midnight + make_dt_interval(hours=hour(column))
    raise ValueError(f"unit must be 'day' or 'hour', not {unit!r}")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return ``end - start`` in integer microseconds, negative if ``end`` is earlier."""
    return ((end - start).cast(SECONDS) * 1_000_000).cast("bigint")


def elapsed(start: Column, end: Column, unit: str = "second") -> Column:
    """Return ``end - start`` in fractional milliseconds, seconds or minutes."""
    return elapsed_micros(start, end) / MICROSECONDS_PER[unit]


def normalize_timestamp(value: Column) -> Column:
    """Parse a timestamp from a JSON value: non-zero epoch seconds or a ``DATE_PATTERN`` string.

    Returns NULL for anything else, including zone offsets, quoted epochs and invalid dates.
    """
    text = as_text(value)
    seconds = text.try_cast(SECONDS)
    in_range = seconds.between(
        *(lit(bound).cast(SECONDS) for bound in EPOCH_SECONDS_RANGE)
    )
    is_epoch = (
        (json_type(value) == "number") & (text.try_cast("double") != 0) & in_range
    )
    return when(text.rlike(DATE_PATTERN), upper(text).try_cast("timestamp_ntz")).when(
        is_epoch, timestamp_ntz_literal(EPOCH) + make_dt_interval(secs=seconds)
    )
