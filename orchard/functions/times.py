"""Time arithmetic on instants, independent of the session time zone.

Truncation and calendar days are computed from epoch microseconds with integer
arithmetic, so results are in UTC whatever ``spark.sql.session.timeZone`` says
and no double rounding can move a row across a boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(micros: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``micros`` (works below the epoch too)."""
    return micros - F.pmod(micros, F.lit(step))


def floor_div(micros: Column, step: int) -> Column:
    """``floor(micros / step)`` as a bigint, exactly."""
    return F.round(floor_micros(micros, step) / F.lit(step)).cast("long")


def truncate(ts: Column | str, step_micros: int) -> Column:
    """Start of the epoch-aligned interval of length ``step_micros`` holding ``ts``."""
    return F.timestamp_micros(floor_micros(F.unix_micros(col_of(ts)), step_micros))


def utc_hour(ts: Column | str) -> Column:
    """``ts`` truncated to the UTC hour."""
    return truncate(ts, MICROS_PER_HOUR)


def utc_second(ts: Column | str) -> Column:
    """``ts`` truncated to the whole second."""
    return truncate(ts, MICROS_PER_SECOND)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(floor_div(F.unix_micros(col_of(ts)), MICROS_PER_DAY).cast("int"))


def date_start(day: Column | str) -> Column:
    """Midnight UTC at the start of ``day`` (a date) as an instant."""
    return F.timestamp_micros(F.unix_date(col_of(day)).cast("long") * F.lit(MICROS_PER_DAY))


def bucket_of(ts: Column | str, step_micros: int) -> Column:
    """Number of the epoch-aligned interval of ``step_micros`` holding ``ts``."""
    return floor_div(F.unix_micros(col_of(ts)), step_micros)


def whole_millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds as bigint, truncated toward zero."""
    diff = F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))
    return F.round((diff - diff % F.lit(MICROS_PER_MILLI)) / F.lit(MICROS_PER_MILLI)).cast("long")


def utc_text(ts: Column | str, pattern: str) -> Column:
    """Render ``ts`` as UTC wall-clock text with a datetime ``pattern``.

    ``date_format`` renders in the session zone; converting the instant to a
    zone-less UTC wall clock first makes the text independent of it.
    """
    return F.date_format(F.to_utc_timestamp(col_of(ts), F.current_timezone()), pattern)
