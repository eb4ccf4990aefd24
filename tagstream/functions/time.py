"""Time expressions. Buckets are computed from epoch microseconds, so results are
the same whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern the posts table uses: 12-hour clock without an AM/PM marker.
POSTS_TIME_PATTERN = "yyyy-MM-dd hh:mm:ss"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock of ``ts`` as a TIMESTAMP_NTZ, built from epoch
    microseconds so that no session time zone (or its DST rules) is involved."""
    us = F.unix_micros(ts)
    days = F.floor(us / F.lit(MICROS_PER_DAY))
    of_day = us - days * F.lit(MICROS_PER_DAY)
    date = F.date_from_unix_date(days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.floor(of_day / F.lit(MICROS_PER_HOUR)).cast("int"),
        F.floor(F.pmod(of_day, F.lit(MICROS_PER_HOUR)) / F.lit(60 * MICROS_PER_SECOND)).cast("int"),
        (F.pmod(of_day, F.lit(60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("decimal(8,6)"),
    )


def format_created_at(ts: Column, pattern: str = POSTS_TIME_PATTERN) -> Column:
    """Render a timestamp as UTC wall-clock text with a datetime pattern.

    With the default pattern 13:05 and 01:05 both give 01:05 and 00:05 gives
    12:05, so the text must never be used for ordering. Null gives null."""
    return F.date_format(utc_wall_clock(ts), pattern)


def bucket_start(ts: Column, micros: int) -> Column:
    """Start of the span of ``micros`` microseconds since the epoch holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return bucket_start(ts, MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double (negative when ``later`` is earlier)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
