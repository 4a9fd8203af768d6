"""Time expressions.

Event time is epoch milliseconds floored to whole seconds. Days and hours are
derived from epoch seconds with integer arithmetic, so they are UTC whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_TEXT = "yyyy-MM-dd HH:mm:ss"
ISO_MILLIS_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_time_from_ms(ms: Column | str) -> Column:
    """UTC instant of epoch milliseconds floored to a whole second (toward the past)."""
    m = _c(ms)
    return F.timestamp_millis(m - F.pmod(m, F.lit(1000)))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp."""
    return F.unix_seconds(_c(ts))


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond part floored."""
    return F.unix_millis(_c(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    s = F.unix_seconds(_c(ts))
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(86400))) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC clock hour."""
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))


def utc_text(ts: Column | str, pattern: str = UTC_TEXT) -> Column:
    """Render a timestamp as UTC text (the session time zone is set to UTC by the jobs)."""
    return F.date_format(_c(ts), pattern)
