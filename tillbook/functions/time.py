"""Time expressions on zone-less (TIMESTAMP_NTZ) invoice times.

All of them are independent of the session time zone: month buckets are
built through DATE, and elapsed time is measured with ``timestamp_diff`` on
NTZ values, which never applies a daylight-saving shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: Column | str) -> Column:
    """First instant (00:00) of the calendar month, as TIMESTAMP_NTZ; NULL stays NULL."""
    return F.trunc(_c(ts).cast("date"), "month").cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    return _c(ts).cast("date")


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of week: 1 Monday to 7 Sunday."""
    return (F.weekday(_c(ts)) + 1).cast("int")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", _c(start), _c(end)).cast("int")
