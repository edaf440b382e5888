"""Time arithmetic on timestamps without zone.

All times are ``TIMESTAMP_NTZ``, so no daylight-saving shift can move a window edge.  Intervals are
added with interval literals; distances and bucket numbers are computed in whole microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros(later: Column, earlier: Column) -> Column:
    """Microseconds between two timestamps without zone, from their difference, which no zone touches."""
    return ((later - earlier).cast("interval second").cast("decimal(20, 6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(t) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``t`` (a timestamp without zone), as bigint."""
    return _micros(_col(t), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def shift_hours(t, hours: float) -> Column:
    """``t`` moved by ``hours`` (negative moves back)."""
    return _col(t) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))


def minutes_between(start, end) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (negative when end is earlier)."""
    return (_micros(_col(end), _col(start)) / (60 * MICROS_PER_SECOND)).cast("bigint")


def hours_to_micros(hours: float) -> int:
    return int(round(float(hours) * MICROS_PER_HOUR))
