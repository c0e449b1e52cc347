"""Calendar column expressions: weekday names, day parts, weekend flags and strict time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first: the order of the weekday reports.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Day parts by pickup hour, bounds inclusive; any other hour (or NULL) is 'Night'.
DAY_PARTS = (("Morning", 6, 12), ("Afternoon", 13, 18), ("Evening", 19, 22))
NIGHT = "Night"

# The only text form trip times are parsed from.
TRIP_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(ts) -> Column:
    """Full English weekday name of a timestamp in the session time zone; NULL for NULL."""
    return F.date_format(_col(ts), "EEEE")


def weekday_position(name) -> Column:
    """1 for Monday ... 7 for Sunday; NULL for NULL or an unknown name (sorts first ascending)."""
    positions = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    pos = F.array_position(positions, _col(name))
    return F.when(pos > 0, pos)


def hour_category(hour) -> Column:
    """Day part of an hour: 6-12 Morning, 13-18 Afternoon, 19-22 Evening, otherwise Night."""
    h = _col(hour)
    expr = None
    for label, low, high in DAY_PARTS:
        cond = h.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(NIGHT))


def weekend_flag(day_of_week) -> Column:
    """1 when the Spark day number is 1 (Sunday) or 7 (Saturday), else 0 (NULL gives 0)."""
    return F.when(_col(day_of_week).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def parse_trip_time(text, pattern: str = TRIP_TIME_PATTERN) -> Column:
    """Parse text with an exact pattern; anything else (fraction, 'T', padding, blanks) gives NULL."""
    return F.try_to_timestamp(_col(text), F.lit(pattern))


def whole_minutes_between(start, end) -> Column:
    """Difference of two timestamps in whole epoch seconds, divided by 60 (negative if end < start)."""
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(60.0)
