"""Recurring calendar windows: weekdays or month days plus an inclusive time-of-day range.

A rule is ``(kind, days, start_s, stop_s)``.  With ``kind`` exactly ``'MONTH'`` the day number
of a date is its day of month and ``-1`` stands for the month's last day; any other kind
uses the ISO weekday (Monday 1 ... Sunday 7).  Times are whole seconds of the UTC day and
both ends are inclusive.  When ``start_s > stop_s`` the window crosses midnight and belongs
to the day it began, so the early-morning part is judged by the previous day's number,
resolved in the previous day's own month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (list, tuple)):
        return F.array(*[F.lit(int(v)) for v in value]).cast("array<int>")
    return F.lit(value)


def day_in_rule(date: Column, kind, days) -> Column:
    """Whether ``date``'s day number (per ``kind``) is one of ``days``."""
    kind_c, days_c = _as_col(kind), _as_col(days)
    by_month = F.array_contains(days_c, F.dayofmonth(date)) | (
        F.array_contains(days_c, F.lit(-1)) & (date == F.last_day(date))
    )
    by_weekday = F.array_contains(days_c, F.weekday(date) + 1)
    return F.when(kind_c == "MONTH", by_month).otherwise(by_weekday)


def second_of_day(ts: Column) -> Column:
    """Whole seconds since UTC midnight of ``ts``."""
    return F.pmod(F.floor(F.unix_micros(ts) / 1_000_000), F.lit(SECONDS_PER_DAY)).cast("int")


def in_window(ts: Column, kind, days, start_s, stop_s) -> Column:
    """True when ``ts`` lies inside the recurring window; NULL when ``ts`` is NULL."""
    start_c, stop_c = _as_col(start_s), _as_col(stop_s)
    day = F.to_date(ts)
    sec = second_of_day(ts)
    same_day = (sec >= start_c) & (sec <= stop_c) & day_in_rule(day, kind, days)
    crossing = ((sec >= start_c) & day_in_rule(day, kind, days)) | (
        (sec <= stop_c) & day_in_rule(F.date_sub(day, 1), kind, days)
    )
    inside = F.when(start_c <= stop_c, same_day).otherwise(crossing)
    return F.when(ts.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(inside, F.lit(False)))

