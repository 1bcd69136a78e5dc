"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily overtime: hours beyond this many in one day count double.
OVERTIME_THRESHOLD = 8.0
OVERTIME_MULTIPLIER = 2.0

# Hours a single time card may hold.
MIN_HOURS = 0.0
MAX_HOURS = 24.0

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def paid_hours(hours: str | Column = "hours_worked") -> Column:
    """Hours a day pays: ``h`` up to eight, then double for the excess.

    NULL hours give NULL.  Written with ``when`` rather than ``greatest``,
    which would skip NULLs.
    """
    h = col(hours)
    return F.when(
        h > OVERTIME_THRESHOLD,
        F.lit(OVERTIME_THRESHOLD) + F.lit(OVERTIME_MULTIPLIER) * (h - OVERTIME_THRESHOLD),
    ).otherwise(h).cast("double")


def hours_in_range(hours: str | Column = "hours_worked") -> Column:
    """True when the card's hours obey the value rule; NULL hours pass."""
    h = col(hours)
    return h.isNull() | ((h >= MIN_HOURS) & (h <= MAX_HOURS))


def is_working(hours: str | Column = "hours_worked") -> Column:
    """A card that takes a place on a shift: hours neither 0 nor NULL."""
    h = col(hours)
    return h.isNotNull() & (h != 0)


def iso_weekday(date: str | Column) -> Column:
    """ISO day of week, Monday = 1 ... Sunday = 7."""
    return (F.weekday(col(date)) + 1).cast("int")


def month_start(date: str | Column) -> Column:
    return F.trunc(col(date), "month")


def is_month_end(date: str | Column) -> Column:
    d = col(date)
    return d == F.last_day(d)


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_hour_start(ts: str | Column) -> Column:
    """The start of the UTC hour holding an instant."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * MICROS_PER_HOUR)


def to_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def last_day_of_month(day: dt.date) -> dt.date:
    nxt = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def require_month_end(as_of: str | dt.date) -> dt.date:
    """Refuse a payroll date that is not the last day of its month."""
    day = to_date(as_of)
    if day != last_day_of_month(day):
        raise ValueError(f"payroll runs only on a month end, not on {day.isoformat()}")
    return day


def month_ends(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """Every month end from ``first`` to ``last``, oldest first."""
    start, stop = to_date(first), to_date(last)
    out = []
    cur = last_day_of_month(start.replace(day=1))
    while cur <= stop:
        if cur >= start:
            out.append(cur)
        cur = last_day_of_month(cur + dt.timedelta(days=1))
    return out
