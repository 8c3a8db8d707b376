"""Elapsed-time expressions on TIMESTAMP_NTZ columns.

Durations are exact: the difference of two timestamps is a day-time interval, cast to decimal
seconds with microsecond precision. Nothing here depends on the session time zone, and calendar
arithmetic such as ``datediff`` (which counts midnights) is avoided on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def elapsed_seconds(end: str | Column, start: str | Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as DECIMAL(20,6); NULL if either is NULL."""
    return (_c(end) - _c(start)).cast("decimal(20,6)")


def days_trunc(end: str | Column, start: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero (36 h early is -1)."""
    return (elapsed_seconds(end, start) / DAY_SECONDS).cast("int")


def days_floor(end: str | Column, start: str | Column) -> Column:
    """Whole 24-hour periods, floored (36 h early is -2)."""
    return F.floor(elapsed_seconds(end, start) / DAY_SECONDS).cast("int")


def days_fraction(end: str | Column, start: str | Column) -> Column:
    """Elapsed days as a double, keeping fractions."""
    return elapsed_seconds(end, start).cast("double") / DAY_SECONDS


def hours_fraction(end: str | Column, start: str | Column) -> Column:
    """Total elapsed hours as a double (not the hour-of-day field of an interval)."""
    return elapsed_seconds(end, start).cast("double") / 3600


def hours_trunc(end: str | Column, start: str | Column) -> Column:
    """Total elapsed whole hours, truncated toward zero."""
    return (elapsed_seconds(end, start) / 3600).cast("bigint")


def calendar_age(end: str | Column, start: str | Column) -> Column:
    """The time between two timestamps as people count ages: a struct of whole ``months``, ``days`` and
    ``seconds``, all negative if ``end`` comes first.

    Fields are subtracted one by one. A day short is borrowed from the month of the earlier timestamp,
    so from 31 January to 1 March are one month and one day (in a leap year as in any other).
    """
    end, start = _c(end), _c(start)
    late, early = F.greatest(end, start), F.least(end, start)
    clock = lambda at: (at - at.cast("date").cast("timestamp_ntz")).cast("decimal(20,6)")
    seconds = clock(late) - clock(early)
    days = F.dayofmonth(late) - F.dayofmonth(early) - F.when(seconds < 0, 1).otherwise(0)
    months = 12 * (F.year(late) - F.year(early)) + F.month(late) - F.month(early) - F.when(days < 0, 1).otherwise(0)
    days = days + F.when(days < 0, F.dayofmonth(F.last_day(early))).otherwise(0)
    seconds = seconds + F.when(seconds < 0, DAY_SECONDS).otherwise(0)
    sign = F.when(end < start, -1).otherwise(1)
    fields = F.struct(
        (sign * months).alias("months"), (sign * days).alias("days"), (sign * seconds).cast("decimal(20,6)").alias("seconds")
    )
    return F.when(end.isNotNull() & start.isNotNull(), fields)


def age_seconds(end: str | Column, start: str | Column) -> Column:
    """A calendar age in seconds, every month as 30 days: how ages compare and average."""
    age = calendar_age(end, start)
    return ((30 * age["months"] + age["days"]) * DAY_SECONDS + age["seconds"]).cast("decimal(20,6)")


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month as a DATE."""
    return F.trunc(F.to_date(_c(ts)), "month")


def month_label(ts: str | Column) -> Column:
    """The month as text ``YYYY-MM``."""
    return F.date_format(_c(ts), "yyyy-MM")


def in_month(ts: str | Column, month: str) -> Column:
    """Half-open range test for one calendar month given as ``YYYY-MM``.

    A range (rather than a function of the column) lets Parquet row-group statistics and
    partition pruning skip other months.
    """
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    end = F.timestamp_add("MONTH", F.lit(1), start)
    return (_c(ts) >= start) & (_c(ts) < end)
