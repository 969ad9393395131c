"""Scalar column expressions shared by staging, the fact and the reports.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cancellation reason codes and their descriptions.
CANCELLATION_REASONS = {"A": "Carrier", "B": "Weather", "C": "NAS", "D": "Security"}

# Minutes of delay at or above which a flight counts as delayed.
DELAY_THRESHOLD_MINUTES = 15


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flight_date(year="Year", month="Month", day="DayofMonth") -> Column:
    """Calendar date of the flight; NULL when a part is NULL.

    Under ANSI mode an impossible date (30 February) fails the job, which is
    the wanted behaviour for staging: such a record is corrupt.
    """
    return F.make_date(_col(year).cast("int"), _col(month).cast("int"), _col(day).cast("int"))


def valid_date(year="Year", month="Month", day="DayofMonth") -> Column:
    """True when the three parts are non-NULL and form a real calendar date.

    Pure arithmetic, so it never raises; use it to test before ``flight_date``.
    """
    y, m, d = _col(year), _col(month), _col(day)
    in_range = (
        y.isNotNull() & m.isNotNull() & d.isNotNull()
        & y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    )
    first = F.make_date(
        F.when(in_range, y).cast("int"), F.when(in_range, m).cast("int"), F.lit(1)
    )
    return F.coalesce(in_range & (d <= F.dayofmonth(F.last_day(first))), F.lit(False))


def safe_flight_date(year="Year", month="Month", day="DayofMonth") -> Column:
    """Flight date, or NULL when the parts are missing or not a real date."""
    ok = valid_date(year, month, day)
    return F.make_date(
        F.when(ok, _col(year)).cast("int"),
        F.when(ok, _col(month)).cast("int"),
        F.when(ok, _col(day)).cast("int"),
    )


def month_start(year="Year", month="Month") -> Column:
    """First day of the flight month, from the Year and Month columns."""
    y, m = _col(year), _col(month)
    ok = y.between(1, 9999) & m.between(1, 12)
    return F.make_date(F.when(ok, y).cast("int"), F.when(ok, m).cast("int"), F.lit(1))


def flag_label(flag: str | Column) -> Column:
    """0 is 'No', 1 is 'Yes', anything else or NULL is 'Unknown'."""
    c = _col(flag)
    return F.when(c == 0, "No").when(c == 1, "Yes").otherwise("Unknown")


def cancellation_reason(code: str | Column = "CancellationCode") -> Column:
    """Description of a cancellation code; any other value or NULL is 'Unknown'.

    The comparison is exact, so a lower-case code is 'Unknown'.
    """
    c = _col(code)
    expr = None
    for k, v in CANCELLATION_REASONS.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr.otherwise("Unknown")


def fill_clock(c: str | Column) -> Column:
    """Actual clock time, or the sentinel -1 when it was not recorded."""
    return F.coalesce(_col(c), F.lit(-1.0))


def fill_delay(c: str | Column) -> Column:
    """Delay minutes, or 0 when no delay was recorded."""
    return F.coalesce(_col(c), F.lit(0.0))


def not_cancelled(cancelled: str | Column = "Cancelled") -> Column:
    """True unless the flight is flagged cancelled; a NULL flag is not cancelled."""
    return ~F.coalesce(_col(cancelled) == 1, F.lit(False))


def is_delayed(
    dep_delay: str | Column,
    arr_delay: str | Column,
    cancelled: str | Column = "Cancelled",
    threshold: float = DELAY_THRESHOLD_MINUTES,
) -> Column:
    """Not cancelled, and left or arrived at least ``threshold`` minutes late.

    Missing delays count as 0 (on time); the result is never NULL.
    """
    late = (fill_delay(dep_delay) >= threshold) | (fill_delay(arr_delay) >= threshold)
    return not_cancelled(cancelled) & late


def dep_hour(clock: str | Column = "CRSDepTime") -> Column:
    """Hour of an hhmm clock, rounded down, with 24 read as 0."""
    h = F.floor(_col(clock) / 100)
    return F.when(h == 24, F.lit(0).cast("bigint")).otherwise(h)


def clock_minutes(clock: str | Column) -> Column:
    """Minutes after midnight of an hhmm clock (hhmm div 100 * 60 + hhmm mod 100)."""
    c = _col(clock).cast("bigint")
    return F.floor(c / 100) * 60 + F.pmod(c, F.lit(100))
