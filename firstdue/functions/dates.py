"""Date arithmetic. Nothing here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstdue.functions.columns import ColumnOrName, as_column


def conform_date(value: ColumnOrName) -> Column:
    """Cast a date, local timestamp or ISO string to a date, or null if it cannot be parsed."""
    return as_column(value).try_cast("date")


def parse_yyyymmdd(value: ColumnOrName) -> Column:
    """Parse an eight-digit yyyyMMdd integer as a date, or null if the date is invalid.

    Uses arithmetic because casting from a string throws internally for every invalid value.
    """
    date_int = as_column(value)
    year = F.floor(date_int / 10_000)
    month = F.floor(date_int / 100) % 100
    day = date_int % 100
    first_of_month = F.make_date(
        F.when(year.between(1000, 9999), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )
    candidate_date = F.date_add(first_of_month, (day - 1).cast("int"))
    return F.when(F.dayofmonth(candidate_date) == day, candidate_date)


def due_date_offset(due_date: ColumnOrName, days: int) -> Column:
    """Add `days` to get a later due date or window end. Schedules use days, not calendar months."""
    return F.date_add(due_date, days)


def days_since(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the signed number of days from `start` to `end`."""
    return F.datediff(end, start)


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def same_month(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return whether two dates fall in the same month of the same year."""
    return month_start(left) == month_start(right)


def month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return as_column(year) * 12 + as_column(month)


def report_period(due_date: ColumnOrName) -> dict[str, Column]:
    """Return a signal's reporting year and month columns, for use with `withColumns`."""
    return {"report_year": F.year(due_date), "report_month": F.month(due_date)}
