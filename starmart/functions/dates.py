"""Calendar functions on date columns, all JVM-side built-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_week(date: Column) -> Column:
    """ISO 8601 week number, 1..53, without its year (2025-12-29 is week 1)."""
    return F.weekofyear(date).cast("long")


def week_start(date: Column) -> Column:
    """The Monday on or before the date, as a date (not a timestamp)."""
    return F.trunc(date, "week")


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as int."""
    return F.datediff(later, earlier).cast("int")


def as_date(value) -> dt.date:
    """Accept a date, or an ISO ``yyyy-mm-dd`` string, for job parameters."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))
