"""Date arithmetic used by the reviews."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MEAN_YEAR_DAYS = 365.2425


def as_date(value: _dt.date | str | Column) -> Column:
    """A typed date literal (or the column itself)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def elapsed_months(start: Column, cutoff: Column) -> Column:
    """Months elapsed as mean-length months, rounded half to even (not ``months_between``)."""
    return F.bround(F.datediff(cutoff, start) / F.lit(MEAN_YEAR_DAYS) * F.lit(12.0), 0).cast("bigint")


def age_in_years(born: Column, as_of: Column) -> Column:
    """Difference of calendar years; the birthday itself is ignored."""
    return (F.year(as_of) - F.year(born)).cast("int")


def month_start(day: Column) -> Column:
    """First day of the day's month."""
    return F.trunc(day, "month")


def previous_month_end(day: Column) -> Column:
    """Last day of the calendar month before ``day``'s month."""
    return F.date_sub(F.trunc(day, "month"), 1)


def recorded_day(ts: Column) -> Column:
    """Calendar date of a timestamp without zone."""
    return F.to_date(ts)
