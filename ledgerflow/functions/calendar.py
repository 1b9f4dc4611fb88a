"""Month windows for the reports.

A report "as of" a day covers the full calendar months before that day's month. The bounds
are computed once on the driver from the ``as_of`` argument, so the fact scans receive two
literal timestamps that Parquet can use for row-group pruning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR_MONTH_FORMAT = "yyyy-MM"


def _add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def as_date(value: dt.date | dt.datetime | str | None) -> dt.date:
    """Normalise an ``as_of`` argument; ``None`` means today, on the driver's clock."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def month_window(as_of=None, months: int = 12) -> tuple[dt.datetime, dt.datetime]:
    """``[start, end)`` of the ``months`` full months before the month of ``as_of``."""
    first_of_month = as_date(as_of).replace(day=1)
    start = _add_months(first_of_month, -months)
    return (dt.datetime.combine(start, dt.time()), dt.datetime.combine(first_of_month, dt.time()))


def period(start, end) -> tuple[dt.datetime, dt.datetime]:
    """A half-open period given as dates, datetimes or ISO strings."""
    def to_ts(v):
        if isinstance(v, dt.datetime):
            return v
        return dt.datetime.combine(as_date(v), dt.time())
    return to_ts(start), to_ts(end)


def month_start(col: Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(col, "MM")


def year_month(col: Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(col, YEAR_MONTH_FORMAT)


def month_starts(start: dt.datetime, months: int) -> Column:
    """Array of ``months`` month-start dates from ``start``: explode it to build a calendar."""
    first = F.lit(start.date())
    last = F.lit(_add_months(start.date(), months - 1))
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
