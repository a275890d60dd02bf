"""Calendar helpers for month-range periods."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_period(start_month: int, start_year: int, end_month: int, end_year: int) -> tuple[dt.date, dt.date]:
    """First day of the start month and last day of the end month (29 February counts).

    A reversed range gives a start after the end, so filtering on it is empty.
    """
    for m in (start_month, end_month):
        if not 1 <= int(m) <= 12:
            raise ValueError(f"month must be 1 to 12, got {m}")
    start = dt.date(int(start_year), int(start_month), 1)
    last = calendar.monthrange(int(end_year), int(end_month))[1]
    end = dt.date(int(end_year), int(end_month), last)
    return start, end


def date_label(day: str) -> Column:
    """A short label for charts: year, month and day without leading zeros."""
    return F.format_string("%d-%d-%d", F.year(day), F.month(day), F.dayofmonth(day))
