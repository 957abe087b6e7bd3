"""Dates and times of day.

A time of day is an integer count of seconds after midnight (0-86399). A
delivery has a time but no date: a delivery time earlier than the order time
falls on the next day, so a duration is always under 24 hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(seconds: Column | str) -> Column:
    """Hour of the day, 0-23, of a time held as seconds after midnight."""
    return F.floor(_col(seconds) / F.lit(3600)).cast("int")


def minutes_between(order_time: Column | str, delivery_time: Column | str) -> Column:
    """Whole minutes from order to delivery, wrapping at midnight; null if either is null."""
    elapsed = F.pmod(_col(delivery_time) - _col(order_time), F.lit(SECONDS_PER_DAY))
    return F.floor(elapsed / F.lit(60)).cast("int")


def weekday_name(date: Column | str) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(_col(date), "EEEE")


def month_label(date: Column | str) -> Column:
    """Month as 'MM/yyyy' text."""
    return F.date_format(_col(date), "MM/yyyy")


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """First day of a year and of the next: a half-open range that reaches the scan."""
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def in_year(date: Column | str, year: int) -> Column:
    """True when a date falls in a calendar year, written as a range for pushdown."""
    lo, hi = year_bounds(year)
    d = _col(date)
    return (d >= F.lit(lo)) & (d < F.lit(hi))


def one_year_before(as_of: str | dt.date | None) -> Column:
    """``as_of`` minus one calendar year (29 February goes to 28 February).

    ``None`` means today. A fixed date folds to a literal that reaches the scan.
    """
    if as_of is None:
        return F.add_months(F.current_date(), -12)
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    try:
        return F.lit(as_of.replace(year=as_of.year - 1))
    except ValueError:
        return F.lit(as_of.replace(year=as_of.year - 1, day=28))


def month_start(date: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def prune_months(orders, lo=None, hi=None):
    """Orders restricted to months that can hold dates in [lo, hi), when stored by ``order_month``.

    Tables written partitioned by month carry an ``order_month`` column; a
    bound on it lets Spark skip whole partitions, which a filter on
    ``order_date`` alone cannot. Other tables are returned unchanged. The
    caller keeps its exact date filter: this one only narrows what is read.
    """
    if "order_month" not in orders.columns:
        return orders
    month = F.col("order_month")
    if lo is not None:
        lo_col = lo if isinstance(lo, Column) else F.lit(lo if isinstance(lo, dt.date) else dt.date.fromisoformat(lo))
        orders = orders.where(month >= F.trunc(lo_col, "month"))
    if hi is not None:
        hi_col = hi if isinstance(hi, Column) else F.lit(hi if isinstance(hi, dt.date) else dt.date.fromisoformat(hi))
        orders = orders.where(month < hi_col)
    return orders
