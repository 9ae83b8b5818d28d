"""Calendar helpers for the date dimension and time reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: str | Column) -> Column:
    """Integer key yyyymmdd of a date, e.g. 2021-05-14 -> 20210514."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_week(col: str | Column) -> Column:
    """ISO-8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_c(col)).cast("int")


def iso_year(col: str | Column) -> Column:
    """ISO-8601 week-numbering year: 2021-01-01 belongs to ISO year 2020."""
    return F.extract(F.lit("YEAROFWEEK"), _c(col)).cast("int")


def month_start(col: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(col), "month")


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by exactly 1."""
    return _c(year) * 12 + _c(month) - 1
