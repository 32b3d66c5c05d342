"""Calendar expressions over a date column, all built-in (codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d) -> Column:
    """The date as a ``yyyyMMdd`` integer, e.g. 20240105."""
    return F.date_format(_c(d), "yyyyMMdd").cast("int")


def date_parts(d) -> dict[str, Column]:
    """Year, quarter, month and day of month, as ints."""
    d = _c(d)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
    }


def day_of_week(d) -> Column:
    """1 = Sunday through 7 = Saturday."""
    return F.dayofweek(_c(d))


def day_name(d) -> Column:
    """Full English day name (Monday, ...)."""
    return F.date_format(_c(d), "EEEE")


def month_name(d) -> Column:
    """Full English month name (January, ...)."""
    return F.date_format(_c(d), "MMMM")


def week_of_year(d) -> Column:
    """ISO-8601 week number (2021-01-03 is in week 53)."""
    return F.weekofyear(_c(d))


def is_weekend(d) -> Column:
    """Saturday or Sunday; false (not NULL) for a NULL date."""
    return F.when(F.dayofweek(_c(d)).isin(1, 7), F.lit(True)).otherwise(F.lit(False))


def fiscal_year(d, start_month: int = 4) -> Column:
    """Fiscal year starting in ``start_month``, labelled by the year it starts in."""
    d = _c(d)
    return F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1)
