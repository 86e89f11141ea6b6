"""Calendar parts of a date column, with English names and ISO weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(d: Column) -> Column:
    """Monday 1 through Sunday 7."""
    return F.weekday(d) + 1


def is_weekend(d: Column) -> Column:
    return F.weekday(d) >= 5


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def date_id(d: Column) -> Column:
    """The date as a yyyyMMdd integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column) -> dict[str, Column]:
    return {
        "date_id": date_id(d),
        "full_date": d,
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "month_name": month_name(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "week_of_year": F.weekofyear(d),
        "day_of_week": day_of_week(d),
        "day_name": day_name(d),
        "is_weekend": is_weekend(d),
        "is_month_start": F.dayofmonth(d) == 1,
        "is_month_end": F.last_day(d) == d,
    }
