"""Date expressions. They operate on dates, so they are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    expr,
    lit,
    month,
    sequence,
    trunc,
    try_to_date,
    when,
    year,
)

# Two-digit years at or above this value are parsed as 19xx.
CENTURY_PIVOT = 69


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def date_parts(day: Column | str) -> dict[str, Column]:
    """Return ``year``, ``month`` and ``day`` expressions for use with ``withColumns``."""
    return {"year": year(day), "month": month(day), "day": dayofmonth(day)}


def in_years(day: Column, first_year: int, last_year: int) -> Column:
    """Check if a date is in an inclusive year range, using date bounds for predicate pushdown."""
    return day.between(lit(date(first_year, 1, 1)), lit(date(last_year, 12, 31)))


def week_starts_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return an array of the start dates of all weeks that overlap a date range."""
    return sequence(
        week_start(start_date), week_start(end_date), expr("INTERVAL 7 DAYS")
    )


def parse_short_date(text: Column | str) -> Column:
    """Parse dates like ``07 Mar 19``, mapping years 69 to 99 to the 1900s; null if invalid."""
    parsed = try_to_date(text, "d MMM yy")
    return when(
        year(parsed) >= 2000 + CENTURY_PIVOT, add_months(parsed, -1200)
    ).otherwise(parsed)


def parse_month(text: Column | str) -> Column:
    """Parse months like ``2021 MAR`` (case-insensitive) to their first day; null if invalid."""
    return try_to_date(text, "yyyy MMM")
