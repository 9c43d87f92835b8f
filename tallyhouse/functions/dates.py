"""Calendar labels and date arithmetic, independent of locale and session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofweek,
    expr,
    lit,
    month,
    trunc,
    try_element_at,
    unix_date,
    year,
)

# English names, ordered to match Spark's month and dayofweek numbering.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
DAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]
SUNDAY, SATURDAY = 1, 7


def month_name(month_number: Column) -> Column:
    """Return the full name for a month number from 1 to 12."""
    return _name_at_index(MONTH_NAMES, month_number)


def day_name(day_of_week: Column) -> Column:
    """Return the full name for a day of the week from 1 (Sunday) to 7 (Saturday)."""
    return _name_at_index(DAY_NAMES, day_of_week)


def is_weekend(time: Column) -> Column:
    """Return whether a date or timestamp falls on a Saturday or Sunday; null for null input."""
    return dayofweek(time).isin(SATURDAY, SUNDAY)


def month_start(time: Column) -> Column:
    """Return the first day of the month."""
    return trunc(time.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the difference in calendar months, e.g. 1 from any day in May to any day in June."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)


def week_start(time: Column) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(time.cast("date"), "week")


def epoch_day(time: Column) -> Column:
    """Return the number of calendar days since 1970-01-01."""
    return unix_date(time.cast("date"))


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return elapsed hours truncated toward zero, so 59 minutes in either direction is 0."""
    return call_function("div", end - start, expr("INTERVAL '1' HOUR"))


def _name_at_index(names: list[str], index: Column) -> Column:
    # In ANSI mode, plain element_at on a literal array returns the last name for a null index.
    return try_element_at(lit(names), index)
