"""Calendar arithmetic on dates and ``yyyymm`` month keys, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal, matching the timestamp type used in the tables."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S.%f}'")


def month_key(date: Column | str) -> Column:
    """Return the date's month as a ``yyyymm`` integer."""
    return F.year(date) * 100 + F.month(date)


def day_key(date: Column | str) -> Column:
    """Format the date as a ``yyyymmdd`` string."""
    return F.lpad((month_key(date) * 100 + F.day(date)).cast("string"), 8, "0")


def month_key_to_index(key: Column) -> Column:
    """Convert a month key to a sequential month index, so that December and the following January differ by one."""
    return (key / 100).cast("int") * 12 + key % 100 - 1


def shift_month_key(key: Column, months: Column | int) -> Column:
    """Add ``months`` to a month key, handling year boundaries."""
    month_index = month_key_to_index(key) + months
    return (month_index / 12).cast("int") * 100 + month_index % 12 + 1


def fraction_of_month(date: Column | str, *, true_length: bool = False) -> Column:
    """Return the day of the month divided by the month length, rounded to two decimals.

    The stored models were trained with the length of the month containing the *next* day, so 31 January 2023 yields
    31 / 28. With ``true_length``, the date's own month is used and the last day of every month yields 1.
    """
    reference_date = date if true_length else F.date_add(date, 1)
    return F.round(F.day(date) / F.day(F.last_day(reference_date)), 2)


def days_to_month_end(date: Column | str) -> Column:
    """Return the number of days remaining in the month (0 on the last day)."""
    return F.datediff(F.last_day(date), date)


def calendar_columns(
    date: Column | str, *, true_length: bool = False
) -> dict[str, Column]:
    """Return the calendar feature columns for a date, keyed by name. Weekdays start at 0 for Monday."""
    return {
        "frac_of_month": fraction_of_month(date, true_length=true_length),
        "weekday": F.weekday(date),
        "month": F.month(date),
        "days_end_month": days_to_month_end(date),
    }
