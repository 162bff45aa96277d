"""Date and timestamp arithmetic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    expr,
    lit,
    month,
    pmod,
    rpad,
    trunc,
    unix_date,
    upper,
    weekday,
    weekofyear,
    when,
    year,
)

# Days from Monday 29 December 1969 to the Unix epoch.
_EPOCH_WEEKDAY = 3


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def trunc_day(instant: Column) -> Column:
    """Truncate a timestamp to its date."""
    return instant.cast("date")


def week_start(instant: Column) -> Column:
    """Return the Monday of the week."""
    return trunc(trunc_day(instant), "week")


def month_start(instant: Column) -> Column:
    """Return the first day of the month."""
    return trunc(trunc_day(instant), "month")


def date_parts(date: Column) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` expressions, keyed by name."""
    return {"year": year(date), "month": month(date), "day": dayofmonth(date)}


def day_name(date: Column) -> Column:
    """Return the uppercase English weekday name, right-padded to the longest (nine characters)."""
    return rpad(upper(date_format(date, "EEEE")), 9, " ")


def iso_week(instant: Column) -> Column:
    """Return the ISO week number, without the year."""
    return weekofyear(trunc_day(instant))


def is_weekend(instant: Column) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(trunc_day(instant)) >= 5


def workday_number(date: Column) -> Column:
    """Return a sequential business-day index in which Monday directly follows Friday."""
    return F.floor((unix_date(date) + _EPOCH_WEEKDAY) / 7) * 5 + weekday(date)


def workday_date(number: Column) -> Column:
    """Convert a business-day index to a date; the inverse of :func:`workday_number`."""
    days = F.floor(number / 5) * 7 + pmod(number, lit(5)) - _EPOCH_WEEKDAY
    return date_from_unix_date(days.cast("int"))


def ceil_minute(instant: Column) -> Column:
    """Round a timestamp up to a whole minute."""
    midnight = trunc_day(instant).cast("timestamp_ntz")
    floor = midnight + (instant - midnight).cast("interval day to minute")
    return when(floor == instant, floor).otherwise(floor + expr("INTERVAL 1 MINUTE"))
