"""Duration arithmetic and formatting.

Totals are summed as integer seconds and divided once, so they don't depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, lit, lpad, pmod, rint, when

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def whole_minutes(start: Column, end: Column) -> Column:
    """Return whole minutes from ``start`` to ``end``, truncated toward zero."""
    return (seconds_between(start, end) / 60).cast("bigint")


def seconds_to_hours(seconds: Column) -> Column:
    """Convert seconds to hours without rounding."""
    return seconds / SECONDS_PER_HOUR


def hours_between(start: Column, end: Column) -> Column:
    """Return unrounded hours from ``start`` to ``end``."""
    return seconds_to_hours(seconds_between(start, end))


def round_hours(seconds: Column, hours_per_day: Column | int = 24) -> Column:
    """Convert elapsed seconds to hours, rounded to two decimals with ties away from zero.

    Uses exact decimal arithmetic. Each full elapsed day counts as ``hours_per_day`` hours.
    """
    hours = seconds.cast("decimal(19,0)") * hours_per_day / SECONDS_PER_DAY
    return F.round(hours, 2).cast("double")


def duration_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, rounded half-even to one decimal."""
    return rint(seconds / 6).cast("bigint") / 10


def format_duration(seconds: Column) -> Column:
    """Format seconds as ``0:00:17``, ``2 days, 0:00:00`` or, if negative, ``-1 day, 23:59:43``."""
    days = floor(seconds / SECONDS_PER_DAY)
    remainder = pmod(seconds, lit(SECONDS_PER_DAY))
    unit = when(F.abs(days) == 1, " day, ").otherwise(" days, ")
    return concat(
        when(days == 0, "").otherwise(concat(days.cast("string"), unit)),
        floor(remainder / SECONDS_PER_HOUR).cast("string"),
        lit(":"),
        lpad((floor(remainder / 60) % 60).cast("string"), 2, "0"),
        lit(":"),
        lpad((remainder % 60).cast("string"), 2, "0"),
    )
