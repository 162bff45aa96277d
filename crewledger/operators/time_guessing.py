"""Parse dates and times whose format is unknown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dayofmonth,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
    try_make_timestamp_ntz,
    when,
    year,
)

from crewledger.functions.parsing import coerce_datetime, to_24_hour
from crewledger.functions.text import strip_text
from crewledger.operators.columns import compute_once

# Date field orders by priority. Ambiguous dates are parsed as month-first.
DATE_ORDERS = {
    "month_first": ("M d yyyy", "MMM d yyyy"),
    "day_first": ("d M yyyy", "d MMM yyyy"),
    "year_first": ("yyyy M d", "yyyy MMM d"),
}

_WEEKDAY = r"(?:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*[.,]* )?"
# Matches a date starting with two numbers of one or two digits, either of which may be the month.
_TWO_NUMBERS = rf"(?i)\A\s*{_WEEKDAY}(\d\d?)[-/. ]+(\d\d?)[-/., ]+\d"
# Matches an optional weekday, a three-part or eight-digit date, and the remainder as the time.
_DATE_AND_CLOCK = (
    rf"\A{_WEEKDAY}"
    r"(\d{8}|[a-z\d]++[-/. ]++[a-z\d]++[-/., ]++\d++)(?:[ t,]+(?:at )?(.*))?\z"
)
# Captures hour, minute, second and AM/PM. Fractional seconds are ignored, as are time zones
# because all times are local.
_CLOCK = (
    r"\A(\d\d?)(?:[:.h]?([0-5]\d)(?:[:.]?([0-5]\d)(?:[.,]\d+)?)?|h)?"
    r"(?: ?([ap])\.?m\.?)?(?: ?(?:z|utc|gmt))?(?: ?[+-]\d\d:?\d\d)?\z"
)
# Normalize a date to three space-separated parts with an abbreviated month name and four-digit year.
_DATE_REWRITES = {
    r"\A(\d{4})(\d\d)(\d\d)\z": "$1 $2 $3",
    r"(?<=\d)(?:st|nd|rd|th)|(?<=[a-z]{3})[a-z]+": "",
    r"[-/., ]+": " ",
    r"\A(?!\d{4})(.*) (69|[7-9]\d)\z": "$1 19$2",
    r"\A(?!\d{4})(.*) (\d\d)\z": "$1 20$2",
}
_CLOCK_REWRITES = {r"\A(?:midnight)?\z": "0:00", r"\Anoon\z": "12:00"}


def _apply_rewrites(text: Column, rewrites: dict[str, str]) -> Column:
    for pattern, replacement in rewrites.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def format_signature(text: Column) -> Column:
    """Reduce a timestamp string to its format, e.g. ``4/3/2025 1:05 PM`` to ``9/9/Y 9:9 a``."""
    rewrites = {"[a-z]+": "a", r"\d{4}": "Y", r"\d+": "9", r"(?U)\s+": " "}
    return trim(_apply_rewrites(lower(text), rewrites))


def infer_day_first(text: Column) -> Column:
    """Return true if a numeric date is only valid day-first, false if only month-first, else null."""
    first, second = (regexp_extract(text, _TWO_NUMBERS, n) for n in (1, 2))
    valid_month_first, valid_day_first = (
        concat_ws("-", lit("2000"), month, day).try_cast("date").isNotNull()
        for month, day in ((first, second), (second, first))
    )
    return when(valid_month_first != valid_day_first, valid_day_first)


def day_first_alternative(text: Column, month_first_ts: Column) -> Column:
    """Return ``month_first_ts`` with day and month swapped if ``text`` is ambiguous, else null."""
    month = F.month(month_first_ts)
    day = dayofmonth(month_first_ts)
    time_parts = (extract(month_first_ts) for extract in (F.hour, F.minute, F.second))
    swapped = try_make_timestamp_ntz(year(month_first_ts), day, month, *time_parts)
    return when((day <= 12) & (day != month) & text.rlike(_TWO_NUMBERS), swapped)


def infer_timestamp(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Parse ``column`` into ``<prefix>_time`` and record the inferred ``<prefix>_format``.

    A date without a time defaults to midnight. Both columns are null if the date or time is
    unparseable or invalid; such values are never imputed.
    """
    text = regexp_replace(lower(strip_text(col(column))), r"(?U)\s+", " ")
    parts_df = compute_once(
        df,
        _date=_apply_rewrites(regexp_extract(text, _DATE_AND_CLOCK, 1), _DATE_REWRITES),
        _clock=_apply_rewrites(
            regexp_extract(text, _DATE_AND_CLOCK, 2), _CLOCK_REWRITES
        ),
    )
    candidate_dates = {
        date_order: coerce_datetime(col("_date"), patterns).cast("date")
        for date_order, patterns in DATE_ORDERS.items()
    }
    hour, minute, second, meridiem = (
        regexp_extract("_clock", _CLOCK, n) for n in range(1, 5)
    )
    hour = hour.try_cast("int")
    date = coalesce(*candidate_dates.values())
    timestamp = try_make_timestamp_ntz(
        year("_day"),
        F.month("_day"),
        dayofmonth("_day"),
        when(meridiem == "", hour).when(hour <= 12, to_24_hour(hour, meridiem)),
        *(coalesce(part.try_cast("int"), lit(0)) for part in (minute, second)),
    )
    matched_order = coalesce(
        *(
            when(parsed.isNotNull(), date_order)
            for date_order, parsed in candidate_dates.items()
        )
    )
    return (
        compute_once(parts_df, _day=date, _order=matched_order)
        .withColumn(f"{prefix}_time", timestamp)
        .withColumn(
            f"{prefix}_format", when(col(f"{prefix}_time").isNotNull(), col("_order"))
        )
        .drop("_date", "_clock", "_day", "_order")
    )
