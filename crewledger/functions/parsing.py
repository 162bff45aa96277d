"""Strict parsers for the date and time formats declared by the sources.

Each parser validates the format with a regex and builds a timezone-naive value from the parts, so
malformed input returns null under any ANSI setting and daylight-saving gaps never shift a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lpad,
    octet_length,
    pmod,
    regexp_extract,
    substring,
    substring_index,
    timestamp_add,
    try_make_timestamp_ntz,
    try_to_timestamp,
    unix_micros,
    when,
)

from crewledger.functions.text import byte_slice, empty_to_null

# Matches a calendar export field, capturing the date and then the remainder as the time.
_DATE_TIME_PATTERN = r"(?dU)^\s*([0-9/]+)\s+(.+)$"

_CLOCK_24H = r"\A(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?\z"
_CLOCK_12H = r"\A(?:0?[1-9]|1[0-2]):[0-5]\d(?::[0-5]\d)? [AaPp][Mm]\z"
_MONTH_FIRST_DATE = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"
_ISO_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z"
_TIMESHEET_TIMESTAMP = (
    r"\A\d\d/\d\d/(?!0000)\d{4} (?:0[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]\z"
)
_MEETING_TIMESTAMP = (
    r"\A\d\d?/\d\d?/\d\d, (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]\z"
)

# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = 69


def to_24_hour(hour: Column, meridiem: Column) -> Column:
    """Convert a 12-hour value to 0-23, given the first letter of its AM/PM marker."""
    return hour % 12 + when(meridiem.isin("P", "p"), 12).otherwise(0)


def expand_two_digit_year(year: Column) -> Column:
    """Expand a two-digit year to four digits using ``CENTURY_PIVOT``."""
    return pmod(year - CENTURY_PIVOT, lit(100)) + 1900 + CENTURY_PIVOT


def _split_part(text: Column, separator: str, position: int) -> Column:
    return substring_index(substring_index(text, separator, position), separator, -1)


def _split_part_as_int(text: Column, separator: str, position: int) -> Column:
    return _split_part(text, separator, position).try_cast("int")


def split_date_time(text: Column) -> tuple[Column, Column]:
    """Split a calendar field into date and time strings; both are null if either is missing."""
    date, clock = (
        empty_to_null(regexp_extract(text, _DATE_TIME_PATTERN, n)) for n in (1, 2)
    )
    return date, clock


def to_24h(clock: Column) -> Column:
    """Normalize a valid 12- or 24-hour time to ``HH:mm``; other values are unchanged."""
    hour = _split_part_as_int(clock, ":", 1)
    hour_24 = when(
        clock.rlike(_CLOCK_12H), to_24_hour(hour, substring(clock, -2, 1))
    ).when(clock.rlike(_CLOCK_24H), hour)
    minute = substring(_split_part(clock, ":", 2), 1, 2)
    return coalesce(
        concat(lpad(hour_24.cast("string"), 2, "0"), lit(":"), minute), clock
    )


def pad_clock(clock: Column) -> Column:
    """Pad a valid 24-hour time to ``HH:mm:ss``; other values are unchanged."""
    seconds = when(octet_length(clock) > 5, "").otherwise(":00")
    padded = byte_slice(concat(lit("0"), clock, seconds), -8, 8)
    return when(clock.rlike(_CLOCK_24H), padded).otherwise(clock)


def combine_date_clock(date: Column, clock: Column) -> Column:
    """Combine a date and a time string into a timestamp.

    A null time defaults to midnight; an invalid time returns null.
    """
    return when(clock.isNull(), date.cast("timestamp_ntz")).when(
        clock.rlike(_CLOCK_24H),
        concat(date.cast("string"), lit(" "), clock).try_cast("timestamp_ntz"),
    )


def coerce_datetime(text: Column, formats: Sequence[str]) -> Column:
    """Parse a ``timestamp_ntz`` with the first matching Spark datetime pattern, or return null."""
    # Parse and convert back in UTC so the result is independent of the session time zone.
    utc_text = concat(text, lit("Z"))
    timestamp = coalesce(
        *(try_to_timestamp(utc_text, lit(f"{fmt}X")) for fmt in formats)
    )
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def parse_calendar_date(text: Column) -> Column:
    """Parse a month-first date such as ``3/4/2025``."""
    month = substring_index(text, "/", 1)
    day = _split_part(text, "/", 2)
    iso_date = concat_ws("-", byte_slice(text, -4, 4), month, day)
    return when(text.rlike(_MONTH_FIRST_DATE), iso_date.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Read exactly ``2025-03-04 10:00:05``."""
    return when(text.rlike(_ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_timesheet_timestamp(text: Column) -> Column:
    """Read exactly ``04/03/2025 05:30 PM``, day first."""

    def substr(position: int, length: int = 2) -> Column:
        # Valid input is ASCII, so slice by bytes to avoid the cost of counting characters.
        return substring(text.cast("binary"), position, length).cast("string")

    day, month, year, hour, minute = (
        part.try_cast("int")
        for part in (substr(1), substr(4), substr(7, 4), substr(12), substr(15))
    )
    timestamp = try_make_timestamp_ntz(
        year, month, day, to_24_hour(hour, substr(18, 1)), minute, lit(0)
    )
    return when(text.rlike(_TIMESHEET_TIMESTAMP), timestamp)


def parse_meeting_timestamp(text: Column) -> Column:
    """Read ``3/4/25, 9:55:00 AM``, month first."""
    # The slice for a single-digit hour includes a leading space, which the cast ignores.
    hour, minute, second = (
        byte_slice(text, pos, 2).try_cast("int") for pos in (-11, -8, -5)
    )
    timestamp = try_make_timestamp_ntz(
        expand_two_digit_year(
            byte_slice(substring_index(text, ",", 1), -2, 2).try_cast("int")
        ),
        substring_index(text, "/", 1).try_cast("int"),
        _split_part_as_int(text, "/", 2),
        to_24_hour(hour, byte_slice(text, -2, 1)),
        minute,
        second,
    )
    return when(text.rlike(_MEETING_TIMESTAMP), timestamp)
