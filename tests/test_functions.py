"""Test column functions against hand-computed values and Python reference implementations."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import struct

from crewledger.functions import dates, durations, labels, parsing, text
from tests.support.frames import at, evaluate

CASES = {
    text.strip_text: {"\t a b\xa0\u3000\n": "a b", " ": "", None: None},
    text.name_key: {
        " ȘTEFI  Ash ": "ștefi  ash",
        "Ada\t": "ada\t",
        "  ": None,
        None: None,
    },
    text.fill_text: {None: "", " ": " "},
    text.coerce_number: {
        "1.5": 1.5,
        "-2": -2,
        "x": 0,
        "NaN": 0,
        "1e3": 0,
        "1,5": 0,
        None: 0,
    },
    labels.classify_reason: {
        "Project and exam": "PROJECT",
        "Example of leave": "EXAM",
        "Summer school": "EXAM",
        "CONCEDIU": "ANNUAL LEAVE",
        "Graduation": "GRADUATION",
        "Vacanță": "FACULTY",
        None: "FACULTY",
    },
    labels.source_file_label: {"Processed_a.b_Processed_c.csv": "a.b_c"},
    labels.clean_file_name: {"ETL_Session1.xlsx": "Processed_ETL_Session1.csv"},
    labels.discipline_of: {
        "A_B_Session1_Session2": "A_B",
        "Kickoff": None,
        "_Session1": None,
    },
    labels.session_label_of: {"A_Session_Session12x": "Session12", "A_session1": None},
    parsing.to_24h: {
        "12:00 AM": "00:00",
        "12:00 pm": "12:00",
        "7:05:09 PM": "19:05",
        "8:00": "08:00",
        "13:00 PM": "13:00 PM",
        "8:00 ": "8:00 ",
        "soon": "soon",
        None: None,
    },
    parsing.pad_clock: {
        "8:00": "08:00:00",
        "8:00:07": "08:00:07",
        "24:00": "24:00",
        None: None,
    },
    parsing.parse_calendar_date: {
        "3/4/2025": date(2025, 3, 4),
        "02/29/2024": date(2024, 2, 29),
        "2/29/2025": None,
        "23/6/2025": None,
        "3/4/25": None,
        "1/1/0000": None,
    },
    parsing.parse_iso_timestamp: {
        "2025-03-30 03:30:00": at("2025-03-30 03:30"),
        "2025-03-04T10:00:05": None,
        "2025-03-04 10:00:60": None,
        "2025-03-04 10:00:05\n": None,
    },
    parsing.parse_timesheet_timestamp: {
        "04/03/2025 05:30 PM": at("2025-03-04 17:30"),
        "04/03/2025 12:05 aM": at("2025-03-04 00:05"),
        "30/03/2025 03:30 AM": at("2025-03-30 03:30"),
        "03/14/2025 05:30 PM": None,
        "04/03/2025 17:30 PM": None,
        "٠٤/03/2025 05:30 PM": None,
    },
    parsing.parse_meeting_timestamp: {
        "3/4/25, 9:55:00 AM": at("2025-03-04 09:55"),
        "12/31/68, 12:00:01 PM": at("2068-12-31 12:00:01"),
        "1/1/69, 12:00:00 AM": at("1969-01-01 00:00"),
        "3/4/2025, 9:55:00 AM": None,
        "": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_strip_text_and_file_stem_match_python_on_boundary_characters(spark):
    affixes = ["", " ", "\t", " \xa0 ", "\u3000", "!", "~", ".", "ș", "🌴"]
    values = [
        prefix + middle + suffix
        for prefix in affixes
        for middle in ("", "a. ș")
        for suffix in affixes
    ]
    assert evaluate(spark, text.strip_text, values) == [
        value.strip() for value in values
    ]
    assert evaluate(spark, labels.file_stem, values) == [
        value.rsplit(".", 1)[0] for value in values
    ]


def test_split_date_time_requires_both_date_and_time(spark):
    cells = [" 3/4/2025  07:00 PM", "3/4/2025", "2025-03-04 07:00", "3/4/2025  "]
    parts = evaluate(spark, lambda cell: struct(*parsing.split_date_time(cell)), cells)
    assert parts == [
        ("3/4/2025", "07:00 PM"),
        (None, None),
        (None, None),
        ("3/4/2025", " "),
    ]


def test_missing_time_defaults_to_midnight_and_invalid_time_returns_null(spark):
    inputs = [
        (date(2025, 3, 30), time_of_day)
        for time_of_day in ("03:30:00", None, "25:10:00", "noonish")
    ]
    timestamps = evaluate(
        spark, parsing.combine_date_clock, inputs, "day date, clock string"
    )
    assert timestamps == [at("2025-03-30 03:30"), at("2025-03-30"), None, None]


def test_duration_functions_match_python(spark):
    input_seconds = [
        *range(-200, 200),
        86_399,
        86_400,
        93_784,
        172_800,
        -86_400,
        -86_401,
        1_750_000_000,
    ]

    def build_duration_struct(seconds):
        return struct(
            durations.format_duration(seconds),
            durations.duration_minutes(seconds),
            durations.round_hours(seconds),
            durations.round_hours(seconds, 8),
        )

    def expected_hours(seconds, hours_per_day):
        return float(
            (Decimal(seconds) * hours_per_day / 86400).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )

    assert evaluate(spark, build_duration_struct, input_seconds, "seconds bigint") == [
        (
            str(timedelta(seconds=s)),
            round(Fraction(s, 6)) / 10,
            expected_hours(s, 24),
            expected_hours(s, 8),
        )
        for s in input_seconds
    ]


def test_whole_minutes_truncates_toward_zero_and_ignores_dst(spark):
    start = datetime(2025, 3, 30, 2, 0, 50)
    intervals = [
        (start, start + timedelta(seconds=seconds)) for seconds in (20, -90, 7259)
    ]
    schema = "start timestamp_ntz, end timestamp_ntz"
    assert evaluate(spark, durations.whole_minutes, intervals, schema) == [0, -1, 120]


def test_calendar_functions_match_python(spark):
    days = [
        date(year, 12, 20) + timedelta(n)
        for year in (1969, 2020, 2024)
        for n in range(25)
    ]

    def build_date_parts(day):
        functions = (dates.iso_week, dates.is_weekend, dates.day_name, dates.week_start)
        return struct(*(function(day) for function in functions))

    def expected_date_parts(day):
        monday = day - timedelta(day.weekday())
        return (
            day.isocalendar().week,
            day.weekday() > 4,
            f"{day:%A}".upper().ljust(9),
            monday,
        )

    assert evaluate(spark, build_date_parts, days, "day date") == list(
        map(expected_date_parts, days)
    )


def test_workday_numbers_are_consecutive(spark):
    days = [
        day
        for n in range(30)
        if (day := date(1969, 12, 15) + timedelta(n)).weekday() < 5
    ]
    numbers = evaluate(spark, dates.workday_number, days, "day date")
    assert numbers == list(range(numbers[0], numbers[0] + len(days)))
    assert evaluate(spark, dates.workday_date, numbers, "number bigint") == days


def test_ceil_minute(spark):
    timestamps = [
        at("2025-03-30 02:59"),
        at("2025-03-30 02:59:00.000001"),
        at("2025-03-31 23:59:30"),
    ]
    assert evaluate(spark, dates.ceil_minute, timestamps, "instant timestamp_ntz") == [
        at("2025-03-30 02:59"),
        at("2025-03-30 03:00"),
        at("2025-04-01"),
    ]
