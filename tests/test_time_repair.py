"""Tests for timestamp format inference and staging of repaired rows, using synthetic bad data."""

import pytest

from crewledger.functions.parsing import coerce_datetime
from crewledger.plans.quality import queries
from tests.support.frames import assert_same_rows, at, evaluate, rows, write_tables


def make_event(line_no, city, start, end, attendee="Al"):
    return (f"{city}.csv", line_no, city, "Exam", start, end, attendee, start, end)


@pytest.fixture
def repair(spark, tmp_path):
    def run_repair(**tables):
        result_df = queries.repair_free_form_times(
            spark, str(write_tables(tmp_path, **tables))
        )
        return rows(
            result_df.select("line_no", "name", "start_time", "end_time", "status")
        )

    return run_repair


def test_coerce_datetime_uses_first_matching_format_in_any_time_zone(spark):
    formats = ["d.M.yyyy H:mm", "M.d.yyyy H:mm", "yyyyMMdd"]
    raw_values = [
        "30.3.2025 3:30",
        "4.3.2025 9:05",
        "3.14.2025 9:05",
        "20250304",
        "3.4.25",
        None,
    ]
    assert evaluate(spark, lambda col: coerce_datetime(col, formats), raw_values) == [
        *map(
            at,
            ["2025-03-30 03:30", "2025-03-04 09:05", "2025-03-14 09:05", "2025-03-04"],
        ),
        None,
        None,
    ]


def test_repairs_only_rows_with_undeclared_timestamp_formats(repair):
    events = [
        make_event(1, "Bucuresti", "03/04/2025 01:00 PM", "3/4/2025 14:00 "),
        make_event(2, "Pitesti", "3/4/2025 01:00 PM", "3/5/2025"),
        make_event(3, "Cluj", "2025-03-04 9:00", "3/4/2025 8:00"),
        make_event(4, "Cluj", "5/6/2025", "13/6/2025"),
        make_event(5, "Cluj", "12/6/2025", "13/6/2025"),
        make_event(6, "Cluj", "6/1/2025", "13/6/2025"),
        make_event(7, "Cluj", "6/14/2025", "23/6/2025"),
    ]
    attendance_rows = [
        ("a.csv", "Al", "2025-03-04 10:00:00", "2025-03-04 11:00:00"),
        ("a.csv", "Name", "Join Time", "Leave Time"),
        ("a.csv", "Bo", "3/4/25, 9:55:00 AM", "still in call"),
    ]
    assert_same_rows(
        repair(calendar_events=events, attendance_rows=attendance_rows),
        [
            (2, "Al", at("2025-03-04 13:00"), at("2025-03-05"), "repaired"),
            (3, "Al", at("2025-03-04 09:00"), at("2025-03-04 08:00"), "reversed"),
            (4, "Al", at("2025-06-05"), at("2025-06-13"), "repaired"),
            (5, "Al", at("2025-06-12"), at("2025-06-13"), "repaired"),
            (6, "Al", at("2025-01-06"), at("2025-06-13"), "ambiguous"),
            (7, "Al", at("2025-06-14"), at("2025-06-23"), "ambiguous"),
            (None, "Bo", at("2025-03-04 09:55"), None, "unreadable"),
        ],
    )


def test_infers_day_month_order_from_row_file_or_format_pattern(repair):
    def make_row(file_stem, name, day):
        return (f"{file_stem}.csv", name, f"{day} 9:00", f"{day} 10:00")

    attendance_rows = [
        ("a.csv", "row", "4/3/2025 9:00", "4-Mar-2025 10:00"),
        make_row("b", "file, day first", "4/3/2025"),
        make_row("c", "file, month first", "3/4/2025"),
        make_row("d", "shape", "04.03.2025"),
        make_row("d", "nothing", "3/4/2025"),
        *[make_row("b", None, "14/3/2025"), make_row("c", None, "3/14/2025")] * 10,
        *[make_row("e", None, "14.03.2025"), make_row("d", None, "31/2/2025")] * 10,
    ]
    expected_times = at("2025-03-04 09:00"), at("2025-03-04 10:00")
    assert {
        name: tuple(rest)
        for _, name, *rest in repair(attendance_resaved=attendance_rows)
        if name
    } == {
        name: (*expected_times, "ambiguous" if name == "nothing" else "repaired")
        for _, name, *_ in attendance_rows[:5]
    }


def test_loading_repaired_rows_is_idempotent_and_preserves_all_columns(
    spark, store, tmp_path
):
    attendee_details = ("1h", "al@example.org", "", "Attendee", "1:00:00", "60.5")
    folder = write_tables(
        tmp_path / "inputs",
        calendar_events=[
            make_event(1, "Pitesti", "3/4/2025 9:00", "3/4/2025 10:00", "Sound"),
            make_event(
                2,
                "Pitesti",
                "3/4/2025 01:00 PM",
                "3/4/2025 14:00",
                f"Al; Bo;{'x' * 101}",
            ),
            make_event(3, "Pitesti", "3/4/2025 noonish", "3/4/2025 14:00", "Vague"),
            make_event(
                1, "Bucuresti", "2025-03-30T03:30:05", "3/30/2025 4:00:07 AM", "Cy"
            ),
        ],
        attendance_rows=[
            ("A.csv", "Sound", "2025-03-04 10:00:00", "2025-03-04 11:00:00")
        ],
        attendance_resaved=[
            *[
                (
                    "Processed_B.csv",
                    "Al",
                    "14.03.2025 10:00",
                    "14.03.2025 11:00",
                    *attendee_details,
                )
            ]
            * 2,
            ("Processed_B.csv", "Lost", "14.03.2025 10:00", "left early"),
            ("Processed_B.csv.bak", "Old", "14.03.2025 10:00", "14.03.2025 11:00"),
        ],
    )

    queries.load_repaired_rows(spark, str(folder), store.root)
    staged_rows = rows(queries.load_repaired_rows(spark, str(folder), store.root))

    def make_absence_row(city, name, start, end):
        return (
            "stg_absence",
            city,
            name,
            at(start),
            at(end),
            "EXAM",
            None,
            None,
            None,
            None,
        )

    attendance_fields = (
        "stg_attendance",
        "B",
        "Al",
        at("2025-03-14 10:00"),
        at("2025-03-14 11:00"),
        None,
    )
    assert_same_rows(
        staged_rows,
        [
            make_absence_row("Pitesti", "Al", "2025-03-04 13:00", "2025-03-04 14:00"),
            make_absence_row("Pitesti", "Bo", "2025-03-04 13:00", "2025-03-04 14:00"),
            make_absence_row(
                "Bucuresti", "Cy", "2025-03-30 03:30:05", "2025-03-30 04:00:07"
            ),
            *[(*attendance_fields, "al@example.org", None, "Attendee", 60.5)] * 2,
        ],
    )
    expected_names = {
        "stg_absence": ["Al", "Bo", "Cy", "Sound", "Vague"],
        "stg_absence_rejects": ["x" * 101],
        "stg_attendance": ["Al", "Al", "Sound"],
        "unrepaired_times": ["Lost", "Vague"],
    }
    for table, names in expected_names.items():
        assert sorted(row.name for row in store.read(table).collect()) == names
