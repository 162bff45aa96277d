"""Test dataset of four fictional employees over two weeks, small enough to verify by hand.

23 June 2025 is a Monday. Al logs work and leave, Bo has overlapping entries and changes location
and coordinator, Cy only attends training sessions, and Di has no activity.
"""

from datetime import datetime

_LOAD_TIME = datetime(2025, 7, 5, 8)


def _make_entry(entry_id, employee_id, project_id, day, start, end, work_type="site"):
    timestamps = (f"{day}/2025 {time_of_day}" for time_of_day in (start, end))
    return (
        entry_id,
        employee_id,
        project_id,
        project_id,
        "AAA",
        work_type,
        *timestamps,
        _LOAD_TIME,
        "week.csv",
    )


def _make_attendance_row(file_stem, name, day, join_time, leave_time):
    return (
        f"Processed_{file_stem}.csv",
        name,
        f"2025-06-{day} {join_time}:00",
        f"2025-06-{day} {leave_time}:00",
    )


TINY_TABLES = {
    "employees": [
        (1, "Al Ash", "AAA", 1, None, 1),
        (2, "Bo Birch", "AAA", 1, 1, 1),
        (3, "Cy Cedar", "QUAY", None, 1, None),
        (4, "Di Dale", None, None, None, 1),
    ],
    "mentors": [
        (1, "dev", "Dev"),
        (1, "data", "Dat"),
        (1, "coordinator", "Mo"),
        (2, "coordinator", "Ny"),
    ],
    "projects": [(1, None, "Leave"), (2, "Acme", "Bridge")],
    "tasks": [(1, "Rest"), (2, "Build")],
    "project_tasks": [(1, 1), (2, 2)],
    "timesheet_rows": [
        _make_entry(1, 1, 2, "23/06", "09:00 AM", "05:00 PM"),
        _make_entry(2, 1, 2, "24/06", "09:00 AM", "01:00 PM", "remote"),
        _make_entry(3, 1, 1, "26/06", "09:00 AM", "05:00 PM"),
        _make_entry(4, 1, 1, "01/07", "09:00 AM", "11:00 AM"),
        _make_entry(5, 2, 2, "23/06", "09:00 AM", "11:00 AM"),
        _make_entry(6, 2, 2, "23/06", "10:30 AM", "12:30 PM"),
        _make_entry(7, 2, 2, "24/06", "09:00 AM", "11:00 AM"),
        _make_entry(8, 2, 2, "28/06", "09:00 AM", "11:00 AM"),
    ],
    "timesheet_edits": [
        (
            1,
            1,
            _LOAD_TIME,
            *_make_entry(1, 1, 2, "23/06", "09:00 AM", "04:30 PM")[1:-2],
        ),
        (
            2,
            7,
            _LOAD_TIME,
            *_make_entry(7, 2, 2, "02/07", "09:00 AM", "11:00 AM")[1:-2],
        ),
        (
            3,
            8,
            _LOAD_TIME,
            *_make_entry(8, 2, 2, "27/06", "09:00 AM", "10:00 AM")[1:-2],
        ),
    ],
    "employee_updates": [(1, 2, datetime(2025, 6, 24), "Bo Birch", "BBB", 1, 1, 2)],
    "calendar_events": [
        (
            "c.csv",
            1,
            "Pitesti",
            "Exam",
            "6/24/2025 12:00",
            "6/24/2025 14:00",
            "Al Ash; Bo Burch",
        ),
        (
            "c.csv",
            2,
            "Pitesti",
            "Dentist",
            "6/24/2025 13:00",
            "6/24/2025 15:30",
            "al ash",
        ),
        ("c.csv", 3, "Pitesti", "Leave", "6/26/2025 0:00", "6/29/2025 0:00", "Al Ash"),
    ],
    "attendance_rows": [
        _make_attendance_row("ETL_Session1", "Al Ash", 23, "10:00", "11:00"),
        _make_attendance_row("ETL_Session1", "Al Ash", 23, "10:15", "10:20"),
        _make_attendance_row("ETL_Session1", "Cy Cedar", 23, "10:30", "11:30"),
        _make_attendance_row("ETL_Session2", "Cy Cedar", 24, "14:00", "15:00"),
        _make_attendance_row("ETL_Session3", "Guest", 25, "10:00", "11:00"),
        _make_attendance_row("SDLC_Session2", "Bo Birch", 25, "12:00", "13:00"),
    ],
}
