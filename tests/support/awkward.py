"""Small input tables covering edge cases, including hot keys, ties and duplicates.

All names, addresses and malformed values are synthetic.
"""

import random
from datetime import datetime, timedelta

from tests.support.exports import (
    REPORT_HEADERS,
    grid,
    make_participant,
    make_text_report,
    workbook,
)

RECEIVED_AT = datetime(2025, 9, 1)
NAMES = [
    "Ada Alder",
    "ada alder ",
    "Bo Birch",
    "Ștefi Țeapă",
    "Cy Cedar",
    "Cy Cedor",
    " ",
    "Al",
]
NAME_VARIANTS = [
    "ADA ALDER",
    "Ada-Alder",
    "Cy Cedir",
    "Stefi Țeapa",
    "A",
    "",
    "Bo Birch\xa0",
    "ă" * 51,
]

# Dates around a year end, a daylight-saving gap, a month end and the reporting window.
DAYS = [
    first + timedelta(days=offset)
    for first in (datetime(2024, 12, 26), datetime(2025, 3, 27), datetime(2025, 6, 23))
    for offset in range(10)
]


def _sample_with_outliers(rng, typical, *outliers):
    return rng.choice(outliers) if rng.random() < 0.12 else typical


def _random_timestamp(rng):
    return rng.choice(DAYS) + timedelta(minutes=30 * rng.randrange(48))


def _name(rng):
    return rng.choice([NAMES[0]] * 7 + NAMES + NAME_VARIANTS)


def _make_entry(rng):
    start = _random_timestamp(rng)
    end = start + timedelta(minutes=rng.choice([-30, 0, 1, 30, 30, 90, 480]))
    start_text, end_text = (f"{time:%d/%m/%Y %I:%M %p}" for time in (start, end))
    malformed = [
        "",
        None,
        "31/02/2025 09:00 AM",
        "1/04/2025 09:00 AM",
        "01/04/2025 00:30 AM",
    ]
    project, task = rng.choice([(1, 1), (3, 1), (3, 3), (4, 3), (5, 1)])
    return {
        "employee_id": _sample_with_outliers(
            rng, rng.choice([1, 1, 1, 2, 3, 4, 5, 7]), None, 99
        ),
        "project_id": _sample_with_outliers(rng, project, None, 9, 4),
        "task_id": _sample_with_outliers(rng, task, None, 8),
        "location": _sample_with_outliers(
            rng, "AAA", None, "", "aaa ", "ș" * 5, "ș" * 6
        ),
        "work_type": _sample_with_outliers(
            rng, rng.choice(["remote", " Remote ", "site"]), None, "", "x" * 101
        ),
        "start_date": _sample_with_outliers(
            rng, start_text, start_text.lower(), start_text + "\n", *malformed
        ),
        "end_date": _sample_with_outliers(
            rng, end_text, end_text.lower(), end_text + " ", None
        ),
    }


def _make_timesheet_rows(rng):
    overlapping_entries = [
        {
            "employee_id": 1,
            "project_id": 3,
            "task_id": 3,
            "start_date": f"24/06/2025 {rng.randint(1, 6):02}:00 PM",
            "end_date": f"24/06/2025 {rng.randint(6, 9):02}:{rng.choice(['00', '20'])} PM",
        }
        for _ in range(50)
    ]
    return [
        {
            **entry,
            "id_timesheet": 2 * index - 10,
            "created_at": _random_timestamp(rng) + timedelta(days=rng.choice([0, 45])),
            "source_file": rng.choice(["hot.csv", f"week{rng.randrange(300)}.csv"]),
        }
        for index, entry in enumerate(
            [_make_entry(rng) for _ in range(900)] + overlapping_entries
        )
    ]


def _add_duplicates(rng, records):
    return records + rng.choices(records, k=len(records) // 4) + [records[0]] * 20


def _make_update(rng, update_id):
    offset_micros = rng.choice([0, 0, 1, 30_000_000])
    month_start = datetime(2025, rng.randint(1, 10), 1)
    return {
        "update_id": update_id,
        "employee_id": rng.choice([1, 1, 1, 2, 3, 4, 99]),
        "changed_at": rng.choice([_random_timestamp(rng), month_start])
        + timedelta(microseconds=offset_micros),
        "name": _sample_with_outliers(rng, "Ada Alder", "Ada Ash", None, "", "ă" * 51),
        "location": _sample_with_outliers(
            rng, rng.choice(["AAA", "AAA", "BBB"]), None, "", "x" * 51
        ),
        "dev_id": _sample_with_outliers(rng, 1, None, 9),
        "data_id": _sample_with_outliers(rng, 1, None, 3),
        "coord_id": _sample_with_outliers(rng, rng.choice([1, 1, 2, None]), 3),
    }


def _make_event(rng, line_no):
    city = rng.choice(["Bucuresti", "Cluj", "Pitesti"])
    start = _random_timestamp(rng)
    end = start + timedelta(
        minutes=_sample_with_outliers(rng, rng.choice([30, 60, 90]), -60, 0, 1440, 4320)
    )

    def make_timestamp_cell(time):
        day = f"{time.month}/{time.day}/{time.year}"
        unpadded = f"{day} {time.hour}:{time:%M}"
        typical = f"{time:%m/%d/%Y %I:%M %p}" if city == "Bucuresti" else unpadded
        time_variants = [
            "7:05:09 pm",
            "0:30 AM",
            "8:00:18",
            "24:00",
            "25:10:00",
            "9:00 ",
            " ",
            "x" * 11,
        ]
        outliers = [
            None,
            "",
            day,
            f"{time:%Y-%m-%d %H:%M}",
            "2/30/2025 9:00",
            f"  {day}   9:00",
        ]
        return _sample_with_outliers(
            rng, typical, *outliers, *(f"{day} {variant}" for variant in time_variants)
        )

    summaries = [
        "Leave",
        "Concediu",
        "Example of leave",
        "Graduation",
        "MASTER",
        "Dentist ",
        None,
    ]
    return {
        "export_file": f"{city}.csv",
        "line_no": line_no,
        "city": _sample_with_outliers(rng, city, city, "Iasi"),
        "summary": rng.choice(summaries),
        **{column: make_timestamp_cell(start) for column in ("dtstart", "sdate")},
        **{column: make_timestamp_cell(end) for column in ("dtend", "edtate")},
        "attendee": _sample_with_outliers(
            rng, _name(rng), None, "", ";", 'Al; "Bo,\nB";\tBo Birch;', "a\\b\rc"
        ),
        "exported_at": start,
    }


def _make_attendance_line(rng):
    discipline = rng.choice(["ETL", "ETL", "PLSQL", "etl", "Ștampile", ""])
    session_number = rng.randint(1, 6)
    join = DAYS[5 * session_number - 2] + timedelta(
        hours=3, seconds=900 * rng.randrange(8)
    )
    leave = join + timedelta(seconds=rng.choice([-90, 0, 20, 900, 1800, 200_000]))
    file_name = f"Processed_{discipline}_Session{session_number}.csv"
    malformed_names = [
        f"{file_name}.bak",
        "Processed_Kickoff.csv",
        f"Processed_{'x' * 51}.csv",
    ]
    return {
        "file_name": _sample_with_outliers(
            rng, file_name, "ETL_Session9_Processed_b.csv", *malformed_names
        ),
        "name": _sample_with_outliers(rng, _name(rng), None),
        "first_join": _sample_with_outliers(
            rng, str(join), "Join Time", None, "2025-02-30 10:00:00", f"{join} "
        ),
        "last_leave": _sample_with_outliers(
            rng, str(leave), "", leave.isoformat(), "2025-03-04 24:00:00"
        ),
        "in_meeting_duration": _sample_with_outliers(rng, "1h", "", "x" * 21),
        "email": _sample_with_outliers(
            rng, f"a{rng.randrange(300)}@example.org", None, " ", " A1@Example.org"
        ),
        "participant_id": rng.choice([None, "", f"a{rng.randrange(300)}@example.org"]),
        "role": rng.choice([None, "Organizer", "Attendee "]),
        "duration_minutes": _sample_with_outliers(
            rng, f"{rng.uniform(-5, 99):.1f}", "NaN", "1e3", "9,5", None
        ),
    }


def make_meeting_files():
    ada = make_participant("Ada Alder")
    organizer = make_participant("Oz Oak", role=" ORGANIZER ")
    participants = [
        ada,
        ada,
        organizer,
        make_participant(
            'Birch, "Bo"\t', "3/4/25, 10:00:17 am", "3/4/25, 10:00:00 AM", ""
        ),
        make_participant("Ștefi 🌴", "1/1/70, 12:00:00 AM", role="\xa0Co-organizer"),
        make_participant("", "3/30/25, 3:30:00 AM", "3/31/25, 3:30:15 AM"),
    ]
    missing_leave = make_participant("Al", leave="")
    invalid_join = make_participant("Oz", join="2/30/25, 1:00:00 PM", role="organizer")
    return {
        "ETL_Session1.csv": make_text_report(grid(*participants)),
        "ETL_Session1.xlsx": workbook({"Report": grid(*participants, missing_leave)}),
        "ETL_Session2.csv": make_text_report(grid(organizer), "utf-16-be", "\n"),
        "ETL_Session3.csv": make_text_report(grid(ada, missing_leave)),
        "_Session1.csv": make_text_report(
            grid(["x", *ada[::-1]], titles=["Camera", *REPORT_HEADERS[::-1]])
        ),
        "Odd name=1% ș.v2_Session1.csv": make_text_report(
            grid(*participants), "utf-16-be"
        ),
        f"{'L' * 50}_Session1.csv": make_text_report(grid(ada)),
        f"{'Very long ' * 23}_Session1.csv": make_text_report(grid(ada)),
        f"{'Very long ' * 23}_Session2.csv": make_text_report(grid(ada, ada)),
        ".Dot_Session1.csv": make_text_report(grid(ada)),
        "C++ [a]{b}*?_Session1.csv": make_text_report(grid(ada)),
        "Empty_Session1.csv": b"",
        "BadTime_Session1.csv": make_text_report(grid(ada, invalid_join)),
        "NoStart_Session1.csv": make_text_report(grid(ada, start="Guests")),
        "NoEnd_Session1.csv": make_text_report(grid(ada, end=None)),
        "NoHeader_Session1.csv": make_text_report(grid(titles=[])),
        "NoRole_Session1.csv": make_text_report(
            grid(ada[:-1], titles=REPORT_HEADERS[:-1])
        ),
        "Cut_Session1.csv": make_text_report(grid(ada))[:-1],
        "HalfPair_Session1.csv": make_text_report(grid(ada)) + b"\x00\xd8",
        "Narrow_Session1.csv": make_text_report(grid(ada), "utf-8"),
        "Upper_Session1.CSV": make_text_report(grid(ada)),
        "Two_Session1.xlsx": workbook(
            {"Cover": grid(invalid_join), "Participants": grid(ada)}, True
        ),
        "Few_Session1.xlsx": workbook(
            {"Report": grid(ada[:3], titles=REPORT_HEADERS[:3], end=None)}
        ),
        "BadTime_Session2.xlsx": workbook({"Report": grid(ada, invalid_join)}),
        "NoHeader_Session2.xlsx": workbook({"Report": [["Title"], ada]}),
        "Torn_Session1.xlsx": workbook({"Report": grid(ada)})[:200],
    }


def inbox_files():
    """Return a mapping of inbox file name to ``(kind, text)``."""
    timesheet_header = "\ufeffid_employee,id_project,id_task,location,work_type,Start _date,End_sate\r\n"
    workday = "04/03/2025 09:00 AM,04/03/2025 05:00 PM\r\n"
    roster_header = "name,location,dev_id,data_id,coord_id\r\n"
    return {
        "Bucuresti_1.csv": (
            "calendar",
            "SUMMARY,DTSTART,DTEND,LOCATION,ATTENDEE,URL\r"
            '"Lab, ""Exam""","03/04/2025 01:00 PM","03/04/2025 04:15 PM",""North" Hall","Al",\r'
            '"Exam","03/05/2025 10:30 AM","03/05/2025 12:00 PM","","",\r\r',
        ),
        "Cluj_1.csv": (
            "calendar",
            "SUMMARY,DTSTART,DTEND,ATTENDEE,SDATE,EDTATE\r\n"
            + "Seminar,3/6/2025 11:00,3/6/2025 14:00,Cy Cedar,3/6/2025 8:00,3/6/2025 11:00\r\n"
            * 2,
        ),
        "Pitesti_1.csv": (
            "calendar",
            "ATTENDEE,SUMMARY,DTSTART,DTEND\nAl; Bo Birch;,,3/7/2025 9:30,3/7/2025 11:00\n\nAl,x,,",
        ),
        "Iasi_1.csv": (
            "calendar",
            "DTSTART,DTEND,ATTENDEE\n3/7/2025 9:30,3/7/2025 9:45,Al",
        ),
        "b.csv": (
            "timesheet",
            f'{timesheet_header}1,1,1,AAA,remote ,{workday}one,1,1,,,{workday}\r\n2,3,3,,"a,b",{workday}',
        ),
        "Z.csv": (
            "timesheet",
            f"{timesheet_header}3,3,1,BBB,site,{workday}1.0,1,1,,,{workday}",
        ),
        "header only.csv": ("timesheet", timesheet_header),
        "ș.csv": (
            "roster",
            f'{roster_header}"Elm, Eve",,1,,2\r\n,AAA,,,\r\nFay,AAA,none,,\r\nGus,A,,9,\r\n',
        ),
        "roster.csv": (
            "roster",
            f"{roster_header}Dee ,CCC,,,\r\nDee ,CCC,,,\r\n{'ă' * 51},,,,\r\n",
        ),
        "dev_2.csv": ("dev", 'name\r\nHal \r\n""\r\n\r\n"Ivy, I"\r\n'),
        "dev_10.csv": ("dev", f"name\r\nHal \r\n{'ă' * 51}\r\n"),
        "data.csv": ("data", "name\r\nJo\r\n"),
    }


def make_edge_case_tables():
    rng = random.Random(7)
    mentor_ids = [
        (1, 1, 1),
        (2, 1, 1),
        (2, None, None),
        (3, 2, None),
        (9, 9, 9),
        (9, 9, 2),
    ]
    edits = [
        {
            **_make_entry(rng),
            "edit_id": edit_id,
            "id_timesheet": rng.choice([0, rng.randrange(60)]),
            "edited_at": rng.choice(DAYS[:3]),
        }
        for edit_id in range(200)
    ]
    return {
        "employees": [
            (
                employee_id,
                name,
                ["AAA", "", None][employee_id % 3],
                *mentor_ids[(employee_id - 1) % 6],
            )
            for employee_id, name in enumerate(
                [*NAMES, "Ada Alder", "Idle Ida"], start=1
            )
        ],
        "mentors": [(3, "dev", "Mo ")]
        + [
            (n, kind, f"{kind} {n}")
            for kind in ("dev", "data", "coordinator")
            for n in (1, 2)
        ],
        "projects": [
            (1, None, None),
            (3, "Acme", "Same"),
            (4, "Acme", "Same"),
            (5, None, "Other"),
        ],
        "tasks": [(1, None), (3, "Build")],
        "project_tasks": [
            (1, 1),
            (3, 1),
            (3, 3),
            (4, 3),
            (5, 1),
            (9, 1),
            (3, 8),
            (3, 3),
        ],
        "timesheet_rows": _make_timesheet_rows(rng),
        "timesheet_edits": _add_duplicates(rng, edits),
        "employee_updates": _add_duplicates(
            rng, [_make_update(rng, update_id) for update_id in range(200)]
        ),
        "calendar_events": [_make_event(rng, line_no) for line_no in range(700)],
        "attendance_rows": _add_duplicates(
            rng, [_make_attendance_line(rng) for _ in range(500)]
        ),
        "meeting_reports": [
            (name, RECEIVED_AT, data) for name, data in make_meeting_files().items()
        ],
        "inbox_files": [
            (name, kind, RECEIVED_AT, text.encode())
            for name, (kind, text) in inbox_files().items()
        ],
    }
