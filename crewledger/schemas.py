"""Schemas for the input and loaded tables, and defaults shared across jobs."""

from __future__ import annotations

from datetime import datetime

_EMPLOYEE_FIELDS = (
    "name string, location string, dev_id bigint, data_id bigint, coord_id bigint"
)
_ENTRY_FIELDS = (
    "employee_id bigint, project_id bigint, task_id bigint, location string, work_type string, "
    "start_date string, end_date string"
)
_ATTENDANCE_FIELDS = (
    "file_name string, name string, first_join string, last_leave string, "
    "in_meeting_duration string, email string, participant_id string, role string, "
    "calculated_duration string, duration_minutes string"
)

INPUT_SCHEMAS = {
    "employees": f"employee_id bigint, {_EMPLOYEE_FIELDS}",
    "employee_updates": (
        f"update_id bigint, employee_id bigint, changed_at timestamp_ntz, {_EMPLOYEE_FIELDS}"
    ),
    "mentors": "mentor_id bigint, kind string, name string",
    "projects": "project_id bigint, contractor string, description string",
    "tasks": "task_id bigint, description string",
    "project_tasks": "project_id bigint, task_id bigint",
    "timesheet_rows": (
        f"id_timesheet bigint, {_ENTRY_FIELDS}, created_at timestamp_ntz, source_file string"
    ),
    "timesheet_edits": (
        f"edit_id bigint, id_timesheet bigint, edited_at timestamp_ntz, {_ENTRY_FIELDS}"
    ),
    "calendar_events": (
        "export_file string, line_no bigint, city string, summary string, dtstart string, "
        "dtend string, attendee string, sdate string, edtate string, notes string, "
        "location string, exported_at timestamp_ntz, reason_label string"
    ),
    "attendance_rows": _ATTENDANCE_FIELDS,
    "attendance_resaved": _ATTENDANCE_FIELDS,
    "meeting_reports": "file_name string, received_at timestamp_ntz, content binary",
    "inbox_files": "file_name string, kind string, received_at timestamp_ntz, content binary",
}

# Tables populated by the load jobs and used to build the star schema.
LOADED_SCHEMAS = {
    "timesheet": (
        "id_timesheet bigint, employee_id bigint, project_id bigint, task_id bigint, "
        "location string, work_type string, created_at timestamp_ntz, start_date timestamp_ntz, "
        "end_date timestamp_ntz, week_number int, origin string, edit_count bigint, "
        "edited_at timestamp_ntz, edit_id bigint"
    ),
    "stg_attendance": (
        "name string, first_join timestamp_ntz, last_leave timestamp_ntz, "
        "in_meeting_duration string, email string, participant_id string, role string, "
        "calculated_duration string, duration_minutes double, source_file string, "
        "etl_loaded_at timestamp_ntz"
    ),
    "stg_absence": (
        "name string, reason string, sdate date, shour string, edate date, ehour string, "
        "city string"
    ),
}

# Maps each mentor foreign key of an employee to the mentor kind it references.
MENTOR_KINDS = {"dev_id": "dev", "data_id": "data", "coord_id": "coordinator"}

LEAVE_PROJECT_ID = 1
HOURS_PER_WORKDAY = 8

# Jobs never read the wall clock, so reruns are deterministic. Scheduled runs pass a load time.
DEFAULT_LOAD_TIME = datetime(2025, 10, 1)
