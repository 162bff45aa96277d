"""Builders for the three fact tables.

Calendars and meeting reports identify people only by name, so their rows are keyed by ``name_key``
and then inner-joined to employees. The join drops unmatched names and produces one row per
employee when several employees share a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crewledger.functions.durations import hours_between, whole_minutes
from crewledger.functions.labels import discipline_of, session_label_of
from crewledger.functions.text import name_key
from crewledger.operators.columns import compute_once
from crewledger.plans.timesheets.validation import Lookups
from crewledger.schemas import HOURS_PER_WORKDAY

TIMESHEET_FACT_COLUMNS = (
    "employee_id",
    "employee_name",
    "project_id",
    "description",
    "task_id",
    "task_description",
    "location",
    "work_type",
    "created_at",
    "start_date",
    "end_date",
    "week_number",
    "hours_worked",
    "days_worked",
)


def add_name_key(df: DataFrame) -> DataFrame:
    """Add the ``name_key`` join key and drop rows where it is null."""
    return compute_once(df, name_key=name_key(col("name"))).dropna(subset="name_key")


def join_attendance_to_sessions(
    staged_attendance: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Join staged attendance to sessions by source file label, even if the dates differ."""
    source_file = col("source_file")
    keyed_attendance = compute_once(
        add_name_key(staged_attendance),
        discipline=discipline_of(source_file),
        session_name=session_label_of(source_file),
    )
    return keyed_attendance.join(sessions, ["discipline", "session_name"]).select(
        "name_key",
        "session_id",
        "discipline",
        "session_name",
        "session_date",
        "first_join",
        "last_leave",
        whole_minutes(col("first_join"), col("last_leave")).alias("duration_minutes"),
    )


def fact_attendance(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Build the attendance fact, with one row per attendance record and matching employee."""
    return attendance.join(employees, "name_key").select(
        "employee_id", "session_id", "first_join", "last_leave", "duration_minutes"
    )


def fact_absence_with_location(absences: DataFrame, employees: DataFrame) -> DataFrame:
    """Build the absence fact: one row per absence and matching employee, with roster location."""
    return absences.join(employees, "name_key").select(
        "employee_id",
        col("location").alias("employee_location"),
        "reason",
        "shour",
        "ehour",
        "sdate",
        "edate",
    )


def add_time_worked(
    entries: DataFrame, hours_per_day: float = HOURS_PER_WORKDAY
) -> DataFrame:
    """Add ``hours_worked`` and ``days_worked``, both unrounded."""
    hours = hours_between(col("start_date"), col("end_date"))
    return entries.withColumns(
        {"hours_worked": hours, "days_worked": hours / hours_per_day}
    )


def fact_timesheet(entries: DataFrame, lookups: Lookups) -> DataFrame:
    """Build the timesheet fact for known employees, with descriptions and time worked."""
    tasks = lookups.tasks.withColumnRenamed("description", "task_description")
    employee_names = lookups.employees.select(
        "employee_id", col("name").alias("employee_name")
    )
    # Join the roster first: it may need a shuffle, which should not include the descriptions.
    with_names = entries.join(employee_names, "employee_id")
    enriched = with_names.join(lookups.projects, "project_id").join(tasks, "task_id")
    return add_time_worked(enriched).select(*TIMESHEET_FACT_COLUMNS)
