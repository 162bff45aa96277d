"""Builders for the five dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, lit, lpad, row_number

from crewledger.functions.dates import date_parts, day_name, iso_week, trunc_day
from crewledger.functions.labels import discipline_of
from crewledger.operators.ordered import assign_identity
from crewledger.plans.roster.validation import get_mentor_lookup

MENTOR_NAME_COLUMNS = {
    "coord_id": "coordinator_name",
    "dev_id": "dev_mentor_name",
    "data_id": "data_mentor_name",
}


def with_mentor_name(rows: DataFrame, mentors: DataFrame, column: str) -> DataFrame:
    """Add the mentor name for the foreign key ``column``, or null if there is no match."""
    lookup = get_mentor_lookup(mentors, column).withColumnRenamed(
        "name", MENTOR_NAME_COLUMNS[column]
    )
    return rows.join(lookup, column, "left")


def dim_employee(employees: DataFrame, mentors: DataFrame) -> DataFrame:
    """Build the employee dimension, including coordinator, dev mentor and data mentor names."""
    for column in MENTOR_NAME_COLUMNS:
        employees = with_mentor_name(employees, mentors, column)
    return employees.select(
        "employee_id", "name", "location", *MENTOR_NAME_COLUMNS.values()
    )


def dim_session_discipline(staged_attendance: DataFrame) -> DataFrame:
    """Build the session dimension, with one row per discipline and day.

    Session names come from date order within each discipline, not from file labels.
    """
    daily_sessions = staged_attendance.groupBy(
        discipline_of(col("source_file")).alias("discipline"),
        trunc_day(col("first_join")).alias("session_date"),
    ).agg(
        F.min("first_join").alias("start_time"), F.max("last_leave").alias("end_time")
    )
    # Each discipline has at most one row per day, which bounds the window partition size.
    ordinal = row_number().over(
        Window.partitionBy("discipline").orderBy("session_date")
    )
    return (
        daily_sessions.withColumn(
            "session_name", concat_ws("", lit("Session"), ordinal)
        )
        .transform(
            assign_identity,
            "session_id",
            [asc_nulls_last("discipline"), "session_date"],
        )
        .select(
            "session_id",
            "discipline",
            "session_date",
            "session_name",
            "start_time",
            "end_time",
        )
    )


def dim_project(projects: DataFrame) -> DataFrame:
    """Build the project dimension."""
    return projects.select("project_id", "description")


def dim_task(tasks: DataFrame) -> DataFrame:
    """Build the task dimension."""
    return tasks.select("task_id", "description")


def dim_date(entries: DataFrame, column: str = "created_at") -> DataFrame:
    """Build the date dimension from the distinct dates in ``column``; gaps are not filled."""
    date = col("date_value")
    week = lpad(iso_week(date).cast("string"), 2, "0")
    days = entries.select(trunc_day(col(column)).alias("date_value")).distinct()
    return days.withColumns(
        {**date_parts(date), "day_name": day_name(date), "week_number": week}
    )
