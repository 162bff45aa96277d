"""Warehouse views for reports, derived from the input tables or read from a stored snapshot.

Reports aggregate before joining to employees. On live views they group by name key, so the employee
join never shuffles or fans out fact rows. On stored views they group by employee ID.
"""

from __future__ import annotations

from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from crewledger.functions.durations import seconds_between
from crewledger.functions.text import name_key
from crewledger.operators.joins import join_aggregate
from crewledger.plans.absences.staging import staged_absences
from crewledger.plans.attendance.staging import staged_attendance
from crewledger.plans.timesheets.validation import Lookups, filter_bookable_entries
from crewledger.plans.warehouse import dimensions, facts
from crewledger.sinks.store import Snapshot
from crewledger.sources.inputs import Inputs


class Views(Protocol):
    """Interface to the facts and dimensions used by reports.

    Attributes:
        person: Name of the join key from ``attendance`` and ``absences`` to ``people``.
        people: All employees, with ``employee_id``, ``employee_name``, ``location`` and the
            ``person`` join key.
        coordinated_people: ``people`` with ``coordinator_name``.
        sessions: The session dimension.
        attendance: Attendance rows with their ``session_id``.
        described_attendance: ``attendance`` with the session's discipline, name and date.
        absences: Staged absences.
        entries: Timesheet entries with their duration in ``seconds``. An entry is valid only if
            its ``employee_id`` is in ``people``.
        projects: The project dimension.
        tasks: The task dimension.
    """

    person: str
    people: DataFrame
    coordinated_people: DataFrame
    sessions: DataFrame
    attendance: DataFrame
    described_attendance: DataFrame
    absences: DataFrame
    entries: DataFrame
    projects: DataFrame
    tasks: DataFrame


class LiveViews:
    """:class:`Views` derived from the input tables, each built lazily on first access."""

    person = "name_key"

    def __init__(self, spark: SparkSession, data_dir: str):
        self.inputs = Inputs(spark, data_dir)

    @cached_property
    def people(self) -> DataFrame:
        employees = self.inputs["employees"].withColumn(
            "name_key", name_key(col("name"))
        )
        return employees.withColumnRenamed("name", "employee_name")

    @cached_property
    def coordinated_people(self) -> DataFrame:
        return dimensions.with_mentor_name(
            self.people, self.inputs["mentors"], "coord_id"
        )

    @cached_property
    def staged_attendance(self) -> DataFrame:
        return staged_attendance(self.inputs["attendance_rows"])

    @cached_property
    def staged_absences(self) -> DataFrame:
        return staged_absences(self.inputs["calendar_events"])

    @cached_property
    def sessions(self) -> DataFrame:
        return dimensions.dim_session_discipline(self.staged_attendance)

    @cached_property
    def attendance(self) -> DataFrame:
        return facts.join_attendance_to_sessions(self.staged_attendance, self.sessions)

    @property
    def described_attendance(self) -> DataFrame:
        return self.attendance

    @cached_property
    def absences(self) -> DataFrame:
        return facts.add_name_key(self.staged_absences)

    @cached_property
    def entries(self) -> DataFrame:
        return filter_bookable_entries(
            self.inputs["timesheet_rows"], Lookups.of(self.inputs)
        )

    @cached_property
    def projects(self) -> DataFrame:
        return dimensions.dim_project(self.inputs["projects"])

    @cached_property
    def tasks(self) -> DataFrame:
        return dimensions.dim_task(self.inputs["tasks"])


class StoredViews:
    """:class:`Views` backed by a snapshot of the stored warehouse."""

    person = "employee_id"

    def __init__(self, snapshot: Snapshot):
        self.people = snapshot.read("dim_employee").withColumnRenamed(
            "name", "employee_name"
        )
        self.coordinated_people = self.people
        self.sessions = snapshot.read("dim_session_discipline")
        self.attendance = snapshot.read("fact_attendance")
        self.described_attendance = self.attendance.join(self.sessions, "session_id")
        self.absences = snapshot.read("fact_absence_with_location")
        self.entries = snapshot.read("fact_timesheet").withColumn(
            "seconds", seconds_between(col("start_date"), col("end_date"))
        )
        self.projects = snapshot.read("dim_project")
        self.tasks = snapshot.read("dim_task")


def join_totals(
    views: Views, employees: DataFrame, totals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``totals`` to ``employees`` on ``views.person``, handling skew from shared names."""
    if views.person == "employee_id":
        return employees.join(totals, views.person, how)
    return join_aggregate(employees, totals, [views.person], how)


def expand_to_employees(views: Views, df: DataFrame) -> DataFrame:
    """Re-key ``df`` from ``views.person`` to ``employee_id``, one row per matching employee."""
    if views.person == "employee_id":
        return df
    employees = views.people.select(views.person, "employee_id")
    return df.join(employees, views.person).drop(views.person)


def add_employee_count(views: Views, df: DataFrame) -> DataFrame:
    """Add the number of matching employees as ``employees`` and drop unmatched rows."""
    counts = views.people.groupBy(views.person).agg(count("*").alias("employees"))
    return join_aggregate(df, counts, [views.person])
