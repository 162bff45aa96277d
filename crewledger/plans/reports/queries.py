"""Entry points for the standard reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from crewledger.plans.reports import absences, attendance
from crewledger.plans.reports.publishing import publish
from crewledger.plans.reports.time_worked import in_days, in_hours, sum_seconds_worked
from crewledger.plans.warehouse.build import build_star_schema
from crewledger.plans.warehouse.views import LiveViews, StoredViews
from crewledger.schemas import DEFAULT_LOAD_TIME
from crewledger.sinks.store import Store
from crewledger.sources.inputs import Inputs


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
    file_format: str = "parquet",
) -> DataFrame:
    """Build the warehouse and write all nineteen reports from it, as Parquet or CSV."""
    store = Store.at(spark, output_dir)
    snapshot = build_star_schema(store, Inputs(spark, data_dir), load_time)
    return publish(store, StoredViews(snapshot), file_format)


def sessions_attended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct class sessions each employee attended."""
    return attendance.sessions_attended(LiveViews(spark, data_dir))


def sessions_attended_vs_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's attended session count and the total number of sessions held."""
    return attendance.sessions_attended_vs_available(LiveViews(spark, data_dir))


def session_attendance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a YES/NO attendance flag per employee for each of the fifteen core sessions."""
    return attendance.session_attendance_matrix(LiveViews(spark, data_dir))


def attendance_by_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attendance records per employee name in each of the six core disciplines."""
    return attendance.attendance_by_discipline(LiveViews(spark, data_dir))


def absence_hours_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return absence hours per employee and reason, counting annual leave as eight hours a day."""
    return absences.absence_hours_by_reason(LiveViews(spark, data_dir))


def absence_hours_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elapsed absence hours per employee across all reasons."""
    return absences.absence_hours_total(LiveViews(spark, data_dir))


def absence_reason_flags(
    spark: SparkSession, data_dir: str, window: tuple[date, date] = absences.FLAG_WINDOW
) -> DataFrame:
    """Flag each employee's absence reasons, for absences that start within the date window."""
    return absences.absence_reason_flags(LiveViews(spark, data_dir), window)


def days_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight-hour days worked per employee."""
    return in_days(sum_seconds_worked(LiveViews(spark, data_dir), "employee"))


def days_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight-hour days worked per employee and project."""
    return in_days(sum_seconds_worked(LiveViews(spark, data_dir), "project"))


def days_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight-hour days worked per employee and task, across projects."""
    return in_days(sum_seconds_worked(LiveViews(spark, data_dir), "task"))


def days_by_work_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight-hour days worked per employee and work type."""
    return in_days(sum_seconds_worked(LiveViews(spark, data_dir), "work_type"))


def days_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight-hour days worked per employee and timesheet entry location."""
    return in_days(sum_seconds_worked(LiveViews(spark, data_dir), "location"))


def days_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight-hour days worked per employee and ISO week number."""
    return in_days(sum_seconds_worked(LiveViews(spark, data_dir), "week"))


def hours_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours worked per employee."""
    return in_hours(sum_seconds_worked(LiveViews(spark, data_dir), "employee"))


def hours_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours worked per employee and project."""
    return in_hours(sum_seconds_worked(LiveViews(spark, data_dir), "project"))


def hours_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours worked per employee and task, across projects."""
    return in_hours(sum_seconds_worked(LiveViews(spark, data_dir), "task"))


def hours_by_work_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours worked per employee and work type."""
    return in_hours(sum_seconds_worked(LiveViews(spark, data_dir), "work_type"))


def hours_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours worked per employee and timesheet entry location."""
    return in_hours(sum_seconds_worked(LiveViews(spark, data_dir), "location"))


def hours_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours worked per employee and ISO week number."""
    return in_hours(sum_seconds_worked(LiveViews(spark, data_dir), "week"))
