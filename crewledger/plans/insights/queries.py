"""Entry points for analytics beyond the standard reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.plans.insights import (
    absence,
    estimates,
    organisation,
    sessions,
    workload,
)
from crewledger.plans.warehouse.views import LiveViews
from crewledger.sources.inputs import Inputs


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each employee's overlapping and duplicate absences to avoid double-counting hours."""
    return absence.absence_spells(LiveViews(spark, data_dir))


def employee_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily work, training and absence totals for each employee."""
    return absence.daily_activity(LiveViews(spark, data_dir))


def timesheet_absence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find work booked in timesheets while the calendar shows the employee as absent."""
    return absence.find_absence_conflicts(LiveViews(spark, data_dir))


def leave_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the annual leave declared in calendars with the leave booked in timesheets."""
    return absence.reconcile_leave(LiveViews(spark, data_dir))


def missed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sessions each employee missed in their disciplines, flagging excused absences."""
    return sessions.missed_sessions(LiveViews(spark, data_dir))


def session_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendee count and peak concurrent attendance for each session."""
    return sessions.session_turnout(LiveViews(spark, data_dir))


def timesheet_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping timesheet entries for the same employee."""
    return workload.find_overlapping_entries(LiveViews(spark, data_dir))


def timesheet_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many other entries each double-booked entry overlaps, with no upper limit."""
    return workload.count_entry_overlaps(LiveViews(spark, data_dir))


def missing_timesheet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive working days on which an employee has no timesheet entries."""
    return workload.find_timesheet_gaps(LiveViews(spark, data_dir))


def weekly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's weekly hours to a 40-hour week, with a four-week moving average."""
    return workload.weekly_overtime(LiveViews(spark, data_dir))


def project_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hours and headcount by contractor, project and task, with subtotals for billing."""
    return workload.project_rollup(LiveViews(spark, data_dir))


def employee_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attendance, absence and work per employee, including those with no activity."""
    return workload.build_scorecard(LiveViews(spark, data_dir))


def mentor_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of employees who are connected by shared mentors and scheduled together."""
    inputs = Inputs(spark, data_dir)
    return organisation.find_mentor_groups(inputs["employees"], inputs["mentors"])


def approx_project_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employees on each project, per month and overall."""
    views = LiveViews(spark, data_dir)
    return estimates.project_headcount(views.entries, views.people)


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of attendance duration per discipline."""
    return estimates.attendance_quantiles(LiveViews(spark, data_dir).staged_attendance)


def approx_unclassified_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent calendar summaries with no keyword match, to suggest new rules."""
    return estimates.frequent_unclassified(Inputs(spark, data_dir)["calendar_events"])
