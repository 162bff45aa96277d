"""Workload metrics per employee and project, derived from timesheets.

Window functions here run over one row per employee and day or week, so partition size is bounded
by the date range regardless of how many entries an employee has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    grouping,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from crewledger.functions.dates import (
    trunc_day,
    week_start,
    workday_date,
    workday_number,
)
from crewledger.functions.durations import (
    SECONDS_PER_HOUR,
    seconds_to_hours,
    whole_minutes,
)
from crewledger.operators.ordered import SUM, split_into_blocks
from crewledger.operators.overlaps import count_overlaps, find_overlapping_pairs
from crewledger.plans.reports.absences import sum_absence_hours
from crewledger.plans.reports.attendance import count_sessions
from crewledger.plans.timesheets.validation import filter_known_employees
from crewledger.plans.warehouse.views import LiveViews, Views, join_totals
from crewledger.session import checkpoint


def _entry_intervals(views: Views) -> DataFrame:
    """Return entries with a positive duration as intervals in minutes since midnight."""
    day = trunc_day(col("start_date"))

    def minute_of_day(timestamp_col: str) -> Column:
        return whole_minutes(day.cast("timestamp_ntz"), col(timestamp_col))

    return views.entries.filter(col("seconds") > 0).select(
        "employee_id",
        day.alias("work_date"),
        col("id_timesheet").alias("id"),
        minute_of_day("start_date").alias("start"),
        minute_of_day("end_date").alias("end"),
    )


def find_overlapping_entries(views: Views) -> DataFrame:
    """Return pairs of overlapping entries that belong to the same employee."""
    pairs = find_overlapping_pairs(
        _entry_intervals(views),
        ["employee_id", "work_date"],
        cell_length=30,
        key_filter=lambda keys_df: filter_known_employees(keys_df, views.people),
    )
    return pairs.select(
        "first_id",
        "second_id",
        "employee_id",
        "work_date",
        pairs.shared.alias("overlap_minutes"),
    )


def count_entry_overlaps(views: Views) -> DataFrame:
    """Return entries that overlap others of the same employee, with their overlap counts."""
    overlap_counts = count_overlaps(
        _entry_intervals(views), ["employee_id", "work_date"]
    )
    return filter_known_employees(overlap_counts, views.people).select(
        col("id").alias("id_timesheet"), "employee_id", "work_date", "overlap_count"
    )


def find_timesheet_gaps(views: Views) -> DataFrame:
    """Find runs of consecutive weekdays with no entries between two days that have entries."""
    day = col("workday")
    prev_day = col("previous")
    gaps = (
        views.entries.select(
            "employee_id", workday_number(trunc_day(col("start_date"))).alias("workday")
        )
        .distinct()
        .withColumn(
            "previous", lag(day).over(Window.partitionBy("employee_id").orderBy(day))
        )
        .filter(day - prev_day > 1)
    )
    return filter_known_employees(gaps, views.people).select(
        "employee_id",
        workday_date(prev_day + 1).alias("gap_start"),
        workday_date(day - 1).alias("gap_end"),
        (day - prev_day - 1).alias("missing_days"),
    )


def weekly_overtime(
    views: Views, weekly_hours: int = 40, average_weeks: int = 4
) -> DataFrame:
    """Compute weekly hours, overtime and a moving average that counts empty weeks as 0."""
    seconds = col("seconds")
    weekly_totals = views.entries.groupBy(
        "employee_id", week_start(col("start_date")).alias("week_start")
    ).agg(F.sum(seconds).alias("seconds"))
    window = (
        Window.partitionBy("employee_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * (average_weeks - 1), Window.currentRow)
    )
    overtime_seconds = greatest(seconds - weekly_hours * SECONDS_PER_HOUR, lit(0))
    return filter_known_employees(weekly_totals, views.people).select(
        "employee_id",
        "week_start",
        seconds_to_hours(seconds).alias("hours_worked"),
        seconds_to_hours(overtime_seconds).alias("overtime_hours"),
        (seconds_to_hours(F.sum(seconds).over(window)) / average_weeks).alias(
            "average_hours"
        ),
    )


def project_rollup(views: LiveViews) -> DataFrame:
    """Roll up entry counts, employee counts and hours by task, project, contractor and overall."""
    per_employee = views.entries.groupBy("employee_id", "project_id", "task_id").agg(
        count("*").alias("entries"), F.sum("seconds").alias("seconds")
    )
    level = (
        when(grouping("contractor") == 1, "total")
        .when(grouping("project_id") == 1, "contractor")
        .when(grouping("task_id") == 1, "project")
        .otherwise("task")
    )
    keys = ("contractor", "project_id", "task_id")
    return (
        filter_known_employees(per_employee, views.people)
        .join(views.inputs["projects"], "project_id")
        .rollup(*keys)
        .agg(
            level.alias("level"),
            F.sum("entries").alias("entry_count"),
            count_distinct("employee_id").alias("employee_count"),
            seconds_to_hours(F.sum("seconds")).alias("hours_worked"),
        )
        .select("level", *keys, "entry_count", "employee_count", "hours_worked")
    )


def build_scorecard(views: LiveViews) -> DataFrame:
    """Return each employee's totals and rank by time worked within their coordinator's team."""
    time_worked = views.entries.groupBy("employee_id").agg(
        F.sum("seconds").alias("seconds")
    )
    # Negate seconds to rank descending. The struct lets a null coord_id join as a single team.
    rank_keys = {"team": struct("coord_id"), "score": -col("seconds")}
    person_totals = count_sessions(views).join(
        sum_absence_hours(views), views.person, "full"
    )
    scorecards = checkpoint(
        join_totals(views, views.coordinated_people, person_totals, "left")
        .join(time_worked, "employee_id", "left")
        .fillna(0, ["total_sessions_attended", "total_hours_absent", "seconds"])
        .withColumns(rank_keys)
    )
    ties = scorecards.groupBy(*rank_keys).count()
    ranks = (
        split_into_blocks(ties, ["team"], ["score"])
        .preceding("ahead", SUM, col("count"))
        .rows
    )
    return scorecards.join(ranks, list(rank_keys)).select(
        "employee_id",
        "employee_name",
        "coordinator_name",
        col("total_sessions_attended").alias("sessions_attended"),
        col("total_hours_absent").alias("hours_absent"),
        seconds_to_hours(col("seconds")).alias("hours_worked"),
        (coalesce("ahead", lit(0)) + 1).alias("team_rank"),
    )
