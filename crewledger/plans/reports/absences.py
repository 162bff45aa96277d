"""Absence reports. Durations are elapsed time, including weekends, duplicates and overlaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from crewledger.functions.durations import round_hours, seconds_between
from crewledger.functions.labels import ANNUAL_LEAVE
from crewledger.functions.parsing import combine_date_clock
from crewledger.operators.pivots import pivot_flags, sort_report
from crewledger.plans.warehouse.views import Views, join_totals
from crewledger.schemas import HOURS_PER_WORKDAY

FLAG_WINDOW = (date(2025, 6, 24), date(2025, 6, 30))
FLAGGED_REASONS = ("EXAM", "FACULTY", "PROJECT", "GRADUATION", ANNUAL_LEAVE)

_TIME_OF_DAY_PATTERN = r"\A\d{2}:\d{2}:\d{2}\z"


def absence_bounds() -> tuple[Column, Column]:
    """Return an absence's start and end timestamps; null where the time of day is invalid."""
    return (
        combine_date_clock(col("sdate"), col("shour")),
        combine_date_clock(col("edate"), col("ehour")),
    )


def absence_hours_by_reason(
    views: Views, leave_hours: int = HOURS_PER_WORKDAY
) -> DataFrame:
    """Sum hours absent per employee and reason, for absences with both a start and an end time.

    A day of annual leave counts as ``leave_hours`` hours and any other day as 24.
    """
    hours_per_day = when(col("reason") == ANNUAL_LEAVE, leave_hours).otherwise(24)
    seconds = F.sum(seconds_between(*absence_bounds()))
    report_df = (
        views.absences.filter(
            col("shour").rlike(_TIME_OF_DAY_PATTERN)
            & col("ehour").rlike(_TIME_OF_DAY_PATTERN)
        )
        .groupBy(views.person, "reason")
        .agg(round_hours(seconds, hours_per_day).alias("total_hours_absent"))
        .join(views.coordinated_people, views.person)
    )
    return sort_report(report_df, "employee_id", "reason").select(
        "employee_id",
        "employee_name",
        "coordinator_name",
        "reason",
        "total_hours_absent",
    )


def sum_absence_hours(views: Views) -> DataFrame:
    """Sum each person's elapsed absence hours, counting 24 hours per day for every reason."""
    seconds = F.sum(seconds_between(*absence_bounds()))
    per_person = views.absences.groupBy(views.person)
    return per_person.agg(round_hours(seconds).alias("total_hours_absent"))


def absence_hours_total(views: Views) -> DataFrame:
    """Report elapsed hours absent per employee. This is not the sum of the hours by reason."""
    report_df = join_totals(views, views.coordinated_people, sum_absence_hours(views))
    return sort_report(report_df, "employee_id").select(
        "employee_id", "employee_name", "coordinator_name", "total_hours_absent"
    )


def absence_reason_flags(
    views: Views, window: tuple[date, date] = FLAG_WINDOW
) -> DataFrame:
    """Flag the reasons for each employee's absences that start within ``window`` (inclusive)."""
    flag_conditions = {
        f"had_{reason.lower().replace(' ', '_')}": col("reason") == reason
        for reason in FLAGGED_REASONS
    }
    start_date, end_date = (lit(day.isoformat()).cast("date") for day in window)
    in_window_df = views.absences.filter(col("sdate").between(start_date, end_date))
    report_df = join_totals(
        views,
        views.people,
        in_window_df.groupBy(views.person).agg(*pivot_flags(flag_conditions)),
    )
    return sort_report(report_df, "employee_id").select(
        "employee_name", *flag_conditions
    )
