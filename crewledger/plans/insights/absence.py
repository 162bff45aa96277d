"""Merge absence intervals into spells (continuous absences) and compare them with timesheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from crewledger.functions.dates import is_weekend, trunc_day
from crewledger.functions.durations import (
    seconds_to_hours,
    hours_between,
    seconds_between,
)
from crewledger.functions.labels import ANNUAL_LEAVE
from crewledger.operators.columns import compute_once
from crewledger.operators.intervals import (
    group_intervals_by_day,
    label_overlapping_intervals,
    overlap_seconds,
    split_by_day,
)
from crewledger.plans.reports.absences import absence_bounds
from crewledger.plans.timesheets.validation import filter_known_employees
from crewledger.plans.warehouse.views import LiveViews, Views, expand_to_employees
from crewledger.schemas import LEAVE_PROJECT_ID


def _absence_intervals(views: Views) -> DataFrame:
    start, end = absence_bounds()
    return compute_once(views.absences, start=start, end=end).filter(
        col("end") > col("start")
    )


def merge_absence_intervals(views: Views) -> DataFrame:
    """Merge each person's overlapping or adjacent absences into ``start``/``end`` intervals."""
    deduplicated = (
        _absence_intervals(views)
        .groupBy(views.person, "start", "reason")
        .agg(F.max("end").alias("end"), count("*").alias("copies"))
    )
    return (
        label_overlapping_intervals(deduplicated, [views.person], ties=["reason"])
        .groupBy(views.person, col("spell_start").alias("start"))
        .agg(
            F.max("end").alias("end"),
            F.sum("copies").alias("absence_count"),
            array_join(sort_array(collect_set("reason")), ",").alias("reasons"),
        )
    )


def absence_spells(views: Views) -> DataFrame:
    """Return each employee's merged absence spells, without double-counting hours."""
    return expand_to_employees(views, merge_absence_intervals(views)).select(
        "employee_id",
        col("start").alias("spell_start"),
        col("end").alias("spell_end"),
        hours_between(col("start"), col("end")).alias("hours"),
        "absence_count",
        "reasons",
    )


def find_absence_conflicts(views: LiveViews) -> DataFrame:
    """Return non-leave timesheet entries that overlap an absence spell of the same employee."""
    daily_absences = expand_to_employees(
        views, group_intervals_by_day(merge_absence_intervals(views), [views.person])
    )
    start = col("start_date")
    end = col("end_date")
    overlaps = transform(
        "pieces", lambda span: overlap_seconds(start, end, span.start, span.end)
    )
    total_overlap = aggregate("shares", lit(0).cast("bigint"), lambda acc, x: acc + x)
    return (
        views.entries.filter(col("project_id") != LEAVE_PROJECT_ID)
        .withColumn("day", trunc_day(start))
        .join(daily_absences, ["employee_id", "day"])
        .transform(compute_once, shares=array_remove(overlaps, 0))
        .filter(size("shares") > 0)
        .select(
            "id_timesheet",
            "employee_id",
            start,
            end,
            size("shares").cast("bigint").alias("spell_count"),
            seconds_to_hours(total_overlap).alias("overlap_hours"),
        )
    )


def reconcile_leave(views: Views) -> DataFrame:
    """Count each employee's leave days found only in the calendar, only in timesheets, or in both.

    A weekday counts as declared leave if a leave event covers noon on that day.
    """

    def last_noon_before(column: str) -> Column:
        return trunc_day(
            col(column) - expr("INTERVAL '12:00:00.000001' HOUR TO SECOND")
        )

    declared = (
        _absence_intervals(views)
        .filter(col("reason") == ANNUAL_LEAVE)
        .select(
            views.person,
            date_add(last_noon_before("start"), 1).alias("first"),
            last_noon_before("end").alias("last"),
        )
        .filter(col("first") <= col("last"))
        .distinct()
        .select(views.person, explode(sequence("first", "last")).alias("day"))
        .filter(~is_weekend(col("day")))
        .distinct()
        # Use a sort-merge join: size estimates ignore the explode and could trigger a broadcast.
        .hint("merge")
    )
    booked = views.entries.filter(col("project_id") == LEAVE_PROJECT_ID).select(
        "employee_id",
        trunc_day(col("start_date")).alias("day"),
        lit(True).alias("is_booking"),
    )
    leave_days = (
        expand_to_employees(views, declared.withColumn("is_booking", lit(False)))
        .unionByName(booked)
        .groupBy("employee_id", "day")
        .agg(
            bool_or(~col("is_booking")).alias("declared"),
            bool_or("is_booking").alias("booked"),
        )
    )
    counts = leave_days.groupBy("employee_id").agg(
        count_if(leave_days.declared & leave_days.booked).alias("matched_days"),
        count_if(~leave_days.booked).alias("declared_only_days"),
        count_if(~leave_days.declared).alias("booked_only_days"),
    )
    return filter_known_employees(counts, views.people)


def daily_activity(views: Views) -> DataFrame:
    """Return one row per employee and day with work, training or absence; missing metrics are 0."""
    training = views.attendance.groupBy(
        views.person, trunc_day(col("first_join")).alias("day")
    ).agg(
        count_distinct("session_id").alias("sessions"),
        F.sum("duration_minutes").alias("minutes"),
    )
    absences = split_by_day(merge_absence_intervals(views)).select(
        views.person, "day", seconds_between(col("start"), col("end")).alias("absent")
    )
    work = views.entries.select(
        "employee_id",
        trunc_day(col("start_date")).alias("day"),
        col("seconds").alias("worked"),
    )

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0))

    # Use a sort-merge join: size estimates ignore the explode and could trigger a broadcast.
    person_activity = training.unionByName(absences, allowMissingColumns=True).hint(
        "merge"
    )
    daily_totals = (
        expand_to_employees(views, person_activity)
        .unionByName(work, allowMissingColumns=True)
        .groupBy("employee_id", col("day").alias("activity_date"))
        .agg(
            seconds_to_hours(sum_or_zero("worked")).alias("hours_worked"),
            sum_or_zero("sessions").alias("sessions_attended"),
            sum_or_zero("minutes").alias("training_minutes"),
            seconds_to_hours(sum_or_zero("absent")).alias("hours_absent"),
        )
    )
    return filter_known_employees(daily_totals, views.people)
