"""Class session analytics: enrolments, missed sessions and turnout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    lit,
)

from crewledger.operators.intervals import (
    group_intervals_by_day,
    peak_load,
    remove_overlaps,
)
from crewledger.operators.joins import join_aggregate
from crewledger.plans.insights.absence import merge_absence_intervals
from crewledger.plans.warehouse.views import (
    Views,
    expand_to_employees,
    add_employee_count,
)
from crewledger.session import checkpoint


def enrolments(views: Views) -> DataFrame:
    """Return one row per person and enrolled discipline with ``held`` and ``attended`` session ids.

    A discipline has at most one session per day, so both arrays are bounded by the number of days.
    """
    held = views.sessions.groupBy("discipline").agg(
        collect_set("session_id").alias("held")
    )
    attended = views.described_attendance.groupBy(views.person, "discipline").agg(
        collect_set("session_id").alias("attended"),
        F.min("session_date").alias("first_attended"),
    )
    return join_aggregate(attended, held, ["discipline"])


def missed_sessions(views: Views) -> DataFrame:
    """Return the sessions each employee missed in their enrolled disciplines.

    A session is ``excused`` if an absence spell covers its start time.
    """
    start = col("start_time")
    is_excused = exists(
        "pieces", lambda span: (span.start <= start) & (start < span.end)
    )
    missed = (
        enrolments(views)
        .select(
            views.person, explode(array_except("held", "attended")).alias("session_id")
        )
        .join(views.sessions, "session_id")
        .withColumn("day", col("session_date"))
        .join(
            group_intervals_by_day(merge_absence_intervals(views), [views.person]),
            [views.person, "day"],
            "left",
        )
        .withColumn("excused", coalesce(is_excused, lit(False)))
    )
    return expand_to_employees(views, missed).select(
        "employee_id", "session_id", "discipline", "session_date", "excused"
    )


def session_turnout(views: Views) -> DataFrame:
    """Return the attendee count and peak concurrent attendance for each session."""
    intervals = checkpoint(
        add_employee_count(views, views.attendance).select(
            "session_id",
            views.person,
            "employees",
            col("first_join").alias("start"),
            col("last_leave").alias("end"),
        )
    )
    attendee_keys = ["session_id", views.person, "employees"]
    counts = (
        intervals.select(*attendee_keys)
        .distinct()
        .groupBy("session_id")
        .agg(F.sum("employees").alias("employee_count"))
    )
    peaks = peak_load(
        remove_overlaps(intervals, attendee_keys), ["session_id"], col("employees")
    )
    return (
        views.sessions.join(counts, "session_id", "left")
        .join(peaks, "session_id", "left")
        .select(
            "session_id",
            "discipline",
            "session_date",
            coalesce("employee_count", lit(0)).alias("employee_count"),
            coalesce("peak", lit(0)).alias("peak_present"),
            "peak_at",
        )
    )
