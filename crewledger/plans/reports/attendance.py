"""Class attendance reports. Employees with no attendance records are excluded."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from crewledger.operators.pivots import pivot_counts, pivot_flags, sort_report
from crewledger.plans.warehouse.views import Views, join_totals

# Number of sessions in each discipline that all employees take.
CORE_SESSIONS = {
    "ETL": 3,
    "PLSQL": 7,
    "RDBMS": 2,
    "SDLC": 1,
    "DataModeling": 1,
    "SoftwareArchitecture": 1,
}


def count_sessions(views: Views) -> DataFrame:
    """Count distinct sessions per person, so rejoining a session counts only once."""
    return views.attendance.groupBy(views.person).agg(
        count_distinct("session_id").alias("total_sessions_attended")
    )


def sessions_attended(views: Views) -> DataFrame:
    """Return the number of sessions each employee attended."""
    report_df = join_totals(views, views.coordinated_people, count_sessions(views))
    return sort_report(report_df, "employee_id").select(
        "employee_id",
        "employee_name",
        "location",
        "coordinator_name",
        "total_sessions_attended",
    )


def sessions_attended_vs_available(views: Views) -> DataFrame:
    """Return each employee's attended session count and the total held across all disciplines."""
    total_sessions = views.sessions.agg(F.count("*")).scalar()
    return sessions_attended(views).withColumn(
        "total_sessions_available", total_sessions
    )


def session_attendance_matrix(
    views: Views, sessions: Mapping[str, int] = CORE_SESSIONS
) -> DataFrame:
    """Pivot attendance into one row per employee with a YES/NO column for each given session."""
    discipline = col("discipline")
    session_name = col("session_name")
    pivot_conditions = {
        f"{name.lower()}_session{n}": (discipline == name)
        & (session_name == f"Session{n}")
        for name, count in sessions.items()
        for n in range(1, count + 1)
    }
    flags_df = views.described_attendance.groupBy(views.person).agg(
        *pivot_flags(pivot_conditions)
    )
    report_df = join_totals(views, views.people, flags_df)
    return sort_report(report_df, "employee_id").select(
        "employee_name", *pivot_conditions
    )


def attendance_by_discipline(
    views: Views, disciplines: Iterable[str] = CORE_SESSIONS
) -> DataFrame:
    """Count attendance records per employee name and discipline.

    Employees with the same name are aggregated together, and each rejoin is counted.
    """
    pivot_conditions = {name.lower(): col("discipline") == name for name in disciplines}
    counts_df = views.described_attendance.groupBy(views.person).agg(
        *pivot_counts(pivot_conditions)
    )
    grouped_by_name = join_totals(views, views.people, counts_df).groupBy(
        "employee_name"
    )
    return grouped_by_name.agg(*(F.sum(name).alias(name) for name in pivot_conditions))
