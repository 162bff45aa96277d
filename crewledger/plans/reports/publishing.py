"""Publish all standard reports from a single warehouse snapshot."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crewledger.operators.columns import create_literal_df
from crewledger.plans.reports import absences, attendance, time_worked
from crewledger.plans.warehouse.views import Views
from crewledger.session import checkpoint, run_together
from crewledger.sinks.store import Store

_SINGLE_REPORTS = {
    "sessions_attended": attendance.sessions_attended,
    "sessions_attended_vs_available": attendance.sessions_attended_vs_available,
    "session_attendance_matrix": attendance.session_attendance_matrix,
    "attendance_by_discipline": attendance.attendance_by_discipline,
    "absence_hours_by_reason": absences.absence_hours_by_reason,
    "absence_hours_total": absences.absence_hours_total,
    "absence_reason_flags": absences.absence_reason_flags,
}
_UNITS = {"days": time_worked.in_days, "hours": time_worked.in_hours}

REPORT_NAMES = (
    *_SINGLE_REPORTS,
    *(
        f"{unit}_by_{breakdown}"
        for unit in _UNITS
        for breakdown in time_worked.BREAKDOWNS
    ),
)


def publish(store: Store, views: Views, file_format: str = "parquet") -> DataFrame:
    """Overwrite all reports in one atomic commit and return the row count of each."""
    with store.commit() as commit:

        def write_report(name: str) -> None:
            commit.replace(name, _SINGLE_REPORTS[name](views), file_format)

        def write_time_reports(breakdown: str) -> None:
            totals_df = checkpoint(time_worked.sum_seconds_worked(views, breakdown))
            for unit, convert in _UNITS.items():
                commit.replace(
                    f"{unit}_by_{breakdown}", convert(totals_df), file_format
                )

        run_together(
            store.spark,
            {name: partial(write_time_reports, name) for name in time_worked.BREAKDOWNS}
            | {name: partial(write_report, name) for name in _SINGLE_REPORTS},
        )

    snapshot = store.snapshot()
    zero_counts_df = create_literal_df(
        store.spark, [(n, 0) for n in REPORT_NAMES], "report string, rows int"
    )
    row_marker_dfs = (
        snapshot.read(name).select(lit(name), lit(1)) for name in REPORT_NAMES
    )
    combined_df = reduce(DataFrame.union, row_marker_dfs, zero_counts_df)
    return combined_df.groupBy("report").agg(F.sum("rows").alias("row_count"))
