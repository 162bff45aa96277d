"""End-to-end pipeline that loads all inputs and builds the warehouse and reports in one store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crewledger.plans.absences.jobs import clean_and_load_absences
from crewledger.plans.attendance.jobs import clean_and_load_attendance
from crewledger.plans.reports.publishing import publish
from crewledger.plans.roster.history import BulkUpdate
from crewledger.plans.roster.upkeep import update_roster
from crewledger.plans.timesheets.catalog import (
    CATALOG_TABLES,
    seed_catalog,
    stored_lookups,
)
from crewledger.plans.timesheets.loading import update_timesheets
from crewledger.plans.warehouse.build import rebuild_star_schema
from crewledger.plans.warehouse.views import StoredViews
from crewledger.session import run_together
from crewledger.sinks.store import Snapshot, Store
from crewledger.sources.exports import scan_calendar_csv
from crewledger.sources.inputs import Inputs


def run_full_pipeline(
    store: Store,
    inputs: Inputs,
    load_time: datetime,
    bulk_updates: Sequence[BulkUpdate],
) -> Snapshot:
    """Update the roster, timesheets and staging tables, then rebuild the star schema and reports.

    The three load jobs share no tables and run concurrently. Every step is an idempotent commit,
    so an interrupted run can be safely restarted.
    """

    def roster_and_timesheets() -> None:
        update_roster(store, inputs, bulk_updates)
        seed_catalog(store, *(inputs[table] for table in CATALOG_TABLES))
        feeds = (
            inputs["timesheet_rows"],
            inputs.inbox("timesheet"),
            inputs["timesheet_edits"],
        )
        update_timesheets(store, *feeds, stored_lookups(store.snapshot()), load_time)

    def attendance() -> None:
        reports = inputs["meeting_reports"]
        historical_rows = inputs["attendance_rows"]
        clean_and_load_attendance(store, reports, historical_rows, load_time)

    def absences() -> None:
        exported = scan_calendar_csv(inputs.inbox("calendar"))
        events = inputs["calendar_events"].select(*exported.columns)
        clean_and_load_absences(store, events.union(exported))

    jobs = (roster_and_timesheets, attendance, absences)
    run_together(store.spark, {job.__name__: job for job in jobs})
    publish(store, StoredViews(rebuild_star_schema(store)))
    return store.snapshot()


def employee_totals(snapshot: Snapshot) -> DataFrame:
    """Return each employee's row counts in the three fact tables and totals from three reports."""
    metric_sources = {
        "attendance_count": ("fact_attendance", lit(1)),
        "absence_count": ("fact_absence_with_location", lit(1)),
        "entry_count": ("fact_timesheet", lit(1)),
        "sessions_attended": ("sessions_attended", col("total_sessions_attended")),
        "hours_absent": ("absence_hours_total", col("total_hours_absent")),
        "hours_worked": ("hours_by_employee", col("total_hours_worked")),
    }
    metric_dfs = (
        snapshot.read(table).select("employee_id", metric.alias(name))
        for name, (table, metric) in metric_sources.items()
    )
    totals = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("employee_id")
        .agg(*(F.sum(name).alias(name) for name in metric_sources))
    )
    employees = snapshot.read("dim_employee").select(
        "employee_id",
        col("name").alias("employee_name"),
        "location",
        "coordinator_name",
    )
    return employees.join(totals, "employee_id", "left").fillna(0, list(metric_sources))
