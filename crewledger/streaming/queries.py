"""Entry points for the streaming jobs. A job resumes when rerun with the same ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewledger.plans.timesheets.validation import Lookups
from crewledger.sinks.store import Store
from crewledger.sources.inputs import Inputs
from crewledger.streaming.absences import stage_new_absences
from crewledger.streaming.meetings import update_sessions
from crewledger.streaming.roster import update_history
from crewledger.streaming.runner import AVAILABLE_NOW, Pace
from crewledger.streaming.timesheets import update_weekly_hours, load_entry_stream


def stream_timesheet_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate incoming timesheet entries and write each exactly once, as accepted or rejected."""
    inputs = Inputs(spark, data_dir)
    entries_df = inputs.stream("timesheet_rows", trigger.files_per_batch)
    return load_entry_stream(
        Store.at(spark, output_dir), entries_df, Lookups.of(inputs), trigger
    )


def stream_weekly_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update weekly hours per project, including arbitrarily late entries."""
    inputs = Inputs(spark, data_dir)
    entries_df = inputs.stream("timesheet_rows", trigger.files_per_batch)
    return update_weekly_hours(
        Store.at(spark, output_dir), entries_df, Lookups.of(inputs), trigger
    )


def stream_meeting_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean incoming meeting reports and incrementally update each session's time bounds."""
    location = Inputs(spark, data_dir).location("meeting_reports")
    return update_sessions(Store.at(spark, output_dir), location, trigger)


def stream_absence_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stage absences from a stream of calendar events, deduplicating repeated exports."""
    events_df = Inputs(spark, data_dir).stream(
        "calendar_events", trigger.files_per_batch
    )
    return stage_new_absences(Store.at(spark, output_dir), events_df, trigger)


def stream_employee_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain SCD Type 2 employee history, handling late, out-of-order and duplicate updates."""
    inputs = Inputs(spark, data_dir)
    store = Store.at(spark, output_dir)
    updates_df = inputs.stream("employee_updates", trigger.files_per_batch)
    return update_history(
        store, updates_df, inputs["employees"], inputs["mentors"], trigger
    )
