"""Entry points for timesheets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.columns import split_by_cutoffs
from crewledger.operators.constraints import RULE_COLUMN, rejected
from crewledger.operators.ordered import get_max_key
from crewledger.plans.timesheets import loading
from crewledger.plans.timesheets.monthly import merge_import_batch, monthly_hours
from crewledger.plans.timesheets.restatement import restate_hours
from crewledger.plans.timesheets.validation import Lookups, validate_entries
from crewledger.schemas import DEFAULT_LOAD_TIME
from crewledger.sinks.store import Store
from crewledger.sources.exports import scan_timesheet_csv
from crewledger.sources.inputs import Inputs

DEFAULT_CUTOFFS = (datetime(2025, 7, 1), datetime(2025, 8, 1))


def load_timesheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load entries that pass the date, project, key and length checks, and quarantine the rest."""
    inputs = Inputs(spark, data_dir)
    with Store.at(spark, output_dir).commit() as commit:
        return loading.load_entries(
            commit, inputs["timesheet_rows"], Lookups.of(inputs)
        ).rows


def load_timesheets_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each weekly file all-or-nothing, reporting the first invalid entry of aborted files."""
    inputs = Inputs(spark, data_dir)
    store = Store.at(spark, output_dir)
    return loading.load_valid_files(store, inputs["timesheet_rows"], Lookups.of(inputs))


def timesheet_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected entries with their raw values and return their rules and error codes."""
    inputs = Inputs(spark, data_dir)
    rejected_df = rejected(
        validate_entries(inputs["timesheet_rows"], Lookups.of(inputs))
    )
    with Store.at(spark, output_dir).commit() as commit:
        quarantine_df = commit.replace(
            "timesheet_quarantine", rejected_df.select(*loading.REJECT_COLUMNS)
        )
    return quarantine_df.select(
        "id_timesheet", "source_file", RULE_COLUMN, "error_code"
    )


def timesheet_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries that duplicate an earlier entry's employee, project, task and start time."""
    inputs = Inputs(spark, data_dir)
    return loading.find_duplicate_entries(inputs["timesheet_rows"], Lookups.of(inputs))


def scan_timesheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weekly files in the inbox using the table's column names, without validation."""
    return scan_timesheet_csv(Inputs(spark, data_dir).inbox("timesheet"))


def import_timesheet_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Append valid rows from the inbox's weekly files with new surrogate keys, and return them."""
    inputs = Inputs(spark, data_dir)
    store = Store.at(spark, output_dir)
    max_source_id = get_max_key(inputs["timesheet_rows"], "id_timesheet")
    files = inputs.inbox("timesheet")
    return loading.import_files(
        store, files, Lookups.of(inputs), load_time, max_source_id
    )


def merge_timesheet_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections into the timesheet table, running the full load first if needed."""
    inputs = Inputs(spark, data_dir)
    store = Store.at(spark, output_dir)
    if not store.snapshot().marks.get(loading.FULLY_LOADED_MARKER):
        loading.ensure_full_load(store, inputs["timesheet_rows"], Lookups.of(inputs))
    return loading.merge_edits(store, inputs["timesheet_edits"], Lookups.of(inputs))


def timesheets_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Run the load, imports and corrections on one table, then replay the source entries.

    Entries whose id already exists are rejected, so the replay does not overwrite corrections.
    """
    inputs = Inputs(spark, data_dir)
    store = Store.at(spark, output_dir)
    raw_df = inputs["timesheet_rows"]
    files = inputs.inbox("timesheet")
    lookups = Lookups.of(inputs)
    loading.update_timesheets(
        store, raw_df, files, inputs["timesheet_edits"], lookups, load_time
    )
    with store.commit() as commit:
        loading.insert_entries(commit, raw_df, lookups)
    return store.read(loading.TIMESHEET_TABLE).drop(*loading.EDIT_ORDER)


def restate_project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how corrections changed each project's monthly hours, for billing adjustments."""
    inputs = Inputs(spark, data_dir)
    return restate_hours(
        inputs["timesheet_rows"], inputs["timesheet_edits"], Lookups.of(inputs)
    )


def refresh_monthly_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_offs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the monthly summary in one batch per cutoff, plus one for the rest."""
    inputs = Inputs(spark, data_dir)
    store = Store.at(spark, output_dir)
    for batch_df in split_by_cutoffs(inputs["timesheet_rows"], "created_at", cut_offs):
        merge_import_batch(store, batch_df, Lookups.of(inputs))
    return monthly_hours(store)
