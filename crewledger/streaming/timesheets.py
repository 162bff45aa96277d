"""Streaming jobs for timesheet entries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from crewledger.functions.dates import week_start
from crewledger.functions.durations import seconds_to_hours
from crewledger.operators.constraints import RULE_COLUMN
from crewledger.plans.timesheets.loading import (
    PRIMARY_KEY,
    REJECT_TABLE,
    RELOAD_COUNT_MARKER,
    TIMESHEET_TABLE,
    insert_entries,
)
from crewledger.plans.timesheets.validation import (
    Lookups,
    filter_bookable_entries,
    filter_known_employees,
)
from crewledger.plans.warehouse.facts import add_time_worked
from crewledger.sinks.store import Commit, Store
from crewledger.sinks.summaries import SummaryTable
from crewledger.sources.exports import TIMESHEET_COLUMNS
from crewledger.streaming.runner import AVAILABLE_NOW, Pace, run_stream

WEEKLY_HOURS = SummaryTable(
    "weekly_hours", "week_start", {"entry_count": F.sum, "seconds": F.sum}
)


def load_entry_stream(
    store: Store, stream_df: DataFrame, lookups: Lookups, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Insert each entry into the timesheet table or the reject table, and return one outcome per id.

    Existing ids are not inserted again, regardless of which job wrote them. After a table reload,
    the stream replays from the beginning to restore any entries that the reload omitted.
    """
    stream_name = f"timesheet_load_{store.snapshot().marks.get(RELOAD_COUNT_MARKER, 0)}"
    run_stream(
        store, stream_name, stream_df, partial(insert_entries, lookups=lookups), trigger
    )

    snapshot = store.snapshot()
    rule = col(RULE_COLUMN)
    loaded_df = snapshot.read(TIMESHEET_TABLE).filter(col("origin") == "load")
    # For entries delivered more than once, prefer accepted over rejected and rank duplicate_key last.
    priority = struct(rule.isNotNull(), rule == "duplicate_key", rule, "employee_id")
    outcome = coalesce(rule, lit("accepted")).alias("outcome")
    details = struct("employee_id", outcome, "week_number", "hours_worked")
    return (
        add_time_worked(loaded_df)
        .unionByName(snapshot.read(REJECT_TABLE), allowMissingColumns=True)
        .groupBy(PRIMARY_KEY)
        .agg(min_by(details, priority).alias("best"))
        .select(PRIMARY_KEY, "best.*")
    )


def update_weekly_hours(
    store: Store, stream_df: DataFrame, lookups: Lookups, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally aggregate valid entries by project and week, and return the totals."""

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        per_employee_df = (
            filter_bookable_entries(batch_df, lookups)
            .withColumn("week_start", week_start(col("start_date")))
            .groupBy("project_id", "week_start", "employee_id")
            .agg(count("*").alias("entry_count"), F.sum("seconds").alias("seconds"))
        )
        valid_df = filter_known_employees(per_employee_df, lookups.employees).drop(
            "employee_id"
        )
        WEEKLY_HOURS.merge(commit, WEEKLY_HOURS.combine(valid_df))

    run_stream(
        store,
        "weekly_hours",
        stream_df.select(*TIMESHEET_COLUMNS),
        write_batch,
        trigger,
    )
    totals_df = store.read(WEEKLY_HOURS.table)
    return totals_df.withColumn("hours_worked", seconds_to_hours(col("seconds"))).drop(
        "seconds"
    )
