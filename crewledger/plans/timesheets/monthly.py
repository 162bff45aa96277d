"""Incrementally maintained summary table of hours per month, employee and project."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crewledger.functions.dates import month_start
from crewledger.functions.durations import seconds_to_hours
from crewledger.plans.timesheets.validation import (
    Lookups,
    filter_bookable_entries,
    filter_known_employees,
)
from crewledger.session import materialize
from crewledger.sinks.ranges import KeyRanges
from crewledger.sinks.store import Store
from crewledger.sinks.summaries import SummaryTable

MONTHLY_HOURS = SummaryTable(
    "monthly_hours",
    "month",
    {"entry_count": F.sum, "seconds": F.sum, "last_created_at": F.max},
)
PROCESSED_ENTRIES_TABLE = "monthly_hours_entries"

_KEY = "id_timesheet"


def merge_import_batch(store: Store, batch_df: DataFrame, lookups: Lookups) -> None:
    """Aggregate valid, unprocessed entries by the month worked and merge them into the summary.

    Processed ids are committed atomically with the summary, so the merge is idempotent: batches
    may be replayed, overlap or arrive out of order. The ids are range-partitioned, and a batch
    reads and rewrites only the partitions it affects.
    """
    month = month_start(col("start_date")).alias("month")
    with store.commit() as commit:
        ranges = KeyRanges.around(
            commit.before, PROCESSED_ENTRIES_TABLE, batch_df, _KEY
        )
        processed_ids_df = ranges.read(
            commit.before, PROCESSED_ENTRIES_TABLE, f"{_KEY} bigint"
        )
        new_df = filter_bookable_entries(
            batch_df.join(processed_ids_df, _KEY, "left_anti"), lookups
        )
        new_df = new_df.select(
            _KEY, month, "employee_id", "project_id", "seconds", "created_at"
        )
        new_df = materialize(filter_known_employees(new_df, lookups.employees))
        totals_df = new_df.groupBy("month", "employee_id", "project_id").agg(
            count("*").alias("entry_count"),
            F.sum("seconds").alias("seconds"),
            F.max("created_at").alias("last_created_at"),
        )
        MONTHLY_HOURS.merge(commit, totals_df)
        ranges.replace(
            commit, PROCESSED_ENTRIES_TABLE, processed_ids_df.union(new_df.select(_KEY))
        )


def monthly_hours(store: Store) -> DataFrame:
    """Read the current monthly summary, converting seconds to hours."""
    return store.read(MONTHLY_HOURS.table).select(
        "month",
        "employee_id",
        "project_id",
        "entry_count",
        seconds_to_hours(col("seconds")).alias("hours_worked"),
        "last_created_at",
    )
