"""Streaming ingestion of meeting reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from crewledger.functions.dates import trunc_day
from crewledger.functions.labels import discipline_of
from crewledger.plans.attendance.cleaning import (
    clean_participants,
    validate_reports,
    get_quarantined_reports,
)
from crewledger.plans.attendance.jobs import QUARANTINE_TABLE
from crewledger.session import checkpoint
from crewledger.sinks.store import Commit, Store
from crewledger.sinks.summaries import SummaryTable
from crewledger.sources.tables import is_table, stream_table
from crewledger.streaming.runner import AVAILABLE_NOW, Pace, run_stream, watch_folder

PARTICIPANT_TABLE = "meeting_participants"

# Each file is processed in exactly one batch, so distinct file counts can be summed across batches.
SESSION_BOUNDS = SummaryTable(
    "session_bounds",
    "session_date",
    {"start_time": F.min, "end_time": F.max, "row_count": F.sum, "file_count": F.sum},
)


def _write_batch(commit: Commit, files: DataFrame) -> None:
    validated_df = checkpoint(validate_reports(files))
    quarantined_df = commit.append(
        QUARANTINE_TABLE, get_quarantined_reports(validated_df)
    )
    sessions_df = (
        commit.append(
            PARTICIPANT_TABLE, clean_participants(validated_df, quarantined_df)
        )
        .dropna(subset=["first_join", "last_leave"])
        .groupBy(
            discipline_of(col("source_file")).alias("discipline"),
            trunc_day(col("first_join")).alias("session_date"),
        )
        .agg(
            F.min("first_join").alias("start_time"),
            F.max("last_leave").alias("end_time"),
            count("*").alias("row_count"),
            count_distinct("file_name").alias("file_count"),
        )
    )
    SESSION_BOUNDS.merge(commit, sessions_df)


def update_sessions(
    store: Store, location: str, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append cleaned rows of valid reports, quarantine the rest, and return the session bounds.

    ``location`` is either the landing folder for reports or an append-only Parquet table of them.
    """
    stream_name = "meeting_reports"
    if is_table(location):
        files_df = stream_table(
            store.spark, location, stream_name, trigger.files_per_batch
        )
        run_stream(
            store,
            stream_name,
            files_df.select("file_name", "content"),
            _write_batch,
            trigger,
        )
    else:
        watch_folder(store, stream_name, location, _write_batch, trigger)
    return store.read(SESSION_BOUNDS.table)
