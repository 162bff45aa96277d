"""Streaming deduplication of absences from calendar events, which are often exported repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crewledger.functions.dates import month_start
from crewledger.plans.absences.jobs import STAGING_TABLE
from crewledger.plans.absences.staging import staged_absences
from crewledger.session import materialize
from crewledger.sinks.store import Commit, Store, get_part_group
from crewledger.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def _write_batch(commit: Commit, absences: DataFrame) -> None:
    """Deduplicate and append absences, reading only the batch's ``sdate`` month partitions."""
    new_df, month = absences.distinct(), month_start(col("sdate")).cast("string")
    if stored_parts := commit.before.folders(STAGING_TABLE):
        new_df = materialize(new_df)
        months = {"", *(row[0] for row in new_df.select(month).distinct().collect())}
        existing_df = commit.before.read(
            STAGING_TABLE, {p for p in stored_parts if get_part_group(p) in months}
        )
        join_condition = [
            existing_df[name].eqNullSafe(new_df[name]) for name in new_df.columns
        ]
        new_df = new_df.subtract(existing_df.join(new_df, join_condition, "left_semi"))
    commit.append(STAGING_TABLE, new_df, month)


def stage_new_absences(
    store: Store, events_df: DataFrame, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append absences that are not already in the staging table, and return the table."""
    run_stream(
        store, "absence_dedup", staged_absences(events_df), _write_batch, trigger
    )
    return store.read(STAGING_TABLE)
