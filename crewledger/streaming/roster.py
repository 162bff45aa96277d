"""Streaming ingestion of roster updates, which may be late, out of order or duplicated."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from crewledger.plans.roster.history import (
    HISTORY_TABLE,
    VERSION_COLUMNS,
    apply_updates,
)
from crewledger.sinks.store import Store
from crewledger.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def update_history(
    store: Store,
    updates_df: DataFrame,
    employees: DataFrame,
    mentors: DataFrame,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Merge each batch into the history table and return its versions, keyed by ``update_id``."""
    write_batch = partial(apply_updates, employees=employees, mentors=mentors)
    run_stream(store, "employee_history", updates_df, write_batch, trigger)
    return store.read(HISTORY_TABLE).select("update_id", *VERSION_COLUMNS)
