"""Import manually maintained data: catalog, mentors, roster, timesheets and change feeds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from crewledger.plans.roster.history import apply_updates
from crewledger.plans.roster.imports import (
    import_mentors,
    import_roster,
    stored_mentors,
)
from crewledger.plans.timesheets.catalog import (
    CATALOG_TABLES,
    import_catalog,
    seed_catalog,
    stored_lookups,
)
from crewledger.plans.timesheets.loading import import_files, merge_edits
from crewledger.schemas import MENTOR_KINDS
from crewledger.sinks.store import Store
from crewledger.sources.delimited import read_csv_files
from crewledger.sources.tables import read_table

FILE_KINDS = (*CATALOG_TABLES.values(), *MENTOR_KINDS.values(), "roster", "timesheet")

# Change feeds are Parquet tables with the same schemas as these inputs.
FEEDS = {"updates": "employee_updates", "edits": "timesheet_edits"}


def run_imports(
    store: Store, locations: Mapping[str, str], load_time: datetime
) -> None:
    """Seed the catalog and ingest the new files and change feeds of each kind in ``locations``.

    Each table is imported before the tables that reference it. Previously ingested data is skipped.
    """

    def read_files(kind: str) -> DataFrame:
        return read_csv_files(store.spark, locations[kind]).withColumn(
            "kind", lit(kind)
        )

    def read_feed(kind: str) -> DataFrame:
        return read_table(store.spark, locations[kind], FEEDS[kind])

    employees, *catalog = stored_lookups(store.snapshot())
    seed_catalog(store, *catalog)
    if locations.keys() & CATALOG_TABLES.values():
        import_catalog(store, locations, *catalog)
    for kind in MENTOR_KINDS.values():
        if kind in locations:
            import_mentors(store, read_files(kind), stored_mentors(store.snapshot()))
    mentors = stored_mentors(store.snapshot())
    if "roster" in locations:
        import_roster(store, read_files("roster"), employees, mentors)
    if "updates" in locations:
        with store.commit() as commit:
            apply_updates(commit, read_feed("updates"), employees, mentors)
    lookups = stored_lookups(store.snapshot())
    if "timesheet" in locations:
        import_files(store, read_files("timesheet"), lookups, load_time)
    if "edits" in locations:
        merge_edits(store, read_feed("edits"), lookups)
