"""Build the star schema and write it in a single atomic commit."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from crewledger.functions.dates import month_start
from crewledger.plans.absences import jobs as absence_jobs
from crewledger.plans.attendance import jobs as attendance_jobs
from crewledger.plans.roster.imports import stored_mentors
from crewledger.plans.timesheets.catalog import stored_lookups
from crewledger.plans.timesheets.loading import REJECT_COLUMNS, TIMESHEET_TABLE
from crewledger.plans.timesheets.validation import Lookups, validate_entries
from crewledger.plans.warehouse import dimensions, facts
from crewledger.schemas import LOADED_SCHEMAS
from crewledger.session import run_together
from crewledger.sinks.store import Commit, Snapshot, Store
from crewledger.sources.inputs import Inputs

WAREHOUSE_TABLES = (
    "dim_employee",
    "dim_session_discipline",
    "dim_project",
    "dim_task",
    "dim_date",
    "fact_attendance",
    "fact_absence_with_location",
    "fact_timesheet",
)


def _month_partition() -> Column:
    """Return the timesheet fact's partition expression, which enables pruning by month."""
    return month_start(col("start_date")).cast("string")


def _write_star_schema(
    commit: Commit,
    lookups: Lookups,
    mentors: DataFrame,
    write_timesheet_fact: Callable[[], DataFrame],
    get_staged_attendance: Callable[[], DataFrame],
    get_staged_absences: Callable[[], DataFrame],
) -> None:
    """Write all eight tables, processing independent subject areas concurrently."""
    employees_df = facts.add_name_key(lookups.employees).drop("name")

    def timesheets() -> None:
        commit.replace("dim_date", dimensions.dim_date(write_timesheet_fact()))

    def attendance() -> None:
        staged_df = get_staged_attendance()
        sessions_df = dimensions.dim_session_discipline(staged_df)
        sessions_df = commit.replace("dim_session_discipline", sessions_df)
        attendance_df = facts.join_attendance_to_sessions(staged_df, sessions_df)
        commit.replace(
            "fact_attendance", facts.fact_attendance(attendance_df, employees_df)
        )

    def absences() -> None:
        fact_df = facts.fact_absence_with_location(
            facts.add_name_key(get_staged_absences()), employees_df
        )
        commit.replace("fact_absence_with_location", fact_df)

    def lists() -> None:
        commit.replace(
            "dim_employee", dimensions.dim_employee(lookups.employees, mentors)
        )
        commit.replace("dim_project", dimensions.dim_project(lookups.projects))
        commit.replace("dim_task", dimensions.dim_task(lookups.tasks))

    writers = (timesheets, attendance, absences, lists)
    run_together(mentors.sparkSession, {writer.__name__: writer for writer in writers})


def build_star_schema(store: Store, inputs: Inputs, load_time: datetime) -> Snapshot:
    """Stage and validate raw inputs, then write all eight tables in one atomic commit.

    Each large input is scanned once. Validation also joins the descriptions, so the timesheet fact
    is written in the same pass, and downstream tables are derived from the written output.
    """
    lookups = Lookups.of(inputs)
    raw_attendance_df = inputs["attendance_rows"]
    entries_df = facts.add_time_worked(
        validate_entries(inputs["timesheet_rows"], lookups)
    )
    column_sets = facts.TIMESHEET_FACT_COLUMNS, REJECT_COLUMNS
    with store.commit() as commit:
        _write_star_schema(
            commit,
            lookups,
            inputs["mentors"],
            lambda: commit.load(
                "fact_timesheet", entries_df, *column_sets, part=_month_partition()
            ).rows,
            lambda: attendance_jobs.load_attendance(
                commit, raw_attendance_df, load_time
            ).rows,
            lambda: absence_jobs.load_events(commit, inputs["calendar_events"]).rows,
        )
    return store.snapshot()


def rebuild_star_schema(store: Store) -> Snapshot:
    """Rebuild all eight tables from the stored output of the import, merge and load jobs."""
    with store.commit() as commit:
        snapshot = commit.before
        lookups = stored_lookups(snapshot)
        source_dfs = {
            table: snapshot.read_or_empty(table, ddl)
            for table, ddl in LOADED_SCHEMAS.items()
        }
        fact_df = facts.fact_timesheet(source_dfs[TIMESHEET_TABLE], lookups)
        commit.drop("fact_timesheet", "fact_timesheet_rejects")
        _write_star_schema(
            commit,
            lookups,
            stored_mentors(snapshot),
            lambda: commit.replace_parts(
                "fact_timesheet", fact_df, _month_partition(), (), gather=False
            ),
            lambda: source_dfs[attendance_jobs.STAGING_TABLE],
            lambda: source_dfs[absence_jobs.STAGING_TABLE],
        )
    return store.snapshot()


def register_views(
    snapshot: Snapshot, tables: Iterable[str] = WAREHOUSE_TABLES
) -> None:
    """Register stored tables as temporary views of the same name for use in ``spark.sql``."""
    for table in tables:
        snapshot.read(table).createOrReplaceTempView(table)


def get_table_sizes(snapshot: Snapshot) -> DataFrame:
    """Return each warehouse table's row count and, where applicable, distinct employee count."""

    def get_table_size(table: str) -> DataFrame:
        df = snapshot.read(table)
        employee_count = (
            count_distinct("employee_id") if "employee_id" in df.columns else lit(None)
        )
        return df.agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            employee_count.cast("bigint").alias("employee_count"),
        )

    return reduce(DataFrame.unionByName, map(get_table_size, WAREHOUSE_TABLES))
