"""Loads, inserts, file imports and upserts for the timesheet table.

The table is range-partitioned by primary key. Inserts are checked against the existing keys in the
affected partitions and appended to them. A correction rewrites only the partition of its entry.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from crewledger.functions.dates import timestamp_ntz_literal
from crewledger.operators.constraints import (
    RULE_COLUMN,
    accepted,
    check_primary_key,
    rejected,
    require_valid,
)
from crewledger.operators.joins import split_by_bloom_filter
from crewledger.operators.ordered import assign_identity, get_max_key
from crewledger.plans.timesheets.validation import (
    ENTRY_CONTENT_COLUMNS,
    REJECT_CONTENT_COLUMNS,
    Lookups,
    filter_bookable_entries,
    validate_entries,
    filter_known_employees,
    parse_entries,
)
from crewledger.schemas import LOADED_SCHEMAS
from crewledger.session import materialize
from crewledger.sinks.ledgers import (
    accept_new_files,
    import_ledgers,
    keep_rejects,
    unseen_records,
)
from crewledger.sinks.ranges import KeyRanges
from crewledger.sinks.store import Commit, LoadResult, Snapshot, Store
from crewledger.sources.exports import scan_timesheet_csv

TIMESHEET_TABLE = "timesheet"
REJECT_TABLE = f"{TIMESHEET_TABLE}_rejects"
EDIT_LOG_TABLE = "timesheet_edit_log"
FILE_STATUS_TABLE = "timesheet_file_status"

# Commit metadata: whether a load has processed all valid input entries, and the reload count.
FULLY_LOADED_MARKER = "timesheet.fully_loaded"
RELOAD_COUNT_MARKER = "timesheet.reloads"

PRIMARY_KEY = "id_timesheet"
EDIT_ORDER = ("edited_at", "edit_id")
ENTRY_COLUMNS = (
    PRIMARY_KEY,
    "employee_id",
    "project_id",
    "task_id",
    "location",
    "work_type",
    "created_at",
    "start_date",
    "end_date",
    "week_number",
)
# Audit columns hold the operation that created each entry, its edit count and its latest edit.
STORED_COLUMNS = (*ENTRY_COLUMNS, "origin", "edit_count", *EDIT_ORDER)
REJECT_COLUMNS = (PRIMARY_KEY, "source_file", *REJECT_CONTENT_COLUMNS, "created_at")


def _add_initial_edit_metadata(entries: DataFrame, origin: str) -> DataFrame:
    return entries.withColumns(
        {
            "origin": lit(origin),
            "edit_count": lit(0).cast("bigint"),
            "edited_at": lit(None).cast("timestamp_ntz"),
            "edit_id": lit(None).cast("bigint"),
        }
    )


def _read_overlapping_ranges(
    snapshot: Snapshot, batch_df: DataFrame
) -> tuple[KeyRanges, DataFrame]:
    ranges = KeyRanges.around(snapshot, TIMESHEET_TABLE, batch_df, PRIMARY_KEY)
    return ranges, ranges.read(
        snapshot, TIMESHEET_TABLE, LOADED_SCHEMAS[TIMESHEET_TABLE]
    )


def _insert_entries(commit: Commit, entries: DataFrame, origin: str) -> None:
    """Append entries to the table. Their primary keys must not already exist."""
    new_df = _add_initial_edit_metadata(entries, origin).select(*STORED_COLUMNS)
    KeyRanges.around(commit.before, TIMESHEET_TABLE, new_df, PRIMARY_KEY).append(
        commit, TIMESHEET_TABLE, new_df
    )


def _reset_table(commit: Commit, fully_loaded: bool) -> None:
    """Drop the table, its rejects and its import and edit logs, so both can be replayed."""
    import_tables = import_ledgers(TIMESHEET_TABLE)
    commit.drop(
        TIMESHEET_TABLE,
        REJECT_TABLE,
        *import_tables,
        EDIT_LOG_TABLE,
        f"{EDIT_LOG_TABLE}_rejects",
    )
    commit.marks |= {
        FULLY_LOADED_MARKER: fully_loaded,
        RELOAD_COUNT_MARKER: commit.before.marks.get(RELOAD_COUNT_MARKER, 0) + 1,
    }


def load_entries(
    commit: Commit, rows: DataFrame, lookups: Lookups, fail_fast: bool = False
) -> LoadResult:
    """Overwrite the table with the valid ``rows`` and write the rest to the reject table.

    Ids must be unique. With ``fail_fast``, an invalid entry aborts the whole load instead.
    """
    validated_df = _add_initial_edit_metadata(validate_entries(rows, lookups), "load")
    if fail_fast:
        validated_df = require_valid(validated_df)
    _reset_table(commit, fully_loaded=True)
    partition_expr = KeyRanges.covering(rows, PRIMARY_KEY).part
    result = commit.load(
        TIMESHEET_TABLE,
        validated_df,
        STORED_COLUMNS,
        REJECT_COLUMNS,
        part=partition_expr,
    )
    return result._replace(rows=result.rows.select(*ENTRY_COLUMNS))


def insert_entries(commit: Commit, rows: DataFrame, lookups: Lookups) -> None:
    """Insert the valid ``rows`` with their source ids, rejecting conflicts as ``duplicate_key``."""
    indexed_df = rows.withColumn("position", monotonically_increasing_id())
    columns = dict.fromkeys((*ENTRY_COLUMNS, *REJECT_COLUMNS, "position"))
    validated_df = materialize(validate_entries(indexed_df, lookups).select(*columns))
    _, existing_df = _read_overlapping_ranges(commit.before, validated_df)
    validated_df = check_primary_key(
        validated_df, [PRIMARY_KEY], "position", existing=existing_df
    )
    keep_rejects(
        commit,
        TIMESHEET_TABLE,
        rejected(validated_df).select(*REJECT_COLUMNS),
        PRIMARY_KEY,
    )
    _insert_entries(commit, accepted(validated_df), "load")


def ensure_full_load(store: Store, rows: DataFrame, lookups: Lookups) -> None:
    """Load any valid ``rows`` missing from the table, preserving existing entries."""
    with store.commit() as commit:
        write_fn = (
            insert_entries if commit.before.has(TIMESHEET_TABLE) else load_entries
        )
        write_fn(commit, rows, lookups)
        commit.marks[FULLY_LOADED_MARKER] = True


def load_valid_files(store: Store, rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Overwrite the table with the fully valid files and return every file's load status."""
    invalid_id = when(col(RULE_COLUMN).isNotNull(), col(PRIMARY_KEY))
    # Pre-aggregate by rule to keep strings out of the large aggregation's buffers, where they
    # would force a sort-based aggregation.
    rule_counts_df = (
        validate_entries(rows, lookups)
        .groupBy("source_file", RULE_COLUMN)
        .agg(
            count("*").alias("read"),
            count(RULE_COLUMN).alias("bad"),
            F.min(invalid_id).alias("bad_id"),
        )
    )
    is_valid_file = F.sum("bad") == 0
    file_status_df = rule_counts_df.groupBy("source_file").agg(
        when(is_valid_file, "loaded").otherwise("aborted").alias("status"),
        F.sum("read").alias("rows_read"),
        F.sum("bad").alias("bad_rows"),
        when(is_valid_file, F.sum("read")).otherwise(0).alias("rows_loaded"),
        F.min("bad_id").alias("first_bad_id"),
        min_by(RULE_COLUMN, "bad_id").alias("first_rule"),
    )
    with store.commit() as commit:
        _reset_table(commit, fully_loaded=False)
        file_status_df = commit.replace(FILE_STATUS_TABLE, file_status_df)
        valid_df = rows.join(
            file_status_df.filter(col("status") == "loaded"), "source_file", "left_semi"
        )
        entries_df = _add_initial_edit_metadata(parse_entries(valid_df), "load").select(
            *STORED_COLUMNS
        )
        KeyRanges.covering(rows, PRIMARY_KEY).replace(
            commit, TIMESHEET_TABLE, entries_df
        )
    return file_status_df


def import_files(
    store: Store,
    files: DataFrame,
    lookups: Lookups,
    load_time: datetime,
    used_ids: int = 0,
) -> DataFrame:
    """Append the valid rows of new weekly files in file and line order, and return them.

    Surrogate keys start after the maximum existing key or ``used_ids``, whichever is larger.
    """
    sort_columns = ["file_name", "line_no"]

    def validate_files(new_files: DataFrame) -> DataFrame:
        validated_df = validate_entries(scan_timesheet_csv(new_files), lookups)
        return validated_df.select(
            *sort_columns,
            *REJECT_CONTENT_COLUMNS,
            "start_date",
            "end_date",
            "week_number",
        )

    with store.commit() as commit:
        if commit.before.has(TIMESHEET_TABLE):
            used_ids = max(
                used_ids, get_max_key(commit.before.read(TIMESHEET_TABLE), PRIMARY_KEY)
            )
        entries_df = (
            accept_new_files(commit, TIMESHEET_TABLE, files, validate_files)
            .select(*sort_columns, *ENTRY_CONTENT_COLUMNS)
            .transform(assign_identity, PRIMARY_KEY, sort_columns, used_ids)
            .withColumn("created_at", timestamp_ntz_literal(load_time))
        )
        _insert_entries(commit, entries_df, "import")
    return (
        store.read(TIMESHEET_TABLE)
        .filter(col(PRIMARY_KEY) > used_ids)
        .select(*ENTRY_COLUMNS)
    )


def _get_latest_edits(valid_edits: DataFrame) -> DataFrame:
    """Return the latest edit per entry, with the earliest edit time as ``created_at``."""
    content = struct(*ENTRY_CONTENT_COLUMNS, *EDIT_ORDER)
    return (
        valid_edits.groupBy(PRIMARY_KEY)
        .agg(
            max_by(content, struct(*EDIT_ORDER)).alias("latest"),
            F.min("edited_at").alias("created_at"),
            count("*").alias("edit_count"),
        )
        .select(
            PRIMARY_KEY,
            "latest.*",
            "created_at",
            "edit_count",
            lit("edit").alias("origin"),
        )
    )


def _merge_with_stored(existing_df: DataFrame, edited_df: DataFrame) -> DataFrame:
    """Merge each edited entry with its existing row, if any, keeping the latest version."""
    content = struct(*EDIT_ORDER, *ENTRY_CONTENT_COLUMNS).alias("content")
    old_df, new_df = (
        df.select(PRIMARY_KEY, content, "created_at", "origin", "edit_count").alias(
            name
        )
        for name, df in (("old", existing_df), ("new", edited_df))
    )
    origin = coalesce("old.origin", "new.origin")
    # If an entry was created by an edit, a late-arriving earlier edit backdates its created_at.
    first_edited_at = least("old.created_at", "new.created_at")
    merged_df = new_df.join(old_df, PRIMARY_KEY, "left").select(
        PRIMARY_KEY,
        greatest("old.content", "new.content").alias("latest"),
        when(origin == "edit", first_edited_at)
        .otherwise(col("old.created_at"))
        .alias("created_at"),
        origin.alias("origin"),
        (col("new.edit_count") + coalesce("old.edit_count", lit(0))).alias(
            "edit_count"
        ),
    )
    return merged_df.select("*", "latest.*").select(*STORED_COLUMNS)


def merge_edits(store: Store, edits: DataFrame, lookups: Lookups) -> DataFrame:
    """Upsert corrections into the timesheet table and return the updated table.

    The latest valid edit across this batch and all earlier ones is applied to each entry, so late
    and duplicate edits are safe. A missing entry is inserted with the time of its first valid edit
    as ``created_at``. Rejected edits are revalidated each time they are resubmitted.
    """
    edit_key_columns = (PRIMARY_KEY, *EDIT_ORDER)
    with store.commit() as commit:
        new_edits_df = unseen_records(
            commit.before, EDIT_LOG_TABLE, edits, "edit_id"
        ).distinct()
        columns = dict.fromkeys(
            (*edit_key_columns, *ENTRY_CONTENT_COLUMNS, *REJECT_CONTENT_COLUMNS)
        )
        validated_df = materialize(
            validate_entries(new_edits_df, lookups).select(*columns)
        )
        rejected_df = rejected(validated_df).select(
            *edit_key_columns, *REJECT_CONTENT_COLUMNS
        )
        keep_rejects(commit, EDIT_LOG_TABLE, rejected_df, "edit_id")

        valid_df = commit.append(
            EDIT_LOG_TABLE,
            accepted(validated_df).select(*edit_key_columns, *ENTRY_CONTENT_COLUMNS),
        )
        edited_df = materialize(_get_latest_edits(valid_df))
        ranges, existing_df = _read_overlapping_ranges(commit.before, edited_df)
        candidates_df, unchanged_df = split_by_bloom_filter(
            existing_df, edited_df, PRIMARY_KEY
        )
        candidates_df = materialize(candidates_df)
        merged_df = candidates_df.join(edited_df, PRIMARY_KEY, "left_anti").union(
            _merge_with_stored(candidates_df, edited_df)
        )
        ranges.replace(commit, TIMESHEET_TABLE, merged_df, unchanged_df)
    return store.read(TIMESHEET_TABLE).select(*ENTRY_COLUMNS)


def update_timesheets(
    store: Store,
    rows: DataFrame,
    files: DataFrame,
    edits: DataFrame,
    lookups: Lookups,
    load_time: datetime,
) -> None:
    """Load the entries, import the files and merge the edits, each in a separate commit."""
    ensure_full_load(store, rows, lookups)
    import_files(store, files, lookups, load_time, get_max_key(rows, PRIMARY_KEY))
    merge_edits(store, edits, lookups)


def find_duplicate_entries(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Return valid entries that duplicate an earlier entry's employee, project, task and start."""
    natural_key = ["employee_id", "project_id", "task_id", "start_date"]
    entries_df = filter_bookable_entries(rows, lookups).select(
        PRIMARY_KEY, *natural_key, "end_date"
    )
    duplicates_df = rejected(
        check_primary_key(entries_df, natural_key, PRIMARY_KEY, fetch=["end_date"])
    )
    return filter_known_employees(duplicates_df, lookups.employees).select(
        PRIMARY_KEY,
        "employee_id",
        col(f"holder_{PRIMARY_KEY}").alias("kept_id"),
        (col("end_date") == col("holder_end_date")).alias("same_end"),
    )
