"""Test incremental jobs: their stored output, and that replayed or split batches do not change it."""

import pytest
from pyspark.sql.functions import col

from crewledger.cli import discover_jobs
from crewledger.plans.timesheets import loading, monthly
from crewledger.plans.timesheets.validation import Lookups
from crewledger.schemas import DEFAULT_LOAD_TIME, LOADED_SCHEMAS
from tests.support.frames import assert_same_rows, at, frame, rows


@pytest.fixture
def run(spark, awkward, store):
    return lambda name, **options: discover_jobs()[name](
        spark, awkward.folder, store.root, **options
    )


@pytest.mark.parametrize(
    ("job", "table", "judged", "condition"),
    [
        ("load_timesheets", "timesheet", "judged_entries", "origin = 'row'"),
    ],
)
def test_reload_overwrites_table_and_rejects(
    run, awkward, store, job, table, judged, condition
):
    run(job)
    run(job)
    assert ", ".join(map(" ".join, store.read(table).dtypes)) == LOADED_SCHEMAS[table]
    assert_same_rows(
        rows(store.read(table).select(awkward.sql_columns(job))), awkward.sql(job)
    )
    assert_same_rows(
        rows(store.read(f"{table}_rejects").select("rule")),
        awkward.sql(judged, "rule", f"WHERE rule IS NOT NULL AND {condition}"),
    )


def test_strict_load_skips_files_with_any_invalid_entry(run, awkward, store):
    run("load_timesheets_strict")
    valid_files_filter = (
        "WHERE origin = 'row' QUALIFY count(rule) OVER (PARTITION BY source_file) = 0"
    )
    expected = awkward.sql(
        "judged_entries", ", ".join(loading.ENTRY_COLUMNS), valid_files_filter
    )
    assert expected
    assert_same_rows(
        rows(store.read("timesheet").select(*loading.ENTRY_COLUMNS)), expected
    )


def test_fail_fast_load_commits_nothing_on_violation(awkward, store):
    entries_df = awkward.inputs["timesheet_rows"]
    lookups = Lookups.of(awkward.inputs)
    with pytest.raises(Exception, match="breaks the rule"), store.commit() as commit:
        loading.load_entries(commit, entries_df, lookups, fail_fast=True)
    assert not store.snapshot().tables


def test_timesheet_file_import_is_idempotent(awkward, store):
    files_df = awkward.inputs.inbox("timesheet")
    lookups = Lookups.of(awkward.inputs)

    def import_batch(batch_df):
        inserted_df = loading.import_files(
            store, batch_df, lookups, DEFAULT_LOAD_TIME, used_ids=100
        )
        return sorted(rows(inserted_df.select("id_timesheet", "employee_id")))

    assert import_batch(files_df.filter(col("file_name") == "b.csv")) == [
        (101, 1),
        (102, 2),
    ]
    assert import_batch(files_df) == [(103, 3)]
    assert import_batch(files_df) == []
    assert_same_rows(
        rows(
            store.read("timesheet_import_rejects").select(
                "file_name", "line_no", "rule"
            )
        ),
        [("b.csv", 2, "unknown_key"), ("Z.csv", 2, "unknown_key")],
    )


def test_merge_handles_late_and_duplicate_edits(run, awkward, store):
    run("load_timesheets")
    edits_df = awkward.inputs["timesheet_edits"]
    lookups = Lookups.of(awkward.inputs)
    for batch_df in (edits_df.filter(col("edit_id") > 120), edits_df, edits_df):
        merged_df = loading.merge_edits(store, batch_df, lookups)

    assert_same_rows(rows(merged_df), awkward.sql("merge_timesheet_edits"))
    rejected_filter = "WHERE origin = 'edit' AND rule IS NOT NULL"
    assert_same_rows(
        rows(store.read(f"{loading.EDIT_LOG_TABLE}_rejects").select("edit_id", "rule")),
        awkward.sql("judged_entries", "edit_id, rule", rejected_filter),
    )


def test_monthly_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, awkward, store
):
    def merge_entry(entry_id, day, imported_at):
        entry = (
            entry_id,
            1,
            1,
            1,
            None,
            None,
            f"{day} 09:00 AM",
            f"{day} 10:30 AM",
            at(imported_at),
        )
        batch_df = frame(spark, [entry], "timesheet_rows")
        monthly.merge_import_batch(store, batch_df, Lookups.of(awkward.inputs))
        return store.snapshot().folders(monthly.MONTHLY_HOURS.table)

    merge_entry(1, "04/03/2025", "2025-03-10")
    partitions_before = merge_entry(2, "01/04/2025", "2025-04-10")
    merge_entry(3, "05/03/2025", "2025-04-10")
    partitions_after = merge_entry(4, "06/03/2025", "2025-04-09")

    assert merge_entry(4, "06/03/2025", "2025-04-09") == partitions_after
    assert partitions_after["2025-04-01"] == partitions_before["2025-04-01"]
    assert sorted(row[3:] for row in rows(monthly.monthly_hours(store))) == [
        (1, 1.5, at("2025-04-10")),
        (3, 4.5, at("2025-04-10")),
    ]
