"""Check that streaming jobs match the batch result regardless of arrival order or restarts."""

import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from crewledger.cli import discover_jobs
from crewledger.schemas import INPUT_SCHEMAS
from crewledger.sinks.store import Store, get_part_group
from crewledger.streaming import runner
from crewledger.streaming.meetings import update_sessions
from crewledger.streaming.runner import Pace
from tests.support.awkward import make_edge_case_tables
from tests.support.exports import grid, make_participant, make_text_report, write_files
from tests.support.frames import make_arrow_table, assert_same_rows, rows, write_tables

STREAM_INPUTS = {
    "stream_timesheet_load": "timesheet_rows",
    "stream_weekly_hours": "timesheet_rows",
    "stream_meeting_reports": "meeting_reports",
    "stream_absence_dedup": "calendar_events",
    "stream_employee_history": "employee_updates",
}


@contextmanager
def stopped(victim, when):
    """Fail the next micro-batch on the ``victim`` store just before or just after it commits."""
    original_commit = Store.commit

    @contextmanager
    def failing_commit(store):
        def maybe_fail(phase):
            if (store.root, phase) == (victim.root, when):
                raise RuntimeError("stopped")

        with original_commit(store) as open_commit:
            yield open_commit
            maybe_fail("before")
        maybe_fail("after")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="stopped"):
            yield


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_result_is_unaffected_by_out_of_order_input_and_restarts(
    spark, awkward, store, tmp_path, name
):
    tables = make_edge_case_tables()
    source_table = STREAM_INPUTS[name]
    records = random.Random(1).sample(tables[source_table], len(tables[source_table]))
    landing_dir = tmp_path / "data" / f"{source_table}.parquet"
    landing_dir.mkdir(parents=True)
    write_tables(landing_dir.parent, **tables)

    def write_part_file(part_index):
        table = make_arrow_table(records[part_index::3], INPUT_SCHEMAS[source_table])
        pq.write_table(table, landing_dir / f"part-{part_index}.parquet")

    def run_stream():
        return discover_jobs()[name](
            spark, str(landing_dir.parent), store.root, Pace(files_per_batch=1)
        )

    write_part_file(0)
    with stopped(store, "after"):
        run_stream()
    write_part_file(1)
    write_part_file(2)
    with stopped(store, "before"):
        run_stream()

    assert_same_rows(rows(run_stream()), awkward.result(name))


def test_report_stream_handles_initially_empty_folder(spark, store, tmp_path):
    def ingest_files(files):
        folder = write_files(tmp_path / "reports", files)
        sessions_df = update_sessions(store, folder)
        return rows(sessions_df.select("discipline", "row_count", "file_count"))

    report = make_text_report(grid(make_participant("Ada Alder")))
    assert ingest_files({}) == []
    new_files = {"ETL_Session1_a.csv": report, "ETL_Session1_cut.csv": report[:-1]}
    assert ingest_files(new_files) == [("ETL", 1, 1)]
    hidden_and_empty_files = {
        "_Session1.csv": report,
        ".A_Session1.csv": report,
        "ETL_Session1_empty.csv": b"",
    }
    assert_same_rows(
        ingest_files(hidden_and_empty_files),
        [("ETL", 1, 1), (None, 1, 1), (".A", 1, 1)],
    )
    assert sorted(
        rows(store.read("meeting_report_quarantine").select("file_name"))
    ) == [
        ("ETL_Session1_cut.csv",),
        ("ETL_Session1_empty.csv",),
    ]


def test_watch_folder_compacts_parts_and_ingests_each_file_once(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)
    folder = write_files(tmp_path / "landing", dict.fromkeys("abc", "text"))

    def write_batch(commit, files_df):
        if rows(commit.append("names", files_df.select("file_name"))) == [("e",)]:
            raise RuntimeError("enough")
        write_files(tmp_path / "landing", dict.fromkeys("de", "text"))

    with pytest.raises(StreamingQueryException, match="enough"):
        runner.watch_folder(
            store, "names", folder, write_batch, Pace(1, "100 milliseconds")
        )

    assert sorted(rows(store.read("names"))) == list(zip("abcd"))
    assert len(store.snapshot().folders("names")) == 2


def test_late_absence_dedup_reads_only_matching_month_partitions(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "calendar_events.parquet"
    landing_dir.mkdir()

    def ingest_events(file_name, *dates):
        events = [
            (file_name, 1, "Pitesti", None, f"{d} 9:00", f"{d} 10:00", "Al")
            for d in dates
        ]
        table = make_arrow_table(events, INPUT_SCHEMAS["calendar_events"])
        pq.write_table(table, landing_dir / f"{file_name}.parquet")
        discover_jobs()["stream_absence_dedup"](spark, str(tmp_path), store.root)
        return store.snapshot().folders("stg_absence")

    parts = ingest_events("first", "1/7/2025", "3/7/2025", "6/7/2025")
    (march_part,) = (part for part in parts if get_part_group(part) == "2025-03-01")
    # Corrupt the March partition so that the second batch fails if it reads it.
    write_files(Path(parts[march_part]), {"part-torn.parquet": "not a table"})
    other_parts = ingest_events("second", "1/7/2025", "6/8/2025").keys() - {march_part}

    dates_df = (
        store.snapshot()
        .read("stg_absence", other_parts)
        .select(col("sdate").cast("string"))
    )
    assert sorted(rows(dates_df)) == [("2025-01-07",), ("2025-06-07",), ("2025-06-08",)]
