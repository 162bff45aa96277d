"""End-to-end tests for the six-step ETL pipeline and the CLI, using raw files on disk."""

import json

import pytest

from crewledger import cli
from crewledger.plans.etl.imports import FEEDS
from crewledger.plans.etl.master import Locations, run_etl
from crewledger.schemas import DEFAULT_LOAD_TIME
from tests.support.awkward import inbox_files
from tests.support.exports import grid, make_participant, make_text_report, write_files
from tests.support.frames import at, rows, write_tables

CALENDARS = {
    name: text for name, (kind, text) in inbox_files().items() if kind == "calendar"
}


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: (cli.main(args), capsys.readouterr().out)


def test_all_steps_succeed_on_empty_inputs(empty):
    assert [row[2:] for row in empty.result("etl_master_run")] == [("SUCCESS", 0)] * 6


def test_etl_continues_after_skipped_and_failed_steps(store, tmp_path):
    # The Parquet file is intentionally corrupt.
    raw_dir = write_files(
        tmp_path / "raw", {**CALENDARS, "torn.parquet": "not a table"}
    )

    def run_steps(**calendars):
        summary_df = run_etl(
            store, Locations(f"{raw_dir}/absent", calendars), DEFAULT_LOAD_TIME
        )
        return rows(summary_df.select("status", "row_count"))

    skipped = ("SKIPPED", None)
    failed = ("ERROR", None)
    assert run_steps() == [skipped] * 6
    assert run_steps(Cluj=f"{raw_dir}/Cluj_1.csv")[2::3] == [("SUCCESS", 2)] * 2
    assert run_steps(Bucuresti=raw_dir, Cluj=f"{raw_dir}/torn.parquet") == [
        skipped,
        ("SUCCESS", 1),
        failed,
        skipped,
        skipped,
        ("SUCCESS", 3),
    ]


def test_cli_builds_and_queries_warehouse(command, awkward, store):
    assert "hours_by_project" in command("list")[1]
    build_result = command(
        "run", "build_warehouse", f"--data={awkward.folder}", f"--output={store.root}"
    )
    assert "fact_timesheet" in build_result[1]
    query = "SELECT name FROM dim_employee WHERE employee_id = 10"
    assert "Idle Ida" in command("sql", query, f"--output={store.root}")[1]


def test_cli_builds_reports_from_imported_files(command, store, tmp_path):
    timesheet_header = (
        "id_employee,id_project,id_task,location,work_type,Start _date,End_sate\r\n"
    )
    csv_files = {
        "project": "project_id,contractor,description\n,Acme,Bridge\n",
        "pair": "project_id,task_id\n3,2\n",
        "coordinator": "name\r\nMo Maple\r\n",
        "roster": "name,location,dev_id,data_id,coord_id\r\nAl,AAA,,,1\r\nCy Cedar,BBB,,,\r\n",
        "timesheet": f"{timesheet_header}2,2,2,AAA,remote ,04/03/2025 09:00 AM,04/03/2025 01:00 PM\r\n",
    }
    csv_dir = write_files(tmp_path / "lists", csv_files)
    output_arg = f"--output={store.root}"
    timestamps = ("05/03/2025 09:00 AM", "05/03/2025 11:00 AM")
    changes_dir = write_tables(
        tmp_path / "changes",
        employee_updates=[(1, 1, at("2025-03-01"), "Al", "CCC", None, None, 1)],
        timesheet_edits=[(1, 9, at("2025-03-06"), 1, 3, 2, None, None, *timestamps)],
    )

    command("import", output_arg, *(f"--{kind}={csv_dir}/{kind}" for kind in csv_files))
    command(
        "import",
        output_arg,
        *(f"--{kind}={changes_dir}/{FEEDS[kind]}.parquet" for kind in FEEDS),
    )
    command(
        "etl",
        output_arg,
        f"--calendars={write_files(tmp_path / 'calendars', CALENDARS)}",
    )
    command("publish", output_arg, "--format=csv")

    assert rows(store.read("employee_history").select("employee_id", "location")) == [
        (1, "CCC")
    ]
    assert rows(store.read("days_by_project")) == [
        (1, "Al", 3, "Bridge", 0.25),
        (2, "Cy Cedar", 2, "training", 0.5),
    ]
    assert rows(store.read("absence_hours_by_reason")) == [
        (1, "Al", "Mo Maple", "EXAM", 3.25),
        (1, "Al", "Mo Maple", "FACULTY", 1.5),
        (2, "Cy Cedar", None, "FACULTY", 6.0),
    ]
    assert rows(store.read("sessions_attended")) == []
    assert f"{store.root}/hours_by_week/version=" in command("tables", output_arg)[1]


def test_load_reads_clean_files_in_tasks_without_csv_scan(store, tmp_path, write_plans):
    reports = {
        f"ETL_Session{n}.csv": make_text_report(grid(make_participant("Al")))
        for n in range(3)
    }
    locations = Locations(write_files(tmp_path / "reports", reports), {})

    summary = rows(
        run_etl(store, locations, DEFAULT_LOAD_TIME).select("status", "row_count")
    )

    assert summary[0] == summary[4] == ("SUCCESS", 3)
    assert len(list(tmp_path.glob("store/clean_attendance/*/*/*/*"))) == 3
    assert "FileScan csv" not in "".join(write_plans)
