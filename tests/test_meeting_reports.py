"""Test meeting report ingestion, from raw bytes to staging, against a pure-Python reference."""

from collections import defaultdict

import pytest
from crewledger.plans.attendance.cleaning import validate_reports
from crewledger.sinks import mounted, per_file
from crewledger.sources.files import read_files
from crewledger.sources.filesystem import Location
from tests.support.awkward import make_meeting_files
from tests.support.exports import grid, make_participant, workbook, write_files
from tests.support.frames import make_arrow_table, assert_same_rows, at, frame, rows
from tests.support.plain import clean_reports


def expected_rows(dataset, extension=""):
    reports = clean_reports(dataset.records("meeting_reports"))
    return [
        row
        for name in reports
        if name.endswith(extension)
        for row in reports[name] or []
    ]


def output_name(file_name):
    return f"Processed_{file_name.rsplit('.', 1)[0]}.csv"


def test_streaming_aggregates_sessions_across_reports(dataset):
    sessions = defaultdict(list)
    for file_name, clean_rows in clean_reports(
        dataset.records("meeting_reports")
    ).items():
        discipline = file_name.split("_Session")[0] if "_Session" in file_name else None
        for _, join_time, leave_time, *_ in clean_rows or []:
            if join_time and leave_time:
                sessions[discipline or None, join_time.date()].append(
                    (join_time, leave_time, file_name)
                )
    expected = []
    for key, records in sessions.items():
        join_times, leave_times, file_names = zip(*records)
        expected.append(
            (
                *key,
                min(join_times),
                max(leave_times),
                len(records),
                len(set(file_names)),
            )
        )

    assert_same_rows(dataset.result("stream_meeting_reports"), expected)


def test_read_files_returns_name_and_content_of_each_file(spark, tmp_path):
    files = make_meeting_files()
    files_df = read_files(spark, write_files(tmp_path / "raw reports", files))
    assert {row.file_name: bytes(row.content) for row in files_df.collect()} == files


def test_workbook_date_cells_are_parsed_as_timestamps(spark):
    def make_report(join_cell, leave_cell, **options):
        return workbook(
            {"Report": grid(make_participant("Al", join_cell, leave_cell))}, **options
        )

    reports = {
        "styled.xlsx": make_report((45720.41672454, 's="1"'), (45720.5, 's="2" t="n"')),
        "other.xlsx": make_report(
            (44258, 's="1"'), ("2025-03-04T13:30:50", 't="d"'), from_1904=True
        ),
        "number.xlsx": make_report((45720, 's="3"'), (45721, 's="1"')),
    }
    files_df = frame(
        spark, [(name, None, data) for name, data in reports.items()], "meeting_reports"
    )
    lines_df = (
        validate_reports(files_df)
        .filter("line_no = 1")
        .select("first_join", "last_leave", "error")
    )
    assert_same_rows(
        rows(lines_df),
        [
            (at("2025-03-04 10:00:05"), at("2025-03-04 12:00"), None),
            (at("2025-03-04"), at("2025-03-04 13:30:50"), None),
            (None, at("2025-03-05"), "blank or malformed participant time"),
        ],
    )


@pytest.mark.parametrize(
    "through_hadoop", [(), ("write",), ("read",), ("write", "read")]
)
def test_csv_round_trip_preserves_file_names_and_text_on_any_storage(
    spark, store, monkeypatch, through_hadoop
):
    values = [" a ", "a,b", '"', '""', 'a","b', "a\nb", "a\r\nb\r", "\\", '\\"']
    values += ["#a", "ș🌴\t", None]
    file_names = ["a b+c.csv", "../50%3A=[x]*?.csv", "_a#'{^}.csv", "long" * 70]
    records = [
        (name, n, value, value)
        for name in file_names
        for n, value in enumerate(values, start=1)
    ]
    lines_df = frame(
        spark, records, "file_name string, line_no int, a string, b string"
    )
    headers = {"a": "A", "b": "B, b"}
    original_mounted_path = Location.mounted_path

    def patch_storage(operation):
        replacement = (
            (lambda _: None) if operation in through_hadoop else original_mounted_path
        )
        monkeypatch.setattr(Location, "mounted_path", replacement)

    patch_storage("write")
    with store.commit() as commit:
        per_file.write_csv_per_file(commit, "table", lines_df, lines_df, headers)
    patch_storage("read")
    stored_df = per_file.read_csv_per_file(store.snapshot(), "table", headers)
    assert_same_rows(rows(stored_df), rows(lines_df.drop("line_no")))


def test_task_retry_does_not_duplicate_lines(spark, tmp_path):
    lines = make_arrow_table(
        [(0, 0, "a", "x")], "task int, shard int, output string, line string"
    )

    def interrupted_batches():
        yield from lines.to_batches()
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        mounted._write(interrupted_batches(), str(tmp_path))
    for _ in range(2):
        mounted._write(lines.to_batches(), str(tmp_path))

    files_df = mounted.list_outputs(spark, [str(tmp_path)]).withColumnRenamed(
        "output", "file_name"
    )
    assert rows(mounted.read_outputs(files_df)) == [("a", b"x\n")]
