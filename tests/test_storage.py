"""Tests for the checkpoint directory, table store, CSV handling and database sink."""

import csv
import io
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from crewledger.operators.constraints import flag_violations
from crewledger.session import get_shared_dir
from crewledger.sinks.store import Store
from crewledger.sources.delimited import read_csv_files, scan_csv_files
from crewledger.sources.filesystem import Location
from tests.support.exports import write_files
from tests.support.frames import assert_same_rows, at, frame, rows
from tests.support.frames import settings as spark_settings

FILE_SCHEMA = "file_name string, content binary"


def fake_session(master, checkpoint_dir=None):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_shared_dir_uses_configured_checkpoint_dir():
    session, recorded_dirs = fake_session("yarn", "hdfs:///shared")
    assert [get_shared_dir(session)] == recorded_dirs == ["hdfs:///shared"]


def test_checkpoint_dir_is_required_except_in_local_mode():
    session, recorded_dirs = fake_session("local[2]")
    assert [get_shared_dir(session)] == recorded_dirs
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(fake_session(master)[0])


def test_interrupted_commit_leaves_store_unchanged(spark, store):
    with store.commit() as commit:
        commit.replace("one", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.replace("one", spark.range(5))
        commit.append("other", spark.range(5))
        commit.marks["done"] = True
        raise KeyboardInterrupt

    snapshot = Store(spark, store.root).snapshot()
    assert (rows(snapshot.read("one")), snapshot.has("other"), snapshot.marks) == (
        [(0,)],
        False,
        {},
    )


def test_snapshot_is_isolated_from_later_commits(spark, store):
    with store.commit() as commit:
        commit.append("table", spark.range(2))
    old_snapshot = store.snapshot()
    with store.commit() as commit:
        commit.replace(
            "table", old_snapshot.read("table").select((col("id") + 10).alias("id"))
        )
        commit.append("table", spark.range(1))

    assert sorted(rows(old_snapshot.read("table"))) == [(0,), (1,)]
    assert sorted(rows(store.read("table"))) == [(0,), (10,), (11,)]


def test_concurrent_commits_preserve_each_others_tables(spark, store):
    with store.commit() as slow_commit:
        slow_commit.replace("slow", spark.range(1))
        with store.commit() as quick_commit:
            quick_commit.replace("quick", spark.range(1))
    assert set(store.snapshot().tables) == {"slow", "quick"}


def test_only_one_concurrent_publish_succeeds_per_path(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        succeeded = list(
            pool.map(
                lambda n: folder.publish_text(f"{n // 8}", "file", f"{n}"), range(160)
            )
        )
    published_ids = [
        int(folder.read_text(f"{dir_index}/file")) for dir_index in range(20)
    ]
    assert [
        writer_id for writer_id in range(160) if succeeded[writer_id]
    ] == published_ids


def test_latest_snapshot_is_found_without_directory_listing(spark, store, monkeypatch):
    monkeypatch.setattr(Location, "names", pytest.fail)
    for commit_index in range(12):
        with store.commit() as commit:
            commit.marks["last"] = commit_index
        assert Store(spark, store.root).snapshot().marks == {"last": commit_index}


@pytest.mark.parametrize("limit", [0, 3, 5])
def test_load_splits_input_into_valid_and_rejected_rows(spark, store, limit):
    flagged_df = flag_violations(spark.range(5), too_big=col("id") >= limit)
    with store.commit() as commit:
        load_result = commit.load("table", flagged_df, ["id"], ["id", "rule"])

    assert (load_result.row_count, load_result.reject_count) == (limit, 5 - limit)
    assert sorted(rows(store.read("table"))) == [(n,) for n in range(limit)]
    assert sorted(rows(store.read("table_rejects"))) == [
        (n, "too_big") for n in range(limit, 5)
    ]


def test_csv_tables_round_trip_special_characters(spark, store):
    texts = [
        " a ",
        "a,b",
        '"',
        'a""b',
        "a\nb",
        "a\r\nb\r",
        "\\",
        '\\"',
        "#a",
        "ș🌴\t",
        "null",
        None,
    ]
    records = [(text, text) for text in texts]
    with store.commit() as commit:
        commit.replace("table", frame(spark, records, "a string, b string"), "csv")
    assert_same_rows(rows(store.read("table")), records)


cells = st.text(alphabet='a ș,";\\', max_size=5)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.tuples(cells, cells, cells), min_size=40, max_size=60),
    st.sampled_from(["\r", "\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_scan_round_trips_csv_writer_output(spark, records, line_ending, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
        [("A", "B", "C"), *records]
    )
    files_df = frame(
        spark, [("f.csv", buffer.getvalue().encode("utf-8-sig"))], FILE_SCHEMA
    )

    parsed_df = scan_csv_files(files_df, {"c": "C", "b": 1, "a": "A", "absent": "D"})

    assert rows(parsed_df) == [
        ("f.csv", line_no, c or None, b or None, a or None, None)
        for line_no, (a, b, c) in enumerate(records, start=1)
    ]


def test_reading_large_files_in_blocks_matches_whole_file_read(spark, tmp_path):
    lines = [f'{i},"ș, {i}"' if i % 50 else " " for i in range(1500)]
    file_contents = {
        "lf + [1].csv": "\ufeffA,B\n" + "\n".join(lines),
        "cr.csv": "\r" * 3000 + "B,A\r" + "\r".join(lines) + "\r",
        "crlf.csv": "\ufeff \r\nC,A\r\n" + "\r\n".join(lines),
        "_hidden.csv": "\ufeff\nA\nx",
        "empty.csv": "",
    }
    folder = write_files(
        tmp_path, {**file_contents, "_SUCCESS": "", ".cr.csv.swp": "A\njunk"}
    )
    whole_files_df = frame(
        spark,
        [(name, text.encode()) for name, text in file_contents.items()],
        FILE_SCHEMA,
    )
    columns = {"a": "A", "b": "B"}

    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "2001"}):
        blocks_df = read_csv_files(spark, folder)

    assert len(blocks_df.inputFiles()) > 30
    assert_same_rows(
        rows(scan_csv_files(blocks_df, columns)),
        rows(scan_csv_files(whole_files_df, columns)),
    )


def test_unescaped_quotes_and_large_fields_do_not_shift_columns(spark):
    places = ['""North" Hall"', '"Hall "North""', '""North", room 4"', '"5" shelf"']
    places.append('"' + 'very ""long"", ' * 20_000 + '"')
    text = "PLACE,WHO\r" + "".join(f'{place},"Al, Bo"\r' for place in places)
    parsed_df = scan_csv_files(
        frame(spark, [("f.csv", text.encode())], FILE_SCHEMA), {"who": "WHO"}
    )
    assert rows(parsed_df.select("who")) == [("Al, Bo",)] * len(places)
