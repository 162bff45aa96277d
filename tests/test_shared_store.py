"""Tests for jobs that write sequentially to the same tables in a shared store."""

from collections import Counter
from itertools import pairwise, permutations

import pytest

from crewledger.cli import discover_jobs
from crewledger.plans.timesheets.loading import ENTRY_COLUMNS
from tests.support.frames import assert_same_rows, at, rows

TIMESHEET_WRITERS = {
    "L": "load_timesheets",
    "W": "load_timesheets_strict",
    "I": "import_timesheet_files",
    "M": "merge_timesheet_edits",
    "S": "stream_timesheet_load",
}
# Together, these sequences run every ordered pair of distinct writers back to back.
WRITER_SEQUENCES = ("IMLILMW", "WIWLWMISL", "LSIWSMSW")

NEW_HIRE_FILES = [
    ("coordinators.csv", "coordinator", None, b"name\nOz"),
    ("roster.csv", "roster", None, b"name,location,coord_id\nEd Elm,AAA,"),
]
NEW_HIRE_UPDATE = (2, 5, at("2025-06-25"), "Ed Oak", "QUAY", None, None, 1)


def test_writer_sequences_cover_every_ordered_pair():
    assert {pair for sequence in WRITER_SEQUENCES for pair in pairwise(sequence)} == {
        *permutations("LWIMS", 2)
    }


@pytest.mark.parametrize("tour", WRITER_SEQUENCES)
def test_timesheet_writers_do_not_duplicate_or_drop_rows(spark, awkward, store, tour):
    loaded_ids = {row[0] for row in awkward.sql("load_timesheets")}
    expected_imported = [row[1:] for row in awkward.sql("import_timesheet_files")]
    expected_merged = awkward.sql("merge_timesheet_edits")
    ids = set()
    for writer in tour:
        result_df = discover_jobs()[TIMESHEET_WRITERS[writer]](
            spark, awkward.folder, store.root
        )
        stored_rows = store.read("timesheet").select(*ENTRY_COLUMNS, "origin").collect()
        previous_ids = ids
        ids = {row[0] for row in stored_rows}

        assert len(ids) == len(stored_rows)
        assert writer in "LW" or ids >= previous_ids
        assert writer in "WI" or ids >= loaded_ids
        if writer == "I":
            assert_same_rows(
                [row[1:-1] for row in stored_rows if row.origin == "import"],
                expected_imported,
            )
        if writer == "M":
            assert_same_rows(
                [row[:-1] for row in stored_rows if row.origin != "import"],
                expected_merged,
            )
        if writer == "S":
            expected_outcomes = awkward.sql(
                "stream_timesheet_load", "id_timesheet, outcome"
            )
            assert_same_rows(
                rows(result_df.select("id_timesheet", "outcome")), expected_outcomes
            )


def test_reload_rejects_duplicates_and_records_each_reject_once(spark, tiny, store):
    for _ in range(2):
        result_df = discover_jobs()["timesheets_end_to_end"](
            spark, tiny.folder, store.root
        )
    assert_same_rows(rows(result_df), tiny.sql("timesheets_end_to_end"))
    reject_counts = Counter(
        row.rule for row in store.read("timesheet_rejects").collect()
    )
    assert reject_counts == {"duplicate_key": 7, "weekend": 1}
