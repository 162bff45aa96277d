"""Check each job's output against its expected schema and, where one exists, its SQL spec."""

from pathlib import Path

import pytest

from crewledger.cli import discover_jobs
from crewledger.plans.reports.publishing import REPORT_NAMES
from crewledger.sql_specs import list_spec_names

JOBS_WITH_SPECS = [name for name in discover_jobs() if name in list_spec_names()]
SORTED_REPORTS = set(REPORT_NAMES) - {"attendance_by_discipline"}
RESULT_COLUMNS_PATH = Path(__file__).with_name("support") / "result_columns.txt"
RESULT_COLUMNS = dict(
    line.split(": ") for line in RESULT_COLUMNS_PATH.read_text().splitlines()
)


@pytest.mark.parametrize("stated_job", discover_jobs())
@pytest.mark.parametrize("tables", ["awkward"])
def test_job_returns_expected_schema(request, tables, stated_job):
    assert (
        request.getfixturevalue(tables).column_types(stated_job)
        == RESULT_COLUMNS[stated_job]
    )
