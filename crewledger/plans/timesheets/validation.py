"""Validation rules for new, imported and corrected timesheet entries.

The joins here use no broadcast hints. Spark broadcasts a lookup table while its measured size is
under the threshold. Above it, adaptive query execution splits partitions skewed by a hot project
or employee key.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, try_element_at

from crewledger.functions.dates import is_weekend, iso_week, trunc_day
from crewledger.functions.durations import seconds_between
from crewledger.functions.parsing import parse_timesheet_timestamp
from crewledger.functions.text import empty_to_null
from crewledger.operators.columns import compute_once
from crewledger.operators.constraints import (
    RULE_COLUMN,
    accepted,
    flag_violations,
    check_foreign_key,
    check_length,
    check_not_null,
)
from crewledger.sources.exports import TIMESHEET_COLUMNS, TIMESHEET_IDS
from crewledger.sources.inputs import Inputs

PROJECT_TASK_KEY = ("project_id", "task_id")
MAX_TEXT_LENGTHS = {"location": 10, "work_type": 100}

# Application error codes for the business rules. start_after_end and bad_pair share a code.
ERROR_CODES = {
    "start_after_end": -20001,
    "different_days": -20002,
    "weekend": -20003,
    "bad_pair": -20001,
}

ENTRY_CONTENT_COLUMNS = (*TIMESHEET_COLUMNS, "week_number")
REJECT_CONTENT_COLUMNS = (
    RULE_COLUMN,
    "error_code",
    *TIMESHEET_IDS,
    *MAX_TEXT_LENGTHS,
    "start_text",
    "end_text",
)


class Lookups(NamedTuple):
    """Lookup tables referenced by timesheet entries."""

    employees: DataFrame
    projects: DataFrame
    tasks: DataFrame
    project_tasks: DataFrame

    @classmethod
    def of(cls, inputs: Inputs) -> Lookups:
        """Build the lookups from the input tables of the same names."""
        return cls(*(inputs[table] for table in cls._fields))

    def bookable_pairs(self) -> DataFrame:
        """Return the allowed (project, task) pairs whose project and task both exist."""
        pairs_df = self.project_tasks.join(self.projects, "project_id", "left_semi")
        return pairs_df.join(self.tasks, "task_id", "left_semi")


def parse_entries(raw_df: DataFrame) -> DataFrame:
    """Parse timestamps, keeping the raw strings, and derive ``week_number`` and ``seconds``."""
    parsed_df = compute_once(
        raw_df.withColumnsRenamed({"start_date": "start_text", "end_date": "end_text"}),
        start_date=parse_timesheet_timestamp(col("start_text")),
        end_date=parse_timesheet_timestamp(col("end_text")),
    )
    return parsed_df.withColumns(
        {
            **{name: empty_to_null(col(name)) for name in MAX_TEXT_LENGTHS},
            "week_number": iso_week(col("start_date")),
            "seconds": seconds_between(col("start_date"), col("end_date")),
        }
    )


def validate_timesheet_dates(entries: DataFrame) -> DataFrame:
    """Flag entries that are not a valid interval within one weekday. Zero duration is allowed."""
    start = col("start_date")
    end = col("end_date")
    return flag_violations(
        entries,
        bad_time=start.isNull() | end.isNull(),
        start_after_end=start > end,
        different_days=trunc_day(start) != trunc_day(end),
        weekend=is_weekend(start),
    )


def validate_project_task(entries: DataFrame, allowed: DataFrame) -> DataFrame:
    """Flag entries whose (project, task) is not in ``allowed``, which may contain duplicates."""
    checked_df = check_not_null(entries, PROJECT_TASK_KEY, "bad_pair")
    return check_foreign_key(
        checked_df, allowed.distinct(), PROJECT_TASK_KEY, "bad_pair"
    )


def validate_entries(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Parse all rows and tag each with its first violated ``rule`` and that rule's ``error_code``.

    The foreign key joins also add names and descriptions, which Spark prunes if unused. The roster
    is the only lookup that grows enough to need a shuffle, so it is joined before the descriptions
    are added.
    """
    tasks_df = lookups.tasks.withColumnRenamed("description", "task_description")
    employees_df = lookups.employees.withColumnRenamed("name", "employee_name")
    error_code_map = create_map(*map(lit, chain.from_iterable(ERROR_CODES.items())))
    return (
        parse_entries(raw_df)
        .transform(validate_timesheet_dates)
        .transform(validate_project_task, lookups.project_tasks)
        .transform(check_not_null, ["employee_id"], "unknown_key")
        .transform(
            check_foreign_key, employees_df, ["employee_id"], fetch=["employee_name"]
        )
        .transform(
            check_foreign_key, lookups.projects, ["project_id"], fetch=["description"]
        )
        .transform(check_foreign_key, tasks_df, ["task_id"], fetch=["task_description"])
        .transform(check_length, MAX_TEXT_LENGTHS)
        .withColumn("error_code", try_element_at(error_code_map, col(RULE_COLUMN)))
    )


def filter_bookable_entries(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the entries that pass every rule, skipping the employee foreign key check.

    The roster grows with the data, so joining it to every entry would shuffle the largest table.
    Callers that group by employee should aggregate these rows first, then check the roster.
    """
    validated_df = check_length(
        validate_timesheet_dates(parse_entries(raw_df)), MAX_TEXT_LENGTHS
    )
    return accepted(validated_df).join(
        lookups.bookable_pairs(), list(PROJECT_TASK_KEY), "left_semi"
    )


def filter_known_employees(df: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the rows whose ``employee_id`` exists in ``employees``."""
    return df.join(employees, "employee_id", "left_semi")
