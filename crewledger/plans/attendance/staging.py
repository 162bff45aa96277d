"""Parse and validate the rows of clean attendance files for the staging table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from crewledger.functions.dates import timestamp_ntz_literal
from crewledger.functions.labels import source_file_label
from crewledger.functions.parsing import parse_iso_timestamp
from crewledger.functions.text import coerce_number, empty_to_null
from crewledger.operators.columns import compute_once
from crewledger.operators.constraints import (
    RULE_COLUMN,
    accepted,
    flag_violations,
    check_length,
)
from crewledger.plans.attendance.cleaning import CLEAN_COLUMNS
from crewledger.schemas import DEFAULT_LOAD_TIME

# Maximum lengths of the staging table's text columns, in bytes.
TEXT_LIMITS = {
    "name": 100,
    "in_meeting_duration": 20,
    "email": 100,
    "participant_id": 100,
    "role": 50,
    "calculated_duration": 20,
    "source_file": 50,
}

# Value of the first time column when the next section's header row appears among the data rows.
REPEATED_HEADER_MARKER = "Join Time"

STAGED_COLUMNS = (*CLEAN_COLUMNS, "etl_loaded_at")
REJECT_COLUMNS = (
    RULE_COLUMN,
    "file_name",
    "first_join_text",
    "last_leave_text",
    *TEXT_LIMITS,
)


def validate_attendance(
    lines: DataFrame, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Parse the rows of ``.csv`` files and flag each with the rule it violates, if any."""
    time_columns = ("first_join", "last_leave")
    csv_rows = lines.filter(col("file_name").endswith(".csv")).withColumnsRenamed(
        {name: f"{name}_text" for name in time_columns}
    )
    parse_exprs = {
        "source_file": source_file_label(col("file_name")),
        **{name: parse_iso_timestamp(col(f"{name}_text")) for name in time_columns},
    }
    # Compute these separately: in a single step, the generated method is so large that tasks
    # run it without JIT compilation for many seconds.
    for name, expr in parse_exprs.items():
        csv_rows = compute_once(csv_rows, **{name: expr})
    typed = csv_rows.withColumns(
        {
            **{name: empty_to_null(col(name)) for name in TEXT_LIMITS},
            "duration_minutes": coerce_number(col("duration_minutes")),
            "etl_loaded_at": timestamp_ntz_literal(load_time),
        }
    )
    return flag_violations(
        typed,
        header_row=col("first_join_text") == REPEATED_HEADER_MARKER,
        bad_time=col("first_join").isNull() | col("last_leave").isNull(),
    ).transform(check_length, TEXT_LIMITS)


def staged_attendance(
    lines: DataFrame, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the valid attendance rows in the staging table's schema."""
    return accepted(validate_attendance(lines, load_time)).select(*STAGED_COLUMNS)


def audit_files(validated: DataFrame, *keys: str) -> DataFrame:
    """Count rows by validation outcome; the four outcome counts sum to ``rows_read``."""
    rule = col(RULE_COLUMN)
    return validated.groupBy(*keys).agg(
        count("*").alias("rows_read"),
        count_if(rule == "header_row").alias("header_rows"),
        count_if(rule == "bad_time").alias("skipped"),
        count_if(rule == "too_long").alias("rejected"),
        count_if(rule.isNull()).alias("inserted"),
    )
