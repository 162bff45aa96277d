"""Constraint validation for the employee table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crewledger.functions.text import empty_to_null
from crewledger.operators.constraints import (
    check_foreign_key,
    check_length,
    check_not_null,
)
from crewledger.schemas import MENTOR_KINDS

MAX_NAME_LENGTH = 100
MAX_TEXT_LENGTHS = {"name": MAX_NAME_LENGTH, "location": 50}


def get_mentor_lookup(mentors: DataFrame, column: str) -> DataFrame:
    """Return the mentor lookup for the foreign key ``column``, with its id aliased to that name."""
    filtered_df = mentors.filter(col("kind") == MENTOR_KINDS[column])
    return filtered_df.select(col("mentor_id").alias(column), "name")


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty names and locations with null in employee or update records."""
    return df.withColumns({name: empty_to_null(col(name)) for name in MAX_TEXT_LENGTHS})


def validate_employees(df: DataFrame, mentors: DataFrame) -> DataFrame:
    """Flag employees that violate the non-null name, length or mentor foreign key constraints."""
    validated_df = (
        nullify_empty_strings(df)
        .transform(check_not_null, ["name"], "missing_name")
        .transform(check_length, MAX_TEXT_LENGTHS)
    )
    for column in MENTOR_KINDS:
        lookup_df = get_mentor_lookup(mentors, column)
        validated_df = check_foreign_key(
            validated_df, lookup_df, [column], f"unknown_{column}"
        )
    return validated_df


def validate_updates(
    updates: DataFrame, employees: DataFrame, mentors: DataFrame
) -> DataFrame:
    """Flag updates that reference an unknown employee or violate the employee constraints."""
    checked_df = check_foreign_key(
        updates, employees, ["employee_id"], "unknown_employee"
    )
    return validate_employees(checked_df, mentors)
