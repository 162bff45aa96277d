"""Count constraint violations in the input tables, evaluating each check independently."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from crewledger.operators.constraints import is_missing, is_not_in, exceeds_max_bytes
from crewledger.plans.absences.cleaning import EXPORT_LAYOUTS
from crewledger.plans.roster.validation import get_mentor_lookup
from crewledger.plans.timesheets.validation import MAX_TEXT_LENGTHS
from crewledger.schemas import MENTOR_KINDS
from crewledger.sources.exports import TIMESHEET_IDS
from crewledger.sources.inputs import Inputs


def _summarize_violations(
    df: DataFrame, table: str, violation_counts: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Return one summary row per column and rule. Each input row represents ``count`` records."""

    def sum_or_zero(count: Column) -> Column:
        return coalesce(F.sum(count), lit(0))

    summaries = (
        struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            sum_or_zero(col("count")).alias("rows_checked"),
            sum_or_zero(count).alias("violations"),
        )
        for (column, rule), count in violation_counts.items()
    )
    return df.agg(array(*summaries).alias("lines")).select(inline("lines"))


def _check_rows(
    inputs: Inputs, table: str, checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    violation_counts = {
        check: is_violated.cast("int") for check, is_violated in checks.items()
    }
    return _summarize_violations(
        inputs[table].withColumn("count", lit(1)), table, violation_counts
    )


def _check_primary_key(inputs: Inputs, table: str, column: str) -> DataFrame:
    duplicate_count = when(col(column).isNotNull(), col("count") - 1)
    return _summarize_violations(
        inputs[table].groupBy(column).count(),
        table,
        {(column, "primary_key"): duplicate_count},
    )


def _check_foreign_key(
    inputs: Inputs, table: str, column: str, parent_df: DataFrame
) -> DataFrame:
    parent_keys = parent_df.select(column, lit(True).alias("known"))
    key_counts = inputs[table].groupBy(column).count().join(parent_keys, column, "left")
    orphan_count = when(col(column).isNotNull() & col("known").isNull(), col("count"))
    return _summarize_violations(
        key_counts, table, {(column, "foreign_key"): orphan_count}
    )


def count_violations(inputs: Inputs) -> DataFrame:
    """Return one row per check. Row checks share a table scan; keys are aggregated before joins."""
    entries = inputs["timesheet_rows"]
    required_cols = (*TIMESHEET_IDS, "start_date", "end_date")
    row_checks = {
        "timesheet_rows": {
            (name, "not_null"): is_missing(entries, name) for name in required_cols
        }
        | {
            (name, "length"): exceeds_max_bytes(name, limit)
            for name, limit in MAX_TEXT_LENGTHS.items()
        },
        "employee_updates": {
            ("name", "not_null"): is_missing(inputs["employee_updates"], "name")
        },
        "calendar_events": {("city", "domain"): is_not_in("city", EXPORT_LAYOUTS)},
        "mentors": {("kind", "domain"): is_not_in("kind", MENTOR_KINDS.values())},
    }
    parent_tables = {
        "employee_id": "employees",
        "project_id": "projects",
        "task_id": "tasks",
    }
    reports = [
        *(_check_rows(inputs, table, checks) for table, checks in row_checks.items()),
        _check_primary_key(inputs, "employee_updates", "update_id"),
        _check_primary_key(inputs, "timesheet_edits", "edit_id"),
        *(
            _check_foreign_key(inputs, "timesheet_rows", column, inputs[parent_table])
            for column, parent_table in parent_tables.items()
        ),
        *(
            _check_foreign_key(
                inputs,
                "employees",
                column,
                get_mentor_lookup(inputs["mentors"], column),
            )
            for column in MENTOR_KINDS
        ),
    ]
    return reduce(DataFrame.unionByName, reports)
