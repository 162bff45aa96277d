"""Lenient load of both staging tables that includes rows with repaired timestamps."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    dayofmonth,
    lit,
    lpad,
    month,
    substring_index,
    year,
)

from crewledger.functions.parsing import combine_date_clock
from crewledger.operators.constraints import RULE_COLUMN
from crewledger.plans.absences import jobs as absences
from crewledger.plans.absences.cleaning import (
    EXPORT_LAYOUTS,
    ExportLayout,
    clean_absences,
)
from crewledger.plans.attendance import jobs as attendance
from crewledger.plans.attendance.staging import (
    REJECT_COLUMNS,
    STAGED_COLUMNS,
    validate_attendance,
)
from crewledger.plans.quality.times import repair_times
from crewledger.session import materialize, run_together
from crewledger.sinks.store import Commit, Store

UNREPAIRED_TABLE = "unrepaired_times"


def _format_calendar_time(time_col: str) -> Column:
    date_text = concat_ws(
        "/", month(time_col), dayofmonth(time_col), lpad(year(time_col), 4, "0")
    )
    return concat_ws(
        " ", date_text, substring_index(col(time_col).cast("string"), " ", -1)
    )


def _stage_events(commit: Commit, events: DataFrame, repaired: DataFrame) -> DataFrame:
    repaired_events = repaired.withColumnsRenamed(
        {"file_name": "export_file", "name": "attendee"}
    )
    absences.load_events(
        commit, events.join(repaired_events, ["export_file", "line_no"], "left_anti")
    )

    time_cols = {
        "start": _format_calendar_time("start_time"),
        "end": _format_calendar_time("end_time"),
    }
    cleaned_df = clean_absences(
        repaired_events.withColumns(time_cols),
        dict.fromkeys(EXPORT_LAYOUTS, ExportLayout(*time_cols)),
    )
    return absences.load_absences(commit, cleaned_df, append=True).rows.select(
        lit(absences.STAGING_TABLE).alias("table_name"),
        col("city").alias("source"),
        "name",
        combine_date_clock(col("sdate"), col("shour")).alias("start_time"),
        combine_date_clock(col("edate"), col("ehour")).alias("end_time"),
        "reason",
    )


def _stage_attendance_lines(
    commit: Commit, lines: DataFrame, repaired: DataFrame, load_time: datetime
) -> DataFrame:
    table = attendance.STAGING_TABLE
    columns = (STAGED_COLUMNS, REJECT_COLUMNS)
    strict_df = validate_attendance(lines, load_time)
    commit.load(
        table, strict_df.filter(~col(RULE_COLUMN).eqNullSafe("bad_time")), *columns
    )
    commit.drop(attendance.AUDIT_TABLE)

    # duration_minutes is already numeric, so bypass string parsing and restore it after validation.
    repaired_lines = repaired.withColumnRenamed(
        "duration_minutes", "minutes"
    ).withColumns(
        {
            "first_join": col("start_time").cast("string"),
            "last_leave": col("end_time").cast("string"),
            "duration_minutes": lit(None).cast("string"),
        }
    )
    validated_df = validate_attendance(repaired_lines, load_time).withColumn(
        "duration_minutes", col("minutes")
    )
    return commit.load(table, validated_df, *columns, append=True).rows.select(
        lit(table).alias("table_name"),
        col("source_file").alias("source"),
        "name",
        col("first_join").alias("start_time"),
        col("last_leave").alias("end_time"),
        "email",
        "participant_id",
        "role",
        "duration_minutes",
    )


def load_with_repairs(
    store: Store, events: DataFrame, lines: DataFrame, load_time: datetime
) -> DataFrame:
    """Reload both staging tables including repaired rows, and return those rows as stored.

    A repaired row replaces the strict load's output for that row and must still pass all other
    validation rules. Rows that could not be repaired are written to ``UNREPAIRED_TABLE``.
    """
    repair_results = materialize(repair_times(events, lines))
    is_repaired = col("status") == "repaired"
    is_event = col("source") == "calendar"
    repaired = repair_results.filter(is_repaired)
    with store.commit() as commit:
        writes = {
            "events": partial(_stage_events, commit, events, repaired.filter(is_event)),
            "lines": partial(
                _stage_attendance_lines,
                commit,
                lines,
                repaired.filter(~is_event),
                load_time,
            ),
            "others": partial(
                commit.replace, UNREPAIRED_TABLE, repair_results.filter(~is_repaired)
            ),
        }
        stored = run_together(store.spark, writes)
    return stored["events"].unionByName(stored["lines"], allowMissingColumns=True)
