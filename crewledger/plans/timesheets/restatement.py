"""Restate each project's monthly billed hours after timesheet corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, max_by, struct

from crewledger.functions.dates import month_start
from crewledger.functions.durations import seconds_to_hours
from crewledger.plans.timesheets.loading import EDIT_ORDER, PRIMARY_KEY
from crewledger.plans.timesheets.validation import (
    Lookups,
    filter_bookable_entries,
    filter_known_employees,
)
from crewledger.session import materialize

_GROUP_KEYS = ("month", "project_id")
_COUNT_COLUMNS = ("entries_added", "entries_removed", "entries_resized")


def _changes(raw_df: DataFrame, edits: DataFrame, lookups: Lookups) -> DataFrame:
    """Return delta rows for each edited entry's new and, if any, previous (month, project)."""

    def filter_valid(entries: DataFrame) -> DataFrame:
        return filter_known_employees(
            filter_bookable_entries(entries, lookups), lookups.employees
        )

    group_key = struct(month_start(col("start_date")).alias("month"), "project_id")
    booking = struct(group_key.alias("group"), "seconds")
    latest_booking = max_by(booking, struct(*EDIT_ORDER)).alias("new")
    after_df = materialize(filter_valid(edits).groupBy(PRIMARY_KEY).agg(latest_booking))
    before_df = filter_valid(raw_df.join(after_df, PRIMARY_KEY, "left_semi")).select(
        PRIMARY_KEY, booking.alias("old")
    )

    def build_delta(version: str, sign: int, **count_flags: Column) -> Column:
        counts = (
            lit(count_flags.get(name, False)).cast("long").alias(name)
            for name in _COUNT_COLUMNS
        )
        seconds_change = (sign * col(f"{version}.seconds")).alias("seconds_change")
        return struct(
            *(col(f"{version}.group.{name}") for name in _GROUP_KEYS),
            *counts,
            seconds_change,
        )

    group_changed = ~col("old.group").eqNullSafe(col("new.group"))
    only_duration_changed = ~group_changed & (col("old.seconds") != col("new.seconds"))
    deltas = array(
        build_delta(
            "new", 1, entries_added=group_changed, entries_resized=only_duration_changed
        ),
        build_delta("old", -1, entries_removed=group_changed),
    )
    return (
        after_df.join(before_df, PRIMARY_KEY, "left")
        .select(inline(deltas))
        .dropna(subset="month")
    )


def restate_hours(raw_df: DataFrame, edits: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each project's monthly hours before and after edits, with counts of changed entries.

    Only edited entries are compared row by row; unedited entries are just aggregated.
    """
    employee_totals_df = (
        filter_bookable_entries(raw_df, lookups)
        .groupBy(
            month_start(col("start_date")).alias("month"), "project_id", "employee_id"
        )
        .agg(F.sum("seconds").alias("seconds_before"))
    )
    measures = (*_COUNT_COLUMNS, "seconds_before", "seconds_change")
    seconds_before = col("seconds_before")
    seconds_change = col("seconds_change")
    return (
        filter_known_employees(employee_totals_df, lookups.employees)
        .unionByName(_changes(raw_df, edits, lookups), allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measures))
        .join(lookups.projects, "project_id")
        .select(
            *_GROUP_KEYS,
            "contractor",
            *_COUNT_COLUMNS,
            seconds_to_hours(seconds_before).alias("hours_before"),
            seconds_to_hours(seconds_before + seconds_change).alias("hours_after"),
            (seconds_change / 60).cast("bigint").alias("minutes_change"),
        )
    )
