"""Operators on half-open time intervals defined by ``start`` and ``end`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from crewledger.functions.dates import trunc_day
from crewledger.functions.durations import seconds_between
from crewledger.operators.ordered import MAX, SUM, split_into_blocks


def label_overlapping_intervals(
    intervals: DataFrame, keys: Sequence[str], ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``spell_start``, the start of each island of overlapping or adjacent intervals per key.

    Within a key, intervals must be unique on ``start`` plus the tiebreaker columns in ``ties``.
    """
    island_start = when(
        col("_reach").isNull() | (col("start") > col("_reach")), col("start")
    )
    return (
        split_into_blocks(intervals, keys, ["start", *ties])
        .preceding("_reach", MAX, col("end"))
        .preceding("_opened", MAX, island_start)
        .rows.withColumn("spell_start", coalesce(island_start, col("_opened")))
        .drop("_reach", "_opened")
    )


def remove_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping, possibly adjacent, intervals that cover the same time per key."""
    longest_per_start = (
        intervals.filter(col("end") > col("start"))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )
    with_max_end = (
        split_into_blocks(longest_per_start, keys, ["start"])
        .preceding("_reach", MAX, col("end"))
        .rows
    )
    trimmed = with_max_end.select(
        *keys, greatest("start", "_reach").alias("start"), "end"
    )
    return trimmed.filter(col("end") > col("start"))


def peak_load(intervals: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """Return each key's maximum concurrent ``weight`` (``peak``) and when it first occurs (``peak_at``)."""
    deltas = (
        intervals.select(
            *keys, stack(lit(2), "start", weight, "end", -weight).alias("at", "step")
        )
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"))
    )
    running_totals = (
        split_into_blocks(deltas, keys, ["at"])
        .preceding("before", SUM, col("step"))
        .rows
    )
    load = coalesce("before", lit(0)) + col("step")
    return (
        running_totals.groupBy(*keys)
        .agg(F.min(struct((-load).alias("depth"), "at")).alias("top"))
        .select(
            *keys, (-col("top.depth")).alias("peak"), col("top.at").alias("peak_at")
        )
    )


def split_by_day(intervals: DataFrame) -> DataFrame:
    """Split positive-length intervals at midnight and add each segment's ``day``."""
    last_day = trunc_day(col("end") - expr("INTERVAL 1 MICROSECOND"))
    exploded = intervals.withColumn(
        "day", explode(sequence(trunc_day(col("start")), last_day))
    )
    return exploded.withColumns(
        {
            "start": greatest("start", col("day").cast("timestamp_ntz")),
            "end": least("end", date_add("day", 1).cast("timestamp_ntz")),
        }
    )


def group_intervals_by_day(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect non-overlapping intervals into a ``pieces`` array, with one row per key and ``day``.

    Joins to the result are many-to-one, so range lookups do not fan out. Whole-second intervals
    that are neither overlapping nor adjacent produce at most 43,200 segments per day.
    """
    daily_intervals = (
        split_by_day(intervals)
        .groupBy(*keys, "day")
        .agg(collect_list(struct("start", "end")).alias("pieces"))
    )
    # Force a sort-merge join: size estimates ignore the explode by day and could trigger a broadcast.
    return daily_intervals.hint("merge")


def overlap_seconds(
    start: Column, end: Column, other_start: Column, other_end: Column
) -> Column:
    """Return the overlap between two intervals in seconds."""
    overlap = seconds_between(greatest(start, other_start), least(end, other_end))
    return greatest(overlap, lit(0))
