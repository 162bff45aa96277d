"""Infer timestamps that the strict loads cannot parse.

The day/month order of a value like ``5/6/2025`` is resolved by the first rule that applies: the
row's other timestamp, a majority vote among values with the same format signature in the file, a
near-unanimous vote for that signature across all files, then the declared order for calendar dates
in the declared format. Otherwise it remains ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_diff,
    explode,
    greatest,
    lit,
    when,
)

from crewledger.functions.dates import trunc_day
from crewledger.functions.parsing import (
    combine_date_clock,
    parse_calendar_date,
    split_date_time,
)
from crewledger.functions.text import empty_to_null, strip_text
from crewledger.operators.columns import compute_once
from crewledger.operators.constraints import RULE_COLUMN
from crewledger.operators.joins import join_aggregate
from crewledger.operators.time_guessing import (
    day_first_alternative,
    infer_timestamp,
    infer_day_first,
    format_signature,
)
from crewledger.plans.absences.cleaning import (
    EXPORT_LAYOUTS,
    normalize_city_time,
    has_attendee,
    get_time_columns,
)
from crewledger.plans.attendance.staging import validate_attendance
from crewledger.session import materialize
from crewledger.sources.exports import CLEAN_HEADERS

# Inferred timestamps that make an event last longer than this are probably wrong.
MAX_PLAUSIBLE_DAYS = 31
# Minimum count and share of agreeing values to apply a signature's date order across files.
_MIN_VOTES = 20
_MIN_AGREEMENT = 0.98


def _select_event_fields(events: DataFrame) -> DataFrame:
    start, end = get_time_columns()
    return events.filter(col("city").isin(*EXPORT_LAYOUTS) & has_attendee()).select(
        lit("calendar").alias("source"),
        col("export_file").alias("file_name"),
        "line_no",
        col("attendee").alias("name"),
        start.alias("start_text"),
        end.alias("end_text"),
        "city",
        "summary",
    )


def _find_unparseable_events(events: DataFrame) -> DataFrame:
    (sdate, shour), (edate, ehour) = (
        split_date_time(events[c]) for c in ("start_text", "end_text")
    )
    parts_df = compute_once(events, sdate=sdate, shour=shour, edate=edate, ehour=ehour)
    time_cols = {
        name: strip_text(normalize_city_time(col(name))) for name in ("shour", "ehour")
    }

    def is_unparseable(date_col: str, time_col: str) -> Column:
        day = parse_calendar_date(col(date_col))
        return combine_date_clock(day, empty_to_null(col(time_col))).isNull()

    has_bad_time = is_unparseable("sdate", "shour") | is_unparseable("edate", "ehour")
    return (
        compute_once(parts_df, **time_cols).filter(has_bad_time).select(*events.columns)
    )


def _find_unparseable_attendance(lines: DataFrame) -> DataFrame:
    rejected_df = validate_attendance(lines).filter(col(RULE_COLUMN) == "bad_time")
    return rejected_df.select(
        lit("attendance").alias("source"),
        "file_name",
        col("first_join_text").alias("start_text"),
        col("last_leave_text").alias("end_text"),
        *(name for name in CLEAN_HEADERS if name not in ("first_join", "last_leave")),
    )


def _infer_date_orders(df: DataFrame) -> DataFrame:
    """Infer ``day_first`` for each file and format signature; null if it cannot be determined."""
    text = col("text")
    day_first = col("day_first")
    time_texts = explode(array("start_text", "end_text")).alias("text")
    votes = materialize(
        df.select("source", "file_name", time_texts)
        .transform(
            compute_once, shape=format_signature(text), day_first=infer_day_first(text)
        )
        .groupBy("source", "file_name", "shape")
        .agg(count_if(day_first).alias("ayes"), count_if(~day_first).alias("noes"))
    )
    day_first_votes = F.sum("ayes")
    month_first_votes = F.sum("noes")
    threshold = greatest(
        lit(_MIN_VOTES), _MIN_AGREEMENT * (day_first_votes + month_first_votes)
    )
    consensus = when(
        greatest(day_first_votes, month_first_votes) >= threshold,
        day_first_votes > month_first_votes,
    ).alias("usually")
    global_orders = votes.groupBy("source", "shape").agg(consensus)
    file_majority = when(col("ayes") != col("noes"), col("ayes") > col("noes"))
    return join_aggregate(votes, global_orders, ["source", "shape"]).select(
        "source",
        "file_name",
        "shape",
        coalesce(file_majority, "usually").alias("day_first"),
    )


def _resolve_date_order(
    df: DataFrame, date_orders: DataFrame, prefix: str, other_prefix: str
) -> DataFrame:
    """Add ``<prefix>_swap``: whether to use the day-first alternative; null if unresolved."""
    text, parsed, alternative = (
        col(f"{prefix}_{suffix}") for suffix in ("text", "time", "second")
    )
    reference_day = when(
        col(f"{other_prefix}_second").isNull(), trunc_day(col(f"{other_prefix}_time"))
    )
    is_declared_format = (col("source") == "calendar") & text.rlike(
        r"\A\s*\d\d?/\d\d?/\d{4}\b"
    )
    swap = coalesce(
        when(alternative.isNull() | (trunc_day(parsed) == reference_day), False),
        when(trunc_day(alternative) == reference_day, True),
        infer_day_first(col(f"{other_prefix}_text")),
        col("day_first"),
        when(is_declared_format, False),
    )
    with_signature = df.withColumn("shape", format_signature(text))
    joined_df = with_signature.join(
        date_orders, ["source", "file_name", "shape"], "left"
    )
    return joined_df.select(*df.columns, swap.alias(f"{prefix}_swap"))


def _is_ambiguous() -> Column:
    """Flag rows with an unresolved date order, conflicting orders or an implausibly long span."""
    start_order, end_order = (
        when(
            col(f"{prefix}_second").isNull(), infer_day_first(col(f"{prefix}_text"))
        ).otherwise(col(f"{prefix}_swap"))
        for prefix in ("start", "end")
    )
    days = date_diff(trunc_day(col("end_time")), trunc_day(col("start_time")))
    is_unresolved = col("start_swap").isNull() | col("end_swap").isNull()
    return (
        is_unresolved
        | ((start_order != end_order) & (days != 0))
        | (days > MAX_PLAUSIBLE_DAYS)
    )


def repair_times(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer timestamps for calendar events and attendance lines not in their declared format.

    Returns one row per affected record with its other fields, both inferred timestamps, their
    formats and a ``status``: ``unreadable`` if a timestamp cannot be inferred, ``ambiguous`` if the
    day/month order is uncertain, ``reversed`` if the end precedes the start, else ``repaired``.
    """
    event_fields = _select_event_fields(events)
    rejected_lines = materialize(_find_unparseable_attendance(lines))
    unparseable_df = _find_unparseable_events(event_fields).unionByName(
        rejected_lines, allowMissingColumns=True
    )
    date_orders = _infer_date_orders(
        event_fields.unionByName(rejected_lines, allowMissingColumns=True)
    )

    df, inferred_cols = unparseable_df, {}
    for prefix in ("start", "end"):
        text, parsed, swap = (
            col(f"{prefix}_{suffix}") for suffix in ("text", "time", "swap")
        )
        df = infer_timestamp(df, f"{prefix}_text", prefix)
        df = df.withColumn(f"{prefix}_second", day_first_alternative(text, parsed))
        inferred_cols[f"{prefix}_time"] = when(swap, col(f"{prefix}_second")).otherwise(
            parsed
        )
        inferred_cols[f"{prefix}_format"] = when(swap, "day_first").otherwise(
            col(f"{prefix}_format")
        )
    df = _resolve_date_order(materialize(df), date_orders, "start", "end")
    df = _resolve_date_order(df, date_orders, "end", "start")

    start = col("start_time")
    end = col("end_time")
    status = (
        when(start.isNull() | end.isNull(), "unreadable")
        .when(_is_ambiguous(), "ambiguous")
        .when(start > end, "reversed")
        .otherwise("repaired")
    )
    return df.withColumns(inferred_cols).select(
        *unparseable_df.columns, *inferred_cols, status.alias("status")
    )
