"""Cast and validate cleaned absences for the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from crewledger.functions.parsing import pad_clock, parse_calendar_date
from crewledger.functions.text import empty_to_null, strip_text
from crewledger.operators.columns import compute_once
from crewledger.operators.constraints import (
    RULE_COLUMN,
    accepted,
    flag_violations,
    check_length,
    rejected,
)
from crewledger.plans.absences.cleaning import (
    ABSENCE_COLUMNS,
    EXPORT_LAYOUTS,
    POSITION_COLUMNS,
    clean_absences,
    has_attendee,
)

# Maximum lengths of the staging table's string columns, in bytes.
TEXT_LIMITS = {"name": 100, "reason": 30, "shour": 10, "ehour": 10, "city": 50}

TIME_COLUMNS = ("sdate", "shour", "edate", "ehour")
REJECT_COLUMNS = (
    RULE_COLUMN,
    "name",
    "reason",
    *(f"{name}_text" for name in TIME_COLUMNS),
    "city",
)


def validate_absences(absences: DataFrame) -> DataFrame:
    """Parse dates, pad times and flag each row with the first rule it violates, if any.

    The original date and time strings are preserved in ``<column>_text``, e.g. ``sdate_text``.
    """
    normalized = (
        absences.withColumns(
            {name: empty_to_null(col(name)) for name in ABSENCE_COLUMNS}
        )
        .withColumns({f"{name}_text": col(name) for name in TIME_COLUMNS})
        .withColumns(
            {name: empty_to_null(strip_text(col(name))) for name in ("shour", "ehour")}
        )
    )
    typed = compute_once(
        normalized,
        **{name: parse_calendar_date(col(name)) for name in ("sdate", "edate")},
        **{name: pad_clock(col(name)) for name in ("shour", "ehour")},
    )
    return (
        flag_violations(typed, bad_date=col("sdate").isNull() | col("edate").isNull())
        .transform(check_length, {"name": TEXT_LIMITS["name"]}, "name_too_long")
        .transform(
            check_length,
            {name: TEXT_LIMITS[name] for name in ("shour", "ehour")},
            "clock_too_long",
        )
        .transform(check_length, TEXT_LIMITS)
    )


def staged_absences(events: DataFrame) -> DataFrame:
    """Build the staging table rows from raw calendar events."""
    return accepted(validate_absences(clean_absences(events))).select(*ABSENCE_COLUMNS)


def get_rejected_absences(events: DataFrame) -> DataFrame:
    """Return invalid absences with their source position, violated rule and unparsed values."""
    return rejected(validate_absences(clean_absences(events))).select(
        *POSITION_COLUMNS,
        RULE_COLUMN,
        "name",
        *(col(f"{name}_text").alias(name) for name in TIME_COLUMNS),
    )


def audit_cities(events: DataFrame) -> DataFrame:
    """Return per-city counts of events read and of attendee rows by load outcome."""
    source_events = events.filter(col("city").isin(*EXPORT_LAYOUTS)).select(
        "city", has_attendee().alias("named")
    )
    attendee_outcomes = validate_absences(clean_absences(events)).select(
        "city", coalesce(RULE_COLUMN, lit("inserted")).alias("outcome")
    )
    outcome = col("outcome")
    return (
        source_events.unionByName(attendee_outcomes, allowMissingColumns=True)
        .groupBy("city")
        .agg(
            count("named").alias("events_read"),
            count_if(~col("named")).alias("no_attendee"),
            count(outcome).alias("clean_rows"),
            count_if(outcome == "bad_date").alias("skipped"),
            count_if(~outcome.isin("bad_date", "inserted")).alias("rejected"),
            count_if(outcome == "inserted").alias("inserted"),
        )
    )
