"""Validate meeting reports and transform them into participant records with durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, lower, when

from crewledger.functions.durations import (
    duration_minutes,
    format_duration,
    seconds_between,
)
from crewledger.functions.labels import clean_file_name, file_stem
from crewledger.functions.parsing import parse_meeting_timestamp
from crewledger.functions.text import empty_to_null, is_blank, strip_text
from crewledger.operators.columns import compute_once
from crewledger.operators.joins import anti_join_keys
from crewledger.sources.exports import CLEAN_HEADERS
from crewledger.sources.meeting_reports import (
    TEXT_EXTENSION,
    WORKBOOK_EXTENSION,
    scan_report_text,
    scan_report_workbook,
)

CLEAN_COLUMNS = (*CLEAN_HEADERS, "source_file")


def _flag_invalid_times(lines: DataFrame, allow_blank_times: bool) -> DataFrame:
    """Set ``error`` on each participant row with an unparseable time, including organizers."""
    is_participant = col("line_no") > 0

    def is_invalid(raw_col: str, parsed_col: str) -> Column:
        return col(parsed_col).isNull() & ~(
            is_blank(col(raw_col)) & lit(allow_blank_times)
        )

    invalid = is_participant & (
        is_invalid("first_join", "start") | is_invalid("last_leave", "end")
    )
    parsed = compute_once(
        lines,
        start=parse_meeting_timestamp(col("first_join")),
        end=parse_meeting_timestamp(col("last_leave")),
        role=strip_text(col("role")),
    )
    return parsed.withColumns(
        {
            "error": coalesce(
                "error", when(invalid, "blank or malformed participant time")
            ),
            "first_join": col("start"),
            "last_leave": col("end"),
            "role": empty_to_null(col("role")),
            "is_attendee": is_participant & ~lower("role").eqNullSafe("organizer"),
        }
    ).drop("start", "end")


def validate_text_reports(files: DataFrame) -> DataFrame:
    """Parse and validate text reports. Any row with an ``error`` quarantines its whole report."""
    return _flag_invalid_times(scan_report_text(files), allow_blank_times=False)


def validate_workbook_reports(files: DataFrame) -> DataFrame:
    """Parse and validate workbook reports, allowing blank times."""
    return _flag_invalid_times(scan_report_workbook(files), allow_blank_times=True)


def validate_reports(files: DataFrame) -> DataFrame:
    """Validate and union text and workbook reports, ignoring other file types."""
    return validate_text_reports(files).unionByName(validate_workbook_reports(files))


def get_quarantined_reports(validated: DataFrame) -> DataFrame:
    """Return the file name and error of each report that failed validation."""
    return (
        validated.dropna(subset="error")
        .groupBy("file_name")
        .agg(F.min("error").alias("error"))
    )


def clean_participants(validated: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return one row per participant, excluding organizers and ``quarantined`` reports."""
    seconds = seconds_between(col("first_join"), col("last_leave"))
    return (
        anti_join_keys(validated.filter("is_attendee"), quarantined, "file_name")
        .withColumns(
            {
                "calculated_duration": format_duration(seconds),
                "duration_minutes": duration_minutes(seconds),
                "source_file": file_stem(col("file_name")),
            }
        )
        .select("file_name", "line_no", *CLEAN_COLUMNS)
    )


def format_clean_lines(participants: DataFrame) -> DataFrame:
    """Cast participant fields to strings and set ``file_name`` to the clean output file name."""
    # Cast to decimal: doubles are written in scientific notation from ten million minutes up.
    formatted = participants.withColumn(
        "duration_minutes", col("duration_minutes").cast("decimal(18,1)")
    )
    return formatted.select(
        clean_file_name(col("file_name")).alias("file_name"),
        "line_no",
        *(col(name).cast("string") for name in CLEAN_HEADERS),
    )


def get_report_statuses(files: DataFrame, validated: DataFrame) -> DataFrame:
    """Return each file's status: ``cleaned``, ``quarantined`` or ``ignored`` (unsupported type)."""
    name = col("file_name")
    is_valid = col("error").isNull()
    # min() on strings uses a sort-based aggregate, so pre-aggregate to a few rows per file.
    file_summaries = (
        validated.groupBy(name, "error")
        .agg(count_if("is_attendee").alias("attendees"))
        .groupBy(name)
        .agg(F.min("error").alias("error"), F.sum("attendees").alias("attendees"))
    )
    processed = file_summaries.select(
        name,
        when(is_valid, "cleaned").otherwise("quarantined").alias("status"),
        when(is_valid, clean_file_name(name)).alias("output_name"),
        when(is_valid, col("attendees")).otherwise(0).alias("row_count"),
        "error",
    )
    ignored = files.filter(
        ~name.endswith(TEXT_EXTENSION) & ~name.endswith(WORKBOOK_EXTENSION)
    )
    return processed.unionByName(
        ignored.select(name, lit("ignored").alias("status"), lit(0).alias("row_count")),
        allowMissingColumns=True,
    )
