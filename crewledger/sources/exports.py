"""CSV schemas and readers for calendar, roster, mentor, timesheet and clean attendance files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when

from crewledger.functions.labels import file_stem
from crewledger.sources.delimited import read_csv_files, scan_csv_files
from crewledger.sources.meeting_reports import PARTICIPANT_HEADERS
from crewledger.sources.tables import is_table, read_table

# Calendar CSV headers are these names in uppercase. "edtate" matches the spelling in the export.
CALENDAR_COLUMNS = ("summary", "dtstart", "dtend", "attendee", "sdate", "edtate")
ROSTER_COLUMNS = ("name", "location", "dev_id", "data_id", "coord_id")
TIMESHEET_IDS = ("employee_id", "project_id", "task_id")
TIMESHEET_COLUMNS = (*TIMESHEET_IDS, "location", "work_type", "start_date", "end_date")

# Maps each clean attendance column to its CSV header.
CLEAN_HEADERS = {
    **PARTICIPANT_HEADERS,
    "calculated_duration": "Calculated_duration",
    "duration_minutes": "Duration_minutes",
}


def scan_calendar_csv(files_df: DataFrame) -> DataFrame:
    """Parse calendar events as strings from ``<city>_<anything>.csv`` or ``<city>.csv`` files."""
    file_name = col("file_name")
    city = when(file_name.contains("_"), substring_index(file_name, "_", 1)).otherwise(
        file_stem(file_name)
    )
    headers = {column: column.upper() for column in CALENDAR_COLUMNS}
    events_df = scan_csv_files(files_df.withColumn("city", city), headers, ["city"])
    return events_df.withColumnRenamed("file_name", "export_file")


def read_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Read calendar events from a Parquet table, a folder of exports or a single export."""
    if is_table(location):
        return read_table(spark, location, "calendar_events")
    return scan_calendar_csv(read_csv_files(spark, location, ".csv"))


def read_clean_attendance(spark: SparkSession, location: str) -> DataFrame:
    """Read clean attendance rows as strings from a Parquet table or a folder of CSV files."""
    if is_table(location):
        return read_table(spark, location, "attendance_rows")
    return scan_csv_files(read_csv_files(spark, location, ".csv"), CLEAN_HEADERS).drop(
        "line_no"
    )


def scan_roster_csv(files_df: DataFrame) -> DataFrame:
    """Parse new employee records as strings, one per line."""
    return scan_csv_files(files_df, {column: column for column in ROSTER_COLUMNS})


def scan_mentor_csv(files_df: DataFrame) -> DataFrame:
    """Parse new mentors from single-column files, keeping the ``kind`` column of ``files_df``."""
    return scan_csv_files(files_df, {"name": 0}, ["kind"])


def scan_timesheet_csv(files_df: DataFrame) -> DataFrame:
    """Parse timesheet entries, mapping columns by position because the headers are misspelled.

    Non-integer IDs become null. Timestamps remain strings.
    """
    entries_df = scan_csv_files(
        files_df, {column: i for i, column in enumerate(TIMESHEET_COLUMNS)}
    )
    return entries_df.withColumns(
        {name: col(name).try_cast("bigint") for name in TIMESHEET_IDS}
    )
