"""Entry points for meeting attendance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crewledger.plans.attendance.cleaning import (
    validate_text_reports,
    validate_workbook_reports,
)
from crewledger.plans.attendance.staging import audit_files, validate_attendance
from crewledger.schemas import DEFAULT_LOAD_TIME
from crewledger.sinks.store import Store
from crewledger.sources.inputs import Inputs


def attendance_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each clean attendance file by load outcome."""
    validated = validate_attendance(Inputs(spark, data_dir)["attendance_rows"])
    return audit_files(validated, "file_name", "source_file")
