"""Entry points for calendar absences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from crewledger.plans.absences.staging import audit_cities, get_rejected_absences
from crewledger.sinks.store import Store
from crewledger.sources.exports import CALENDAR_COLUMNS, scan_calendar_csv
from crewledger.sources.inputs import Inputs


def scan_calendar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read calendar exports of any layout from the inbox into a single DataFrame of raw events."""
    events = scan_calendar_csv(Inputs(spark, data_dir).inbox("calendar"))
    return events.select(
        col("export_file").alias("file_name"), "city", *CALENDAR_COLUMNS
    )


def absence_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine absences that fail validation, with the source file and line to correct."""
    events = Inputs(spark, data_dir)["calendar_events"]
    with Store.at(spark, output_dir).commit() as commit:
        return commit.replace("absence_quarantine", get_rejected_absences(events))


def absence_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each city's row counts between the calendar export and the staging table."""
    return audit_cities(Inputs(spark, data_dir)["calendar_events"])
