"""Entry points for pipelines that span multiple subject areas."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crewledger.plans.absences.cleaning import EXPORT_LAYOUTS
from crewledger.plans.etl.full_run import employee_totals, run_full_pipeline
from crewledger.plans.etl.master import Locations, run_etl
from crewledger.schemas import DEFAULT_LOAD_TIME
from crewledger.sinks.store import Store
from crewledger.sources.inputs import Inputs


def etl_master_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Clean meeting reports and calendars, reload both staging tables, and return step statuses."""
    inputs = Inputs(spark, data_dir)
    locations = Locations(
        meeting_reports=inputs.location("meeting_reports"),
        calendars=dict.fromkeys(EXPORT_LAYOUTS, inputs.location("calendar_events")),
        earlier_attendance=inputs.location("attendance_rows"),
    )
    return run_etl(Store.at(spark, output_dir), locations, load_time)
