"""Entry points for the star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crewledger.functions.dates import trunc_day
from crewledger.plans.timesheets.validation import Lookups, filter_known_employees
from crewledger.plans.warehouse import dimensions, facts
from crewledger.plans.warehouse.build import (
    build_star_schema,
    register_views,
    get_table_sizes,
)
from crewledger.plans.warehouse.views import LiveViews
from crewledger.schemas import DEFAULT_LOAD_TIME
from crewledger.sinks.store import Store
from crewledger.sources.inputs import Inputs


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Write the five dimensions and three facts, register SQL views, and return table sizes."""
    snapshot = build_star_schema(
        Store.at(spark, output_dir), Inputs(spark, data_dir), load_time
    )
    register_views(snapshot)
    return get_table_sizes(snapshot)


def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employees with their coordinator, dev mentor and data mentor names."""
    inputs = Inputs(spark, data_dir)
    return dimensions.dim_employee(inputs["employees"], inputs["mentors"])


def dim_session_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class sessions derived from attendance, numbered globally and per discipline."""
    return LiveViews(spark, data_dir).sessions


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which valid timesheet entries were loaded."""
    views = LiveViews(spark, data_dir)
    load_dates = views.entries.select(
        "employee_id", trunc_day(views.entries.created_at).alias("day")
    )
    return dimensions.dim_date(
        filter_known_employees(load_dates.distinct(), views.people), "day"
    )


def fact_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged attendance joined to employees by name and to sessions by file label."""
    views = LiveViews(spark, data_dir)
    return facts.fact_attendance(views.attendance, views.people)


def fact_absence_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged absences joined to employees by name, with their roster location."""
    views = LiveViews(spark, data_dir)
    return facts.fact_absence_with_location(views.absences, views.people)


def fact_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid timesheet entries with project and task descriptions and time worked."""
    views = LiveViews(spark, data_dir)
    return facts.fact_timesheet(views.entries, Lookups.of(views.inputs))
