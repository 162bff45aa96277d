"""Reports on time worked per employee, in hours or days, with six breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crewledger.functions.durations import seconds_to_hours
from crewledger.operators.pivots import sort_report
from crewledger.plans.warehouse.views import Views
from crewledger.schemas import HOURS_PER_WORKDAY

# Grouping keys for each breakdown. Week numbers do not include the year, so the same week of
# different years is aggregated together.
BREAKDOWNS = {
    "employee": ("employee_id",),
    "project": ("employee_id", "project_id"),
    "task": ("employee_id", "task_id"),
    "work_type": ("employee_id", "work_type"),
    "location": ("employee_id", "location"),
    "week": ("employee_id", "week_number"),
}


def sum_seconds_worked(views: Views, breakdown: str) -> DataFrame:
    """Return the total ``seconds`` worked for a breakdown, sorted by its grouping keys.

    Aggregates before joining names and descriptions, so only the totals are shuffled.
    """
    group_keys = BREAKDOWNS[breakdown]
    totals_df = views.entries.groupBy(*group_keys).agg(
        F.sum("seconds").alias("seconds")
    )
    report_df = totals_df.join(
        views.people.select("employee_id", "employee_name"), "employee_id"
    )
    label_columns = []
    if breakdown == "project":
        report_df = report_df.join(views.projects, "project_id")
        label_columns = ["description"]
    elif breakdown == "task":
        tasks_df = views.tasks.withColumnRenamed("description", "task_description")
        report_df = report_df.join(tasks_df, "task_id")
        label_columns = ["task_description"]
    return sort_report(report_df, *group_keys).select(
        group_keys[0], "employee_name", *group_keys[1:], *label_columns, "seconds"
    )


def in_hours(totals: DataFrame) -> DataFrame:
    """Convert total seconds to hours, without rounding."""
    return totals.withColumn(
        "total_hours_worked", seconds_to_hours(col("seconds"))
    ).drop("seconds")


def in_days(totals: DataFrame, hours_per_day: float = HOURS_PER_WORKDAY) -> DataFrame:
    """Convert total seconds to working days, without rounding."""
    days = seconds_to_hours(col("seconds")) / hours_per_day
    return totals.withColumn("total_days_worked", days).drop("seconds")
