"""Linear trend forecast of each project's weekly hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, floor, greatest, lit, unix_date, when

from crewledger.functions.dates import week_start
from crewledger.functions.durations import seconds_to_hours
from crewledger.plans.timesheets.validation import filter_known_employees
from crewledger.plans.warehouse.views import Views


def forecast_project_hours(views: Views) -> DataFrame:
    """Fit a least-squares trend to each project's weekly hours and forecast its next week.

    Weeks without entries count as 0. They add nothing to the sums of y and xy, and the sums over
    x = 0..n-1 have closed forms, so no rows are generated for them. The sums are exact.
    """
    per_employee = views.entries.groupBy(
        "project_id", week_start(col("start_date")).alias("week"), "employee_id"
    ).agg(F.sum("seconds").cast("decimal(19,0)").alias("seconds"))

    def week_index(week_col: str) -> Column:
        return floor(unix_date(week_col) / 7).cast("int")

    sums = (
        filter_known_employees(per_employee, views.people)
        .groupBy("project_id")
        .agg(
            F.min("week").alias("first"),
            F.max("week").alias("last"),
            F.sum("seconds").alias("sum_y"),
            F.sum(week_index("week") * col("seconds")).alias("sum_serial_y"),
        )
    )
    n = (week_index("last") - week_index("first") + 1).cast("bigint")
    sum_y = col("sum_y")
    sum_xy = col("sum_serial_y") - week_index("first") * sum_y
    numerator = (12 * sum_xy - 6 * (n - 1) * sum_y).cast("double")
    slope = seconds_to_hours(when(n > 1, numerator / (n * (n * n - 1))).otherwise(0.0))
    mean = seconds_to_hours(sum_y.cast("double")) / n
    return sums.select(
        "project_id",
        n.alias("week_count"),
        slope.alias("slope"),
        (mean - slope * (n - 1) / 2).alias("intercept"),
        date_add("last", 7).alias("forecast_week"),
        greatest(mean + slope * (n + 1) / 2, lit(0.0)).alias("forecast_hours"),
    )
