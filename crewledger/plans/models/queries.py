"""Entry points for the machine learning models."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewledger.plans.models.forecast import forecast_project_hours
from crewledger.plans.models.no_shows import predict_no_shows
from crewledger.plans.models.patterns import cluster_work_patterns, work_habits
from crewledger.plans.models.reasons import (
    predict_reasons,
    assign_split,
    train_reason_model,
)
from crewledger.plans.warehouse.views import LiveViews
from crewledger.sinks.store import Store
from crewledger.sources.inputs import Inputs


def absence_reason_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Train the reason classifier on labelled events before the cut-off and classify all events."""
    store = Store.at(spark, output_dir)
    events = Inputs(spark, data_dir)["calendar_events"].withColumn(
        "split", assign_split(cut_off)
    )
    train_reason_model(store, events.filter(col("split") == "train"))
    return predict_reasons(store, events).select(
        "export_file", "line_no", "split", "reason_label", "predicted_reason"
    )


def session_no_show_model(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict no-shows for sessions on or after the cut-off from earlier attendance."""
    return predict_no_shows(LiveViews(spark, data_dir), cut_off)


def work_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employees into four clusters by daily hours, start time and share of remote work."""
    return cluster_work_patterns(work_habits(LiveViews(spark, data_dir)))


def project_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weekly trend to each project's hours and forecast the following week."""
    return forecast_project_hours(LiveViews(spark, data_dir))
