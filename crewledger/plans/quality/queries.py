"""Entry points for the data-quality audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crewledger.plans.quality import names
from crewledger.plans.quality.labels import audit_session_labels
from crewledger.plans.quality.repaired_load import load_with_repairs
from crewledger.plans.quality.times import repair_times
from crewledger.plans.quality.violations import count_violations
from crewledger.plans.warehouse.views import LiveViews
from crewledger.schemas import DEFAULT_LOAD_TIME
from crewledger.sinks.store import Store
from crewledger.sources.inputs import Inputs


def constraint_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that violate each not-null, key, length or domain constraint."""
    return count_violations(Inputs(spark, data_dir))


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged names that fact table joins drop (no match) or duplicate (multiple matches)."""
    return names.unmatched_names(LiveViews(spark, data_dir))


def name_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an employee within edit distance 2 of each unmatched name, to help repair rows."""
    return names.suggest_employee_matches(LiveViews(spark, data_dir))


def attendee_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each attendee's e-mail addresses and account ids, following transitive links."""
    return names.cluster_attendee_identities(
        LiveViews(spark, data_dir).staged_attendance
    )


def session_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which attendance files are dropped or joined to the wrong day due to their label."""
    return audit_session_labels(LiveViews(spark, data_dir).staged_attendance)


def _read_attendance_lines(inputs: Inputs) -> DataFrame:
    return inputs["attendance_rows"].unionByName(inputs.optional("attendance_resaved"))


def repair_free_form_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer timestamps for calendar and attendance rows that do not use the declared formats."""
    inputs = Inputs(spark, data_dir)
    return repair_times(inputs["calendar_events"], _read_attendance_lines(inputs))


def load_repaired_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Reload both staging tables including rows with repaired timestamps, and return those rows."""
    inputs = Inputs(spark, data_dir)
    store = Store.at(spark, output_dir)
    return load_with_repairs(
        store, inputs["calendar_events"], _read_attendance_lines(inputs), load_time
    )
