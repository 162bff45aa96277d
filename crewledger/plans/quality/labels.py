"""Validate attendance files' session labels against the chronological order of sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from crewledger.functions.dates import trunc_day
from crewledger.functions.labels import discipline_of, session_label_of
from crewledger.plans.warehouse.dimensions import dim_session_discipline
from crewledger.session import checkpoint


def audit_session_labels(staged_attendance: DataFrame) -> DataFrame:
    """Report the session that each source file's label resolves to and whether the dates match.

    A single missing file renumbers a discipline's later sessions, so their rows join to the wrong
    session or to none.
    """
    file_days = checkpoint(
        staged_attendance.groupBy(
            "source_file", trunc_day(col("first_join")).alias("day")
        ).agg(
            count("*").alias("rows"),
            F.min("first_join").alias("first_join"),
            F.max("last_leave").alias("last_leave"),
        )
    )
    sessions = dim_session_discipline(file_days).withColumnRenamed(
        "session_name", "session_label"
    )
    source_file = col("source_file")
    join_keys = {
        "discipline": discipline_of(source_file),
        "session_label": session_label_of(source_file),
    }
    status = (
        when(col("discipline").isNull() | col("session_label").isNull(), "unlabelled")
        .when(col("session_date").isNull(), "no_session")
        .when(bool_or(col("day") == col("session_date")), "ok")
        .otherwise("wrong_day")
    )
    return (
        file_days.withColumns(join_keys)
        .join(sessions, list(join_keys), "left")
        .groupBy(source_file, *join_keys, "session_date")
        .agg(F.sum("rows").alias("row_count"), status.alias("status"))
        .select(source_file, *join_keys, "row_count", "session_date", "status")
    )
