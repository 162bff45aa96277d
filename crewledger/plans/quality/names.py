"""Entity resolution for names and addresses that do not identify exactly one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, min_by, stack

from crewledger.functions.text import name_key
from crewledger.operators.components import connected_components
from crewledger.operators.edit_distance import edit_distance_join
from crewledger.operators.joins import join_aggregate
from crewledger.plans.warehouse.views import LiveViews
from crewledger.session import checkpoint


def _staged_names(views: LiveViews) -> DataFrame:
    absences, attendance = (
        df.select(lit(source).alias("source"), name_key(col("name")).alias("name_key"))
        for source, df in (
            ("absence", views.staged_absences),
            ("attendance", views.staged_attendance),
        )
    )
    return absences.unionByName(attendance)


def unmatched_names(views: LiveViews) -> DataFrame:
    """Return staged names that match zero or multiple employees, with their row counts."""
    match_counts = views.people.groupBy("name_key").agg(
        count("*").alias("employee_matches")
    )
    return (
        _staged_names(views)
        .groupBy("source", "name_key")
        .agg(count("*").alias("row_count"))
        .join(match_counts, "name_key", "left")
        .fillna(0, "employee_matches")
        .filter(col("employee_matches") != 1)
        .select("source", "name_key", "row_count", "employee_matches")
    )


def suggest_employee_matches(views: LiveViews, max_distance: int = 2) -> DataFrame:
    """Suggest the closest employee by edit distance for each unmatched staged name."""
    unmatched_df = checkpoint(
        _staged_names(views)
        .groupBy("name_key")
        .agg(count("*").alias("row_count"))
        .dropna()
        .join(views.people, "name_key", "left_anti")
    )
    # Prune roster names too long to be within max_distance of any unmatched name before the join.
    max_length = unmatched_df.agg(F.max(length("name_key")) + max_distance).scalar()
    roster = (
        views.people.groupBy(col("name_key").alias("roster_key"))
        .agg(F.min("employee_id").alias("employee_id"), count("*").alias("namesakes"))
        .filter(length("roster_key") <= max_length)
    )
    best_matches = (
        edit_distance_join(unmatched_df, "name_key", roster, "roster_key", max_distance)
        .join(roster, "roster_key")
        .groupBy("name_key", "distance")
        .agg(
            F.min("employee_id").alias("employee_id"),
            F.sum("namesakes").alias("candidates"),
        )
        .groupBy("name_key")
        .agg(
            min_by("employee_id", "distance").alias("employee_id"),
            F.min("distance").alias("distance"),
            min_by("candidates", "distance").alias("candidate_count"),
        )
    )
    return unmatched_df.join(best_matches, "name_key", "left").fillna(
        0, "candidate_count"
    )


def cluster_attendee_identities(staged_attendance: DataFrame) -> DataFrame:
    """Cluster e-mail addresses and account ids into connected components linked by shared rows."""
    edges = checkpoint(
        staged_attendance.groupBy(
            name_key(col("email")).alias("email"),
            name_key(col("participant_id")).alias("account"),
        ).count()
    )
    # Both endpoints belong to the same cluster, so count each row at only one of them.
    endpoints = stack(
        lit(2), coalesce("email", "account"), "count", "account", lit(0).cast("bigint")
    )
    addresses = (
        edges.select(endpoints.alias("node", "rows"))
        .dropna()
        .groupBy("node")
        .agg(F.sum("rows").alias("rows"))
        .join(connected_components(edges, "email", "account"), "node", "left")
        .withColumn("label", coalesce("label", "node"))
    )
    clusters = addresses.groupBy("label").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("address_count"),
        F.sum("rows").alias("row_count"),
    )
    return join_aggregate(addresses, clusters, ["label"]).select(
        col("node").alias("address"), "cluster_id", "address_count", "row_count"
    )
