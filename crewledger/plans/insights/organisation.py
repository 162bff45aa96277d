"""Organisation analytics: coordinator history, headcount by location and shared-mentor groups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    lag,
    last,
    lit,
    make_date,
    max_by,
    sequence,
    stack,
    struct,
    year,
)

from crewledger.functions.dates import ceil_minute, month_start
from crewledger.functions.durations import seconds_to_hours
from crewledger.functions.text import empty_to_null
from crewledger.operators.components import connected_components
from crewledger.operators.joins import join_aggregate
from crewledger.plans.roster.updates import UPDATE_ORDER
from crewledger.plans.roster.validation import get_mentor_lookup
from crewledger.plans.warehouse.dimensions import with_mentor_name
from crewledger.session import checkpoint


def hours_by_coordinator(
    entries: DataFrame, employees: DataFrame, updates: DataFrame, mentors: DataFrame
) -> DataFrame:
    """Aggregate monthly hours by the employee's coordinator as of each entry's start time.

    ``updates`` must contain only accepted updates. The as-of join has two stages so that no task
    processes all of an employee's rows: a window partitioned by employee and month, with at most
    two rows per minute, and a lookup of the last assignment from earlier months.
    """
    # Wrap in a struct to distinguish "coordinator set to null" from "no update yet".
    assigned = struct("coord_id")
    updates = checkpoint(updates.select("employee_id", "coord_id", *UPDATE_ORDER))
    # Entries start on whole minutes, so round each update's effective time up to the minute.
    assignments = (
        updates.groupBy("employee_id", ceil_minute(col("changed_at")).alias("at"))
        .agg(max_by(assigned, struct(*UPDATE_ORDER)).alias("assigned"))
        .withColumn("month", month_start(col("at")))
    )
    work = (
        entries.groupBy("employee_id", col("start_date").alias("at"))
        .agg(F.sum("seconds").alias("seconds"))
        .withColumn("month", month_start(col("at")))
    )
    is_work = col("seconds").isNotNull()
    month_to_date = (
        Window.partitionBy("employee_id", "month")
        .orderBy("at", is_work)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    monthly = (
        work.unionByName(assignments, allowMissingColumns=True)
        .withColumn("assigned", last("assigned", ignorenulls=True).over(month_to_date))
        .filter(is_work)
        .groupBy("employee_id", "month", "assigned")
        .agg(F.sum("seconds").alias("seconds"))
    )

    month_end_assignments = (
        assignments.groupBy("employee_id", "month")
        .agg(max_by("assigned", "at").alias("assigned"))
        .groupBy("employee_id")
        .agg(collect_list(struct("month", "assigned")).alias("closings"))
    )
    assignment_history = employees.select(
        "employee_id", assigned.alias("original")
    ).join(month_end_assignments, "employee_id", "left")
    carried_forward = array_max(F.filter("closings", lambda x: x.month < col("month")))
    effective_assignment = coalesce("assigned", carried_forward.assigned, "original")
    return (
        monthly.join(assignment_history, "employee_id")
        .groupBy("month", effective_assignment.coord_id.alias("coord_id"))
        .agg(
            count_distinct("employee_id").alias("employee_count"),
            seconds_to_hours(F.sum("seconds")).alias("hours_worked"),
        )
        .transform(with_mentor_name, mentors, "coord_id")
        .select(
            "month", "coord_id", "coordinator_name", "employee_count", "hours_worked"
        )
    )


def headcount(
    employees: DataFrame, updates: DataFrame, start: date, end: date
) -> DataFrame:
    """Count employees and arrivals per location at each month start from ``start`` to ``end``.

    ``updates`` must contain only accepted updates. Headcount is a cumulative sum of monthly deltas
    from location changes, which avoids cross joining the roster with the snapshot dates.
    """
    first_month = start.year * 12 + start.month + (start.day > 1)
    last_month = end.year * 12 + end.month
    change_month = month_start(col("changed_at"))
    snapshot = col("snapshot")
    is_mid_month = col("changed_at") > change_month.cast("timestamp_ntz")
    next_snapshot = (
        year(change_month) * 12 + F.month(change_month) + is_mid_month.cast("int")
    )

    initial_locations = employees.select(
        "employee_id",
        lit(first_month).alias("snapshot"),
        empty_to_null(col("location")).alias("location"),
    )
    location_updates = updates.select(
        "employee_id",
        greatest(next_snapshot, lit(first_month)).alias("snapshot"),
        "location",
        *UPDATE_ORDER,
    )
    moved = (snapshot > first_month).cast("int")
    deltas = (
        initial_locations.unionByName(location_updates, allowMissingColumns=True)
        .filter(snapshot <= last_month)
        .groupBy("employee_id", snapshot)
        .agg(max_by("location", struct(*UPDATE_ORDER)).alias("location"))
        .withColumn(
            "previous",
            lag("location").over(Window.partitionBy("employee_id").orderBy(snapshot)),
        )
        .filter(
            (snapshot == first_month) | ~col("location").eqNullSafe(col("previous"))
        )
        .select(
            snapshot,
            stack(lit(2), "location", lit(1), moved, "previous", -moved, lit(0)).alias(
                "location", "step", "arrival"
            ),
        )
        .groupBy("location", snapshot)
        .agg(F.sum("step").alias("step"), F.sum("arrival").alias("arrivals"))
    )
    month = col("month") - 1
    return (
        deltas.withColumn("month", explode(sequence(snapshot, lit(last_month))))
        .groupBy(
            make_date((month / 12).cast("int"), month % 12 + 1, lit(1)).alias(
                "snapshot_date"
            ),
            "location",
        )
        .agg(
            F.sum("step").alias("headcount"),
            F.sum(col("arrivals") * (col("month") == snapshot).cast("int")).alias(
                "moved_in"
            ),
        )
        .filter(col("headcount") > 0)
    )


def find_mentor_groups(employees: DataFrame, mentors: DataFrame) -> DataFrame:
    """Group employees into connected components linked by shared mentors.

    The graph has one node per mentor and one edge per employee, which avoids generating all pairs
    of employees who share a mentor.
    """

    def node_id(column: str) -> Column:
        return concat(lit(f"{column}:"), col(column).cast("string"))

    for column in ("dev_id", "data_id"):
        mentor_nodes = get_mentor_lookup(mentors, column).select(
            column, node_id(column).alias(f"{column}_node")
        )
        employees = employees.join(mentor_nodes, column, "left")
    edges = checkpoint(employees.select("employee_id", "dev_id_node", "data_id_node"))
    members = (
        edges.withColumn(
            "node", coalesce("dev_id_node", "data_id_node", node_id("employee_id"))
        )
        .join(
            connected_components(edges, "dev_id_node", "data_id_node"), "node", "left"
        )
        .select("employee_id", coalesce("label", "node").alias("label"))
    )
    groups = members.groupBy("label").agg(
        F.min("employee_id").alias("circle_id"), count("*").alias("circle_size")
    )
    return join_aggregate(members, groups, ["label"]).drop("label")
