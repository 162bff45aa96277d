"""Tests for physical plan properties that determine how the jobs perform at scale."""

import re

import pytest
from pyspark.sql.functions import col, when

from crewledger.cli import discover_jobs
from crewledger.plans.absences.staging import staged_absences
from crewledger.plans.attendance.cleaning import validate_text_reports
from crewledger.plans.attendance.staging import staged_attendance
from crewledger.plans.warehouse import build
from crewledger.sources.exports import scan_calendar_csv
from tests.support.frames import settings, write_tables
from tests.support.tiny import TINY_TABLES


@pytest.fixture
def plan_of(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def path_to_root(plan, leaf_pattern):
    """Return the ancestors of the first plan node matching ``leaf_pattern``, nearest first."""
    nodes = [re.match(r"([ :+\-]*)(.*)", line).groups() for line in plan.splitlines()]
    leaf_index = next(
        index for index, (_, text) in enumerate(nodes) if re.search(leaf_pattern, text)
    )
    path, depth = [], len(nodes[leaf_index][0])
    for indent, text in reversed(nodes[:leaf_index]):
        if len(indent) < depth:
            path.append(text)
            depth = len(indent)
    return path


def test_staging_has_no_shuffle_or_python_udf(sample, plan_of):
    for df in (
        staged_absences(sample.inputs["calendar_events"]),
        staged_attendance(sample.inputs["attendance_rows"]),
    ):
        assert not re.search("Exchange|Python|Arrow", plan_of(df))


def test_text_parsing_has_one_shuffle_and_no_python_udf(sample, plan_of):
    for df in (
        staged_absences(scan_calendar_csv(sample.inputs.inbox("calendar"))),
        validate_text_reports(sample.inputs["meeting_reports"]),
    ):
        assert re.findall("Exchange|Python|Arrow", plan_of(df)) == ["Exchange"]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("hours_by_project", "start_date"),
        ("days_by_week", "start_date"),
        ("dim_date", "start_date"),
        ("weekly_overtime", "start_date"),
        ("missing_timesheet_days", "start_date"),
        ("project_hours_rollup", "start_date"),
        ("approx_project_headcount", "start_date"),
    ],
)
def test_facts_are_aggregated_before_roster_join(spark, sample, plan_of, name, column):
    plan = plan_of(discover_jobs()[name](spark, sample.folder))
    path = "\n".join(path_to_root(plan, rf"FileScan parquet \[[^\]]*{column}"))

    first_aggregate = path.index("HashAggregate")
    assert first_aggregate < re.search(r"Join \[(employee_id|name_key)", path).start()
    assert "Window" not in path[:first_aggregate]
    assert not re.search("Broadcast|Cartesian", plan)


@pytest.fixture(scope="module")
def namesakes(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("namesakes")
    skewed_name = when(col("id") % 3 == 0, col("id").cast("string")).otherwise("Al Ash")
    employees_df = spark.range(30_000, numPartitions=4).select(
        "id", skewed_name, col("id") % 50
    )
    employees_df = employees_df.toDF("employee_id", "name", "coord_id")
    employees_df.write.parquet(str(folder / "employees.parquet"))
    return str(write_tables(folder, **TINY_TABLES))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name",
    [
        "sessions_attended_vs_available",
        "session_attendance_matrix",
        "attendance_by_discipline",
        "absence_hours_total",
        "absence_reason_flags",
    ],
)
def test_skewed_name_key_uses_skew_join_on_aggregates(spark, namesakes, plan_of, name):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_conf):
        result_df = discover_jobs()[name](spark, namesakes)
        assert result_df.collect()
    plan = plan_of(result_df)
    assert re.search(r"Join\(skew=true\) \[name_key", plan)
    assert not re.search("attendee|first_join", plan)


def test_lookup_joins_avoid_shuffle_and_timestamps_are_parsed_once(
    spark, sample, plan_of
):
    plan = plan_of(discover_jobs()["fact_timesheet"](spark, sample.folder))
    assert "hashpartitioning" not in plan
    assert plan.count("try_make_timestamp_ntz") == 2


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample, plan_of):
    plan = plan_of(
        discover_jobs()["leave_reconciliation"](spark, sample.folder), "formatted"
    )
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search("notes|source_file|created_at|description", read_schemas)
    assert re.search(
        r"PushedFilters: .*EqualTo\(project_id,1\).*\nReadSchema: .*start_date", plan
    )


def test_fact_table_is_built_from_stored_entries_without_shuffle(
    spark, tiny, store, write_plans, monkeypatch
):
    entries_df = discover_jobs()["load_timesheets"](spark, tiny.folder, store.root)
    with store.commit() as commit:
        for table in ("employees", "projects", "tasks"):
            commit.replace(table, tiny.inputs[table])
    monkeypatch.setattr(
        build, "run_together", lambda _, actions: actions["timesheets"]()
    )

    star_schema = build.rebuild_star_schema(store)

    assert star_schema.read("fact_timesheet").count() == entries_df.count() > 0
    (plan,) = (plan for plan in write_plans if "days_worked" in plan)
    assert "hashpartitioning" not in plan
