"""Test batch shuffle cost: the stored table's keys may be shuffled, but not its full rows."""

import re

import pytest
from pyspark.sql.functions import col

from crewledger.operators import joins
from crewledger.operators.constraints import RULE_COLUMN, check_primary_key
from crewledger.plans.etl.queries import etl_master_run
from crewledger.plans.timesheets import loading
from crewledger.plans.timesheets.validation import Lookups
from crewledger.session import MinConfigOverride
from tests.support.frames import assert_same_rows, frame, rows, settings

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("stored", [3, 19_997])
def test_primary_key_check_does_not_shuffle_new_or_replayed_batch(spark, stored):
    batch_df = spark.range(20_000).withColumn("position", col("id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        validated_df = check_primary_key(
            batch_df, ["id"], "position", spark.range(stored)
        )
        rule_by_id = dict(rows(validated_df.select("id", RULE_COLUMN)))
        assert (
            "hashpartitioning"
            not in validated_df._jdf.queryExecution().executedPlan().toString()
        )
    assert rule_by_id == {
        key: "duplicate_key" if key < stored else None for key in range(20_000)
    }


@pytest.mark.usefixtures("many_partitions")
def test_unedited_entries_are_not_shuffled(spark, tiny, store, write_plans):
    lookups = Lookups.of(tiny.inputs)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        loading.ensure_full_load(store, tiny.inputs["timesheet_rows"], lookups)
        merged_df = loading.merge_edits(store, tiny.inputs["timesheet_edits"], lookups)

    assert_same_rows(rows(merged_df), tiny.sql("merge_timesheet_edits"))
    plan_above_scan, scan_path, _ = write_plans[-1].partition("/timesheet/version=")
    assert scan_path and not re.search("Exchange|Sort", plan_above_scan)


def test_config_override_is_restored_when_last_holder_exits(spark):
    isolated_spark = spark.newSession()
    override = MinConfigOverride(MAX_WRITERS_KEY, 7)
    isolated_spark.conf.set(MAX_WRITERS_KEY, "0")
    with override.held(isolated_spark):
        with pytest.raises(KeyboardInterrupt), override.held(isolated_spark):
            raise KeyboardInterrupt
        assert isolated_spark.conf.get(MAX_WRITERS_KEY) == "7"
    assert isolated_spark.conf.get(MAX_WRITERS_KEY) == "0"


@pytest.mark.parametrize(("words", "most"), [(1, 1001), (64, 120)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys = list(zip([None, *range(-500, 500)]))
    lookup_df = spark.range(-500, 500, 10)

    candidates, non_matches = map(
        rows, joins.split_by_bloom_filter(frame(spark, keys, "id int"), lookup_df, "id")
    )

    assert_same_rows(candidates + non_matches, keys)
    assert set(rows(lookup_df)) <= set(candidates) and len(candidates) <= most


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("limit", "words"), [(1000, 64), (10, 64), (10, 1)])
def test_anti_join_drops_only_rows_with_excluded_keys(spark, monkeypatch, limit, words):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", limit)
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    records = [(None, 1), *((str(n), n) for n in range(500))] * 2
    excluded_keys_df = frame(
        spark, list(zip([None, *map(str, range(0, 600, 10))])) * 2, "key string"
    )

    result_df = joins.anti_join_keys(
        frame(spark, records, "key string, n int"), excluded_keys_df, "key"
    )

    assert_same_rows(rows(result_df), [record for record in records if record[1] % 10])


@pytest.mark.usefixtures("many_partitions")
def test_file_name_anti_join_does_not_shuffle_attendance_rows(spark, tiny, write_plans):
    assert {row.status for row in etl_master_run(spark, tiny.folder).collect()} == {
        "SUCCESS"
    }

    (plan,) = (plan for plan in write_plans if "etl_loaded_at" in plan)
    assert not re.search("SortMergeJoin .*LeftAnti", plan)
