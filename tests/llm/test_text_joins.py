"""Tests for joins that avoid shuffling document text, compared with a standard Spark join."""

import pytest
from pyspark.sql.functions import lit

from crewledger.llm import frames, text_joins
from crewledger.llm.text_joins import (
    join_with_bloom_filter,
    split_by_keys,
    split_by_bloom_filter,
)
from crewledger.session import materialize
from tests.llm.support import table, add_conflicting_columns
from tests.support.frames import assert_same_rows, rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_rows", "filter_blocks"), [(1000, 9), (0, 9), (0, 1), (0, 0)]
)
def test_all_join_strategies_match_standard_join(
    spark, monkeypatch, how, broadcast_rows, filter_blocks
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(text_joins, "FILTER_BLOCKS", filter_blocks)
    records = [*((str(n), n) for n in range(-200, 200)), ("again", 3), (None, None)]
    docs = add_conflicting_columns(
        table(spark, records, "text string, id int"), "block", "word_0"
    )
    lookup_records = [*((n, -n) for n in range(-150, 300, 3)), (3, 1), (None, 2)]
    lookup_df = table(spark, lookup_records, "id bigint, choice bigint")

    joined = join_with_bloom_filter(docs, lookup_df, "id", how)

    expected = docs.join(lookup_df, "id", how)
    assert joined.dtypes == expected.dtypes
    assert_same_rows(rows(joined), rows(expected))


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
@pytest.mark.parametrize("chosen", [[], [2, 2, 9], [None, 1]])
def test_splits_rows_into_matched_and_unmatched(
    spark, monkeypatch, broadcast_rows, chosen
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    records = [(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "c"), (None, None)]

    matched_df, unmatched_df = split_by_keys(
        table(spark, records), table(spark, zip(chosen)), "doc_id"
    )

    assert_same_rows(rows(matched_df), [row for row in records if row[0] in chosen])
    assert_same_rows(
        rows(unmatched_df), [row for row in records if row[0] not in chosen]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids = spark.range(100_000)
    candidates_df, unmatched_df = split_by_bloom_filter(
        ids, ids.filter("id % 10 = 0"), "id", n_blocks=313
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert 10_000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 10_200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_documents_are_filtered_before_single_shuffle(
    spark, many_partitions, monkeypatch, capsys, how
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    docs = materialize(spark.range(100).withColumn("text", lit("some words")))

    join_with_bloom_filter(docs, materialize(spark.range(10)), "id", how).explain()

    _, docs_plan, _ = capsys.readouterr().out.split("Exchange hashpartitioning")
    assert "BroadcastHashJoin" in docs_plan and "text:string" in docs_plan
