"""Test distributed operators against brute force, with skewed keys across many partitions."""

import random
import re
from datetime import timedelta
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from crewledger import session
from crewledger.operators import constraints
from crewledger.operators.components import connected_components
from crewledger.operators.edit_distance import _deletion_variants, edit_distance_join
from crewledger.operators.intervals import (
    label_overlapping_intervals,
    peak_load,
    split_by_day,
    remove_overlaps,
)
from crewledger.operators.ordered import (
    MAX,
    MIN,
    SUM,
    assign_identity,
    split_into_blocks,
)
from crewledger.operators.overlaps import count_overlaps, find_overlapping_pairs
from crewledger.operators.time_guessing import infer_timestamp
from tests.support import plain
from tests.support.frames import assert_same_rows, at, frame, rows

pytestmark = pytest.mark.usefixtures("many_partitions")

INTERVAL_SCHEMA = "key string, id int, start timestamp_ntz, end timestamp_ntz"


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def intervals(rng):
    def make_interval(interval_id):
        start = at("2025-03-29") + timedelta(hours=rng.randrange(400))
        return (
            rng.choice("hhhab"),
            interval_id,
            start,
            start + timedelta(hours=rng.choice([1, 2, 5])),
        )

    return [make_interval(n) for n in range(200)] + [
        ("h", -1, at("2025-04-01"), at("2025-04-09"))
    ]


def test_running_aggregates_are_correct_for_hot_key_split_across_blocks(spark, rng):
    records = [
        (
            rng.choice(["hot", "hot", None, f"k{n % 9}"]),
            n,
            rng.choice([None, rng.randrange(99)]),
        )
        for n in range(600)
    ]
    blocks = split_into_blocks(
        frame(spark, records, "key string, n int, value int"), ["key"], ["n"]
    )
    value = col("value")
    scanned = blocks.preceding("a", SUM, value).preceding("b", MAX, value)
    scanned = scanned.following("c", MIN, value)

    def expected_aggregates(key, position):
        before, after = (
            [v for k, _, v in window if k == key and v is not None]
            for window in (records[:position], records[position + 1 :])
        )
        return (
            sum(before) if before else None,
            max(before, default=None),
            min(after, default=None),
        )

    expected = [(*record, *expected_aggregates(*record[:2])) for record in records]
    assert_same_rows(rows(scanned.rows), expected)
    assert max(size for _, size in rows(blocks.frame.groupBy("_block").count())) < 100


@pytest.mark.parametrize("size", [0, 1, 500])
def test_identity_keys_are_consecutive_in_sort_order(spark, rng, size):
    names = [f"{rng.choice('aZș🌴')}{n}" for n in range(size)]
    df = frame(spark, [(name,) for name in names], "name string")
    keyed_df = assign_identity(df, "id", ["name"], after=2**40)
    assert dict(rows(keyed_df)) == {
        name: 2**40 + n for n, name in enumerate(sorted(names), start=1)
    }


def test_assign_identity_can_preserve_supplied_keys(spark):
    df = frame(spark, [("a", None), ("b", 7), ("c", None)], "name string, id bigint")
    keyed_df = assign_identity(df, "id", ["name"], after=3, keep_supplied=True)
    assert dict(rows(keyed_df)) == {"a": 8, "b": 7, "c": 9}


def test_overlapping_or_adjacent_intervals_are_grouped_transitively(spark, intervals):
    connected_pairs = [
        (a, b)
        for a in intervals
        for b in intervals
        if a[0] == b[0] and a[2] <= b[2] <= a[3]
    ]
    groups = plain.components(connected_pairs)
    expected = {
        interval[1]: min(member[2] for member in groups[interval])
        for interval in intervals
    }
    labelled_df = label_overlapping_intervals(
        frame(spark, intervals, INTERVAL_SCHEMA), ["key"], ties=["id"]
    )
    assert dict(rows(labelled_df.select("id", "spell_start"))) == expected


def test_peak_load_counts_each_key_once(spark, intervals):
    disjoint_df = remove_overlaps(frame(spark, intervals, INTERVAL_SCHEMA), ["key"])
    peak_df = peak_load(disjoint_df.withColumn("room", lit("one")), ["room"], lit(2))

    def load_at(timestamp):
        return 2 * len(
            {key for key, _, start, end in intervals if start <= timestamp < end}
        )

    peak_time = max(sorted(start for _, _, start, _ in intervals), key=load_at)
    assert rows(peak_df) == [("one", load_at(peak_time), peak_time)]


def test_split_by_day_excludes_next_day_when_interval_ends_at_midnight(spark):
    overnight_df = frame(
        spark, [("k", 1, at("2025-03-29 22:00"), at("2025-03-31"))], INTERVAL_SCHEMA
    )
    assert rows(split_by_day(overnight_df).select("start", "end")) == [
        (at("2025-03-29 22:00"), at("2025-03-30")),
        (at("2025-03-30"), at("2025-03-31")),
    ]


def test_tiled_overlap_join_returns_each_pair_once(spark, rng):
    records = []
    for interval_id in range(400):
        key = rng.choice([0, rng.randrange(90)])
        start = rng.randrange(0, 300, 5)
        records.append((key, interval_id, start, start + rng.choice([5, 30, 120])))
    pairs_df = find_overlapping_pairs(
        frame(spark, records, "key int, id int, start int, end int"),
        ["key"],
        30,
        tile_size=40,
    )
    candidate_pairs = (
        (a[0], a[1], b[1], min(a[3], b[3]) - max(a[2], b[2]))
        for a, b in combinations(records, 2)
        if a[0] == b[0]
    )
    assert_same_rows(rows(pairs_df), [pair for pair in candidate_pairs if pair[-1] > 0])


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, rng, limit):
    left, right = (
        {"".join(rng.choices("aș🌴 ", k=rng.randint(1, 7))) for _ in range(120)}
        for _ in range(2)
    )
    joined_df = edit_distance_join(
        frame(spark, zip(left), "a string"),
        "a",
        frame(spark, zip(right), "b string"),
        "b",
        limit,
    )
    expected = [
        (a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= limit
    ]
    assert_same_rows(rows(joined_df), expected)


def test_deletion_variants_are_deduplicated_for_repeated_characters(spark):
    variants_df = _deletion_variants(
        frame(spark, [("a" * 100,), ("abab",)], "text string"), "text", 2
    )
    assert dict(rows(variants_df.groupBy("text").count())) == {"a" * 100: 3, "abab": 9}


def test_connected_components_handles_long_chains_and_hubs(spark, rng, monkeypatch):
    monkeypatch.setattr("crewledger.operators.components.EDGES_PER_TASK", 10)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1000, 1000 + n) for n in range(1, 200)]
    random_edges = [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(80)]
    edges = chain_edges + star_edges + random_edges * 2
    edges_df = frame(
        spark, [*edges, (5, None), (9999, 9999)], "one bigint, other bigint"
    )

    labels = dict(rows(connected_components(edges_df, "one", "other")))

    expected = plain.components(edges)
    assert labels.keys() == expected.keys()
    assert plain.components(labels.items()) == expected
    assert len(set(labels.values())) == len(set(expected.values()))


def test_first_violation_is_reported_and_rejected_rows_do_not_reserve_keys(spark):
    expected = {
        (1, 10, "", "X", 9): "missing",
        (2, 10, "ăă", None, None): None,
        (3, 10, "a", "Y", 1): "duplicate_key",
        (4, 11, "ăăa", "X", 9): "too_long",
        (5, 12, "a", "X", 9): "outside_domain",
        (6, 13, "a", "N", 9): "unknown_key",
        (7, None, "a", "N", 1): "missing_key",
        (8, 14, "a", "N", 1): "duplicate_key",
    }
    df = frame(
        spark, expected, "line int, id int, name string, flag string, parent int"
    )
    validated_df = (
        df.transform(constraints.check_not_null, ["name"])
        .transform(constraints.check_length, {"name": 4})
        .transform(constraints.check_domain, "flag", ["Y", "N"])
        .transform(
            constraints.check_foreign_key,
            frame(spark, [(1,)], "parent int"),
            ["parent"],
        )
        .transform(
            constraints.check_primary_key,
            ["id"],
            "line",
            frame(spark, [(14,)], "id int"),
        )
    )
    assert {
        row[:-1]: row[-1] for row in rows(validated_df.select(*df.columns, "rule"))
    } == expected


def test_require_valid_raises_on_violation(spark):
    validated_df = constraints.flag_violations(spark.range(3), too_big=col("id") > 1)
    assert rows(constraints.require_valid(validated_df.limit(2))) == [
        (0, None),
        (1, None),
    ]
    with pytest.raises(Exception, match="breaks the rule too_big"):
        constraints.require_valid(validated_df).collect()


def test_infer_timestamp_parses_free_form_text(spark):
    expected = {
        "2025-03-30 3:30": ("2025-03-30 03:30", "year_first"),
        "2025-03-04T10:00:05.250Z": ("2025-03-04 10:00:05", "year_first"),
        "20250304T1015": ("2025-03-04 10:15", "year_first"),
        " 3/4/2025 ": ("2025-03-04", "month_first"),
        "3/4/25, 9:55:00 AM": ("2025-03-04 09:55", "month_first"),
        "3/4/2025 12:10 a.m.": ("2025-03-04 00:10", "month_first"),
        "23/6/2025 7pm": ("2025-06-23 19:00", "day_first"),
        "24.06.2025 14.30": ("2025-06-24 14:30", "day_first"),
        "24-JUN-99 14h": ("1999-06-24 14:00", "day_first"),
        "Tuesday, March 4th, 2025 at noon": ("2025-03-04 12:00", "month_first"),
    }
    unparseable = [
        "2/30/2025 9:00",
        "3/4/2025 25:10:00",
        "3/4/2025 noonish",
        "not yet in",
        "",
        None,
    ]
    df = frame(spark, zip([*expected, *unparseable]), "text string")

    assert_same_rows(
        rows(infer_timestamp(df, "text", "guess")),
        [
            (text, at(timestamp), date_order)
            for text, (timestamp, date_order) in expected.items()
        ]
        + [(text, None, None) for text in unparseable],
    )


@pytest.mark.parametrize("size", [300, 900])
def test_count_overlaps_bounds_rows_per_task(
    spark, rng, monkeypatch, write_plans, size
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    starts = [rng.randrange(200) for _ in range(size)]
    records = [
        (n % 2 * (n % 90), n, t, t + rng.randint(1, 30)) for n, t in enumerate(starts)
    ]
    expected_counts = [
        sum(a[0] == b[0] and a[2] < b[3] and b[2] < a[3] for b in records) - 1
        for a in records
    ]

    counts_df = count_overlaps(
        frame(spark, records, "key int, id int, start int, end int"), ["key"]
    )

    assert_same_rows(
        rows(counts_df),
        [(*record, count) for record, count in zip(records, expected_counts) if count],
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", write_plans[-1]
    )
    assert partition_counts and min(map(int, partition_counts)) >= 2 * size / 50
