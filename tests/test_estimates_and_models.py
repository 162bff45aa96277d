"""Test approximate results and models using error bounds, held-out accuracy and brute force."""

from collections import Counter, defaultdict
from datetime import date
from math import ceil, floor
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from crewledger.functions.labels import REASON_KEYWORDS
from crewledger.plans.insights.estimates import frequent_unclassified, project_headcount
from crewledger.plans.models import queries
from crewledger.plans.models.patterns import cluster_work_patterns
from crewledger.plans.models.reasons import predict_reasons, train_reason_model
from tests.support.frames import assert_same_rows, at, frame, rows, write_tables

WORK_PATTERN_SCHEMA = (
    "employee_id bigint, daily_hours double, start_hour double, remote_share double"
)


def reference_keyword_reason(summary, default="FACULTY"):
    lowered = (summary or "").lower()
    matches = (
        reason
        for reason, keywords in REASON_KEYWORDS.items()
        if any(kw in lowered for kw in keywords)
    )
    return next(matches, default)


def test_headcount_estimates_are_within_tolerance(dataset):
    exact_counts = dataset.sql(
        "valid_entries",
        "project_id, CAST(date_trunc('month', work_date) AS DATE) AS month, count(*), "
        "count(DISTINCT employee_id)",
        "GROUP BY project_id, ROLLUP (month)",
    )
    estimates = {row[:3]: row[3] for row in dataset.result("approx_project_headcount")}
    assert estimates == {
        row[:3]: pytest.approx(row[3], rel=0.05) for row in exact_counts
    }


def test_headcount_estimates_are_accurate_beyond_sketch_size_and_ignore_duplicates(
    spark,
):
    entries_df = spark.range(100_000).select(
        lit(1).alias("project_id"),
        col("id").alias("employee_id"),
        lit(date(2025, 3, 4)).alias("start_date"),
    )
    estimates, estimates_with_duplicates = (
        {row.employee_estimate for row in project_headcount(df, entries_df).collect()}
        for df in (entries_df, entries_df.union(entries_df).repartition(3))
    )
    assert estimates == estimates_with_duplicates
    assert list(estimates) == [pytest.approx(100_000, rel=0.05)]


def test_approx_quantiles_are_within_rank_error(dataset):
    groups = dict(
        dataset.sql(
            "labelled_attendance", "discipline, list(duration_minutes)", "GROUP BY ALL"
        )
    )
    result = dataset.result("approx_attendance_quantiles")
    assert {row.discipline: row.row_count for row in result} == {
        k: len(groups[k]) for k in groups
    }
    for discipline, count, *estimates in result:
        sorted_durations = sorted(groups[discipline])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(floor((quantile - 0.01) * count) - 1, 0)
            assert (
                estimate in sorted_durations[min_rank : ceil((quantile + 0.01) * count)]
            )


def test_frequent_summaries_are_found(dataset):
    events = dataset.records("calendar_events")
    keys = ((event["summary"] or "").lower().strip(" ") for event in events)
    counts = Counter(
        key for key in keys if key and not reference_keyword_reason(key, None)
    )
    total = counts.total()
    result = dataset.result("approx_unclassified_summaries")

    assert {key for key in counts if counts[key] > total / 100} <= {
        row[0] for row in result
    }
    for key, estimate, reported_total in result:
        assert reported_total == total
        assert abs(estimate - counts[key]) <= total / 200 <= counts[key]


def test_frequent_summaries_are_found_in_long_tail_distribution(spark):
    row_id = col("id")
    summary = when(row_id % 90 == 0, "often").when(row_id % 250 == 1, "seldom")
    events_df = spark.range(180_000).select(
        summary.otherwise(row_id.cast("string")).alias("summary")
    )
    assert rows(frequent_unclassified(events_df)) == [
        ("often", pytest.approx(2000, abs=900), 180_000)
    ]


def test_reason_model_beats_keyword_and_majority_baselines_on_test_split(sample):
    events = sample.records("calendar_events")
    summaries = {
        (event["export_file"], event["line_no"]): event["summary"] for event in events
    }
    splits = defaultdict(list)
    for row in sample.result("absence_reason_model"):
        splits[row.split].append(row)
    majority_class = Counter(row.reason_label for row in splits["train"]).most_common(
        1
    )[0][0]

    def accuracy(predict):
        return fmean(predict(row) == row.reason_label for row in splits["test"])

    assert sum(map(len, splits.values())) == len(summaries)
    assert accuracy(lambda row: row.predicted_reason) > 0.1 + max(
        accuracy(lambda row: reference_keyword_reason(summaries[row[:2]])),
        accuracy(lambda row: majority_class),
    )


def test_reason_model_does_not_leak_test_labels(spark, tmp_path):
    def make_event(line_no, label, exported_at):
        metadata = {
            "export_file": "f.csv",
            "line_no": line_no,
            "exported_at": at(exported_at),
        }
        return {**metadata, "summary": "Dentist", "reason_label": label}

    events = [
        make_event(0, "EXAM", "2025-06-30 23:59"),
        make_event(1, "exam", "2025-06-01"),
    ]
    events += [make_event(line_no, "PROJECT", "2025-07-01") for line_no in range(2, 9)]
    data_dir = write_tables(tmp_path, calendar_events=events)
    result_df = queries.absence_reason_model(spark, str(data_dir))
    assert Counter(rows(result_df.select("split", "predicted_reason"))) == {
        ("train", "EXAM"): 1,
        ("unlabelled", "EXAM"): 1,
        ("test", "EXAM"): 7,
    }


def test_reason_model_handles_few_or_no_classes(spark, store):
    examples = [("Seaside trip", "ANNUAL LEAVE")] * 2 + [("Gown fitting", "GRADUATION")]
    events_df = frame(spark, [("GOWN",), ("seasid",), (None,)], "summary string")

    def train_and_predict(training_rows):
        train_reason_model(
            store, frame(spark, training_rows, "summary string, reason_label string")
        )
        return [
            row.predicted_reason for row in predict_reasons(store, events_df).collect()
        ]

    assert train_and_predict(examples) == ["GRADUATION", "ANNUAL LEAVE", "ANNUAL LEAVE"]
    assert len(store.snapshot().folders("absence_reason_model")) == 1
    assert train_and_predict([]) == ["FACULTY"] * 3


def test_no_show_model_scores_sessions_on_or_after_cutoff(dataset):
    result = dataset.result("session_no_show_model")
    test_filter = "WHERE session_date >= '2025-07-01'"
    expected = dataset.sql(
        "attendance_cases", "employee_id, session_id, missed", test_filter
    )
    assert expected
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= row.probability <= 1 for row in result)


def test_no_show_probabilities_beat_base_rate(sample):
    train_filter = "WHERE session_date < '2025-07-01'"
    [(base_rate,)] = sample.sql("attendance_cases", "avg(missed::INT)", train_filter)
    result = sample.result("session_no_show_model")
    brier_score = fmean((row.missed - row.probability) ** 2 for row in result)
    assert brier_score < 0.95 * fmean((row.missed - base_rate) ** 2 for row in result)


def test_no_show_probabilities_ignore_attendance_after_cutoff(spark, tmp_path):
    def predict_probabilities(last_attendee, cutoff=date(2025, 7, 1)):
        attendees_by_day = {
            "06-02": "Al Bo",
            "06-09": "Al",
            "06-16": "Al",
            "07-07": last_attendee,
        }
        attendance_rows = [
            (
                f"ETL_Session{session_no}.csv",
                name,
                f"2025-{day} 10:00:00",
                f"2025-{day} 11:00:00",
            )
            for session_no, day in enumerate(attendees_by_day, start=1)
            for name in attendees_by_day[day].split()
        ]
        employees = [(1, "Al"), (2, "Bo")]
        data_dir = write_tables(
            tmp_path / last_attendee,
            attendance_rows=attendance_rows,
            employees=employees,
        )
        result_df = queries.session_no_show_model(spark, str(data_dir), cutoff)
        return dict(rows(result_df.select("employee_id", "probability")))

    predicted = predict_probabilities("Al")
    assert predicted[1] < predicted[2]
    assert predict_probabilities("Bo") == predicted
    assert predict_probabilities("Bo", cutoff=date(2025, 1, 1)) == {1: 0.5, 2: 0.5}


def test_work_pattern_clusters_are_compact_and_deterministic(spark, sample):
    result = sample.result("work_pattern_clusters")
    assert_same_rows([row[:4] for row in result], sample.sql("work_habits"))

    points, clusters = np.array([row[1:4] for row in result]), np.array(
        [row[4] for row in result]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert ((points - centroids[clusters]) ** 2).sum() <= (points**2).sum() / 2

    shuffled_df = frame(
        spark, [row[:4] for row in reversed(result)], WORK_PATTERN_SCHEMA
    ).repartition(5)
    assert_same_rows(rows(cluster_work_patterns(shuffled_df)), result)


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_few_distinct_points_get_one_cluster_each(spark, distinct):
    hours = [8.0] * 200 + [8.001, 8.002, 1.0][: distinct - 1]
    features_df = frame(
        spark,
        [(n, value, 9.1, 0.1) for n, value in enumerate(hours)],
        WORK_PATTERN_SCHEMA,
    )
    assignments = set(
        rows(cluster_work_patterns(features_df).select("daily_hours", "cluster"))
    )
    assert len(assignments) == len({cluster for _, cluster in assignments}) == distinct


def test_clustering_raises_when_no_run_converges(spark):
    features_df = frame(
        spark, [(n, n % 7, n % 11, n % 13) for n in range(200)], WORK_PATTERN_SCHEMA
    )
    with pytest.raises(RuntimeError, match="none of 2 starts converged"):
        cluster_work_patterns(features_df, starts=2, max_iterations=1)
