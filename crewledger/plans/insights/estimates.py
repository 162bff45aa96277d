"""Approximate aggregations using mergeable sketches whose size is bounded at any row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from crewledger.functions.dates import month_start
from crewledger.functions.labels import classify_reason, discipline_of
from crewledger.functions.text import name_key
from crewledger.operators.columns import compute_once
from crewledger.plans.timesheets.validation import filter_known_employees

# A theta sketch retains up to 2^13 hashes: exact below that, about 1.1% relative error above it.
_DISTINCT_SKETCH_BITS = 13
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
# The frequency error is at most 3.5 / _TRACKED_SUMMARIES of the total count.
_TRACKED_SUMMARIES = 4096
_SKETCHES_PER_MERGE = 256


def _merge_salt() -> Column:
    """Return a salt for merging sketches in two stages, so no single task receives them all."""
    return floor(spark_partition_id() / _SKETCHES_PER_MERGE).alias("merge_group")


def project_headcount(entries: DataFrame, employees: DataFrame) -> DataFrame:
    """Count entries and estimate distinct employees per project, monthly and overall (null month).

    Entries are pre-aggregated per employee before the roster join to avoid shuffling raw rows.
    """
    month = month_start(col("start_date")).alias("month")
    entry_counts = filter_known_employees(
        entries.groupBy("project_id", month, "employee_id").count(), employees
    )
    monthly = entry_counts.groupBy("project_id", "month", _merge_salt()).agg(
        F.sum("count").alias("entries"),
        theta_sketch_agg("employee_id", _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    merged_sketch = theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)
    return monthly.groupingSets(
        [["project_id", "month"], ["project_id"]], "project_id", "month"
    ).agg(
        F.sum("entries").alias("entry_count"),
        theta_sketch_estimate(merged_sketch).alias("employee_estimate"),
    )


def attendance_quantiles(staged_attendance: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of minutes attended per discipline."""
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "duration_minutes",
        [percent / 100 for percent in percentiles],
        _QUANTILE_ACCURACY,
    )
    return staged_attendance.groupBy(
        discipline_of(col("source_file")).alias("discipline")
    ).agg(
        count("*").alias("row_count"),
        *(
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(percentiles)
        ),
    )


def frequent_unclassified(events: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return summaries that match no keyword and exceed ``min_share`` of unclassified events."""
    key = col("summary_key")
    num_candidates = lit(int(1 / min_share) + 1)
    max_tracked = lit(_TRACKED_SUMMARIES)
    sketch = call_function("approx_top_k_accumulate", key, max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_k = call_function("approx_top_k_estimate", merged_sketch, num_candidates)
    return (
        compute_once(events, summary_key=name_key(col("summary")))
        .filter(key.isNotNull() & classify_reason(key, default=None).isNull())
        .groupBy(_merge_salt())
        .agg(sketch.alias("sketch"), count("*").alias("events"))
        # Group by a constant so that empty input yields no rows instead of an untyped sketch.
        .groupBy(lit("all"))
        .agg(top_k.alias("top"), F.sum("events").alias("total_unclassified"))
        .select(
            inline("top").alias("summary_key", "count_estimate"), "total_unclassified"
        )
        .filter(col("count_estimate") > min_share * col("total_unclassified"))
    )
