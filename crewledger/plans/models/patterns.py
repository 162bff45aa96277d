"""K-means clustering of employees by work pattern."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    lower,
    stddev_pop,
    struct,
    trim,
    xxhash64,
)

from crewledger.functions.dates import trunc_day
from crewledger.functions.durations import seconds_to_hours, seconds_between
from crewledger.plans.timesheets.validation import filter_known_employees
from crewledger.plans.warehouse.views import Views
from crewledger.schemas import LEAVE_PROJECT_ID
from crewledger.session import checkpoint, run_together

FEATURES = ("daily_hours", "start_hour", "remote_share")

# A fit has converged when no centroid moves more than this many standard deviations.
_TOLERANCE = 1e-3


def work_habits(views: Views) -> DataFrame:
    """Compute each employee's mean daily hours, mean start hour and share of remote entries."""
    daily_totals = (
        views.entries.filter(col("project_id") != LEAVE_PROJECT_ID)
        .groupBy("employee_id", trunc_day(col("start_date")).alias("day"))
        .agg(
            F.sum("seconds").alias("seconds"),
            F.min("start_date").alias("first_start"),
            count("*").alias("entries"),
            count_if(lower(trim("work_type")) == "remote").alias("remote"),
        )
    )
    start_seconds = seconds_between(
        col("day").cast("timestamp_ntz"), col("first_start")
    )
    features_df = daily_totals.groupBy("employee_id").agg(
        seconds_to_hours(F.sum("seconds") / count("*")).alias("daily_hours"),
        seconds_to_hours(F.sum(start_seconds) / count("*")).alias("start_hour"),
        (F.sum("remote") / F.sum("entries")).alias("remote_share"),
    )
    return filter_known_employees(features_df, views.people)


def _fit_best_kmeans(
    vectors_df: DataFrame, k: int, starts: int, max_iterations: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=max_iterations, tol=_TOLERANCE
        )
        return kmeans.fit(vectors_df)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    models = run_together(
        vectors_df.sparkSession, {str(n): partial(fit, n) for n in range(starts)}
    )
    converged = [
        model for model in models.values() if model.summary.numIter < max_iterations
    ]
    if not converged:
        raise RuntimeError(
            f"none of {starts} starts converged within {max_iterations} iterations"
        )
    return max(converged, key=score_model)


def cluster_work_patterns(
    features_df: DataFrame,
    k: int = 4,
    starts: int = 5,
    max_iterations: int = 300,
    num_partitions: int | None = None,
) -> DataFrame:
    """Standardize the features to mean 0 and variance 1, then add a zero-based ``cluster`` column.

    Runs ``starts`` initializations and selects the converged model with the most non-empty
    clusters, then the lowest cost. Clusters are numbered in centroid sort order. Initialization
    samples each partition, so the result depends only on the data and ``num_partitions``, which
    defaults to one per core.
    """
    num_partitions = (
        num_partitions or features_df.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_df = features_df.repartition(num_partitions, xxhash64("employee_id"))
    features_df = checkpoint(partitioned_df.sortWithinPartitions("employee_id"))
    stats = features_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats)
        if stddev
    ]
    if not scaled_cols:
        return features_df.withColumn("cluster", lit(0))
    vectors_df = features_df.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    model = _fit_best_kmeans(vectors_df, k, starts, max_iterations)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    cluster_id = lit([sorted(centroids).index(centroid) for centroid in centroids])[
        col("prediction")
    ]
    return model.transform(vectors_df).select(
        *features_df.columns, cluster_id.alias("cluster")
    )
