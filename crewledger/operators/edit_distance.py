"""An exact edit distance join that avoids a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    when,
    xxhash64,
)

from crewledger.session import repartition_by_keys


def _deletion_variants(df: DataFrame, column: str, max_deletions: int) -> DataFrame:
    """Pair each string with the hashes of its distinct variants after up to ``max_deletions`` deletions."""
    variants = repartition_by_keys(df, column).select(
        column, col(column).alias("rest"), (length(column) + 1).alias("cut")
    )
    variant, position = col("rest"), col("cut")
    shortened = when(position == 0, variant).otherwise(
        overlay(variant, lit(""), position, lit(1))
    )
    # Deleting any character in a run of repeats gives the same variant, so only delete the last.
    is_run_end = (position == 0) | (
        substring(variant, position, 1) != substring(variant, position + 1, 1)
    )
    for _ in range(max_deletions):
        # Delete right to left so each set of positions is generated once; 0 means no more deletions.
        positions = explode(sequence(lit(0), greatest(position - 1, lit(0))))
        variants = (
            variants.withColumn("cut", positions)
            .filter(is_run_end)
            .withColumn("rest", shortened)
        )
    return variants.select(column, xxhash64(variant).alias("remainder"))


def edit_distance_join(
    left: DataFrame,
    left_column: str,
    right: DataFrame,
    right_column: str,
    max_distance: int,
) -> DataFrame:
    """Return all pairs of strings within ``max_distance`` edits, with their ``distance``.

    Two strings within k edits become equal after at most k deletions from each (Bocek, Hunt and
    Stiller, "Fast Similarity Search in Large Dictionaries", 2007). An equi-join on the deletion
    variants therefore finds every match while only comparing similar strings. Deduplicate the
    inputs first: a string of n characters generates about n^k / k! join keys.
    """
    # Force a sort-merge join: size estimates ignore the explode and could trigger a broadcast.
    candidates = _deletion_variants(left, left_column, max_distance).join(
        _deletion_variants(right, right_column, max_distance).hint("merge"), "remainder"
    )
    distance = levenshtein(left_column, right_column, max_distance)
    return (
        candidates.select(left_column, right_column)
        .groupBy(left_column, right_column)
        .agg(F.min(distance).alias("distance"))
        .filter(col("distance") >= 0)
    )
