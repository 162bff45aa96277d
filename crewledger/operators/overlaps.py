"""Interval overlaps: a self-join that scales with its output, and counts that avoid building pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from crewledger.operators.joins import join_aggregate
from crewledger.session import (
    checkpoint,
    materialize,
    repartition_by_keys,
    repartition_by_row_count,
)

_SHARES_PER_KEY = 256


def find_overlapping_pairs(
    intervals: DataFrame,
    keys: Sequence[str],
    cell_length: int,
    key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    binning_threshold: int = 32,
    tile_size: int = 2000,
) -> DataFrame:
    """Return overlapping pairs per key: ``first_id``, ``second_id`` and overlap length ``shared``.

    ``intervals`` must have a unique ``id`` and integer ``start`` < ``end``. An aggregate first
    prunes keys that cannot contain an overlap, and ``key_filter`` may prune more. Keys with more
    than ``binning_threshold`` intervals are binned into cells of ``cell_length``, so an interval is
    only compared with those that start in a cell it covers. The comparisons are distributed across
    tasks by salting them into tiles of about ``tile_size`` intervals per side.
    """
    intervals = materialize(intervals)
    size = col("size")
    start = col("start")
    end = col("end")
    candidate_keys = (
        intervals.groupBy(*keys)
        .agg(count("*").alias("size"), (F.max(start) < F.min(end)).alias("all_meet"))
        .filter((size > 2) | ((size == 2) & col("all_meet")))
        .select(*keys, "size")
    )
    candidates = checkpoint(join_aggregate(intervals, key_filter(candidate_keys), keys))

    def get_cell(instant: Column) -> Column:
        return when(size > binning_threshold, floor(instant / cell_length)).otherwise(0)

    num_salts = ceil(size / tile_size)
    salt = pmod(xxhash64("id"), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    interval = struct("start", "id", "end")
    join_keys = [*keys, "cell", "row", "column"]
    earlier = (
        candidates.withColumn(
            "cell", explode(sequence(get_cell(start), get_cell(end - 1)))
        )
        .withColumn("column", all_salts)
        .withColumn("row", salt)
        .select(*join_keys, interval.alias("a"))
    )
    later = (
        candidates.withColumn("row", all_salts)
        .withColumns({"cell": get_cell(start), "column": salt})
        .select(*join_keys, interval.alias("b"))
    )
    # Force a sort-merge join: size estimates ignore the explodes and could trigger a broadcast.
    pairs = repartition_by_keys(earlier, *join_keys).join(
        repartition_by_keys(later, *join_keys).hint("merge"), join_keys
    )
    return pairs.filter((col("a") < col("b")) & (col("b.start") < col("a.end"))).select(
        *keys,
        least("a.id", "b.id").alias("first_id"),
        greatest("a.id", "b.id").alias("second_id"),
        (least("a.end", "b.end") - col("b.start")).alias("shared"),
    )


def count_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the intervals that overlap others with the same key, with their ``overlap_count``.

    An interval overlaps all those that start before its end, except itself and those that end by
    its start. Both counts are running totals over the key's distinct time points, which must have
    low cardinality, such as the minutes of a day. The cost is therefore linear regardless of how
    many intervals overlap. The partition count scales with the number of intervals, and keys are
    salted and pre-aggregated to mitigate skew.
    """
    intervals = materialize(intervals)
    endpoint_count = 2 * intervals.count()
    salted = intervals.withColumn(
        "share", pmod(F.hash(*intervals.columns), lit(_SHARES_PER_KEY))
    )
    partial_counts = (
        repartition_by_row_count(
            salted.select(*keys, "share", "start", "end"),
            endpoint_count,
            *keys,
            "share",
        )
        .select(
            *keys, "share", posexplode(array("start", "end")).alias("is_end", "instant")
        )
        .groupBy(*keys, "share", "instant")
        .agg(F.sum(1 - col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
    )
    running_window = Window.partitionBy(*keys).orderBy("instant")
    running_totals = materialize(
        repartition_by_row_count(partial_counts, endpoint_count, *keys)
        .groupBy(*keys, "instant")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .withColumn("begun", F.sum("starts").over(running_window) - col("starts"))
        .withColumn("ended", F.sum("ends").over(running_window))
        .withColumn("open", col("begun") + col("starts") - col("ended"))
        .withColumn("peak", F.max("open").over(Window.partitionBy(*keys)))
        .filter(col("peak") > 1)
        .select(*keys, "instant", "begun", "ended")
    )

    def build_join_args(
        endpoint: str, total_column: str
    ) -> tuple[DataFrame, list[str]]:
        return running_totals.select(
            *keys, col("instant").alias(endpoint), total_column
        ), [*keys, endpoint]

    overlap_count = (col("begun") - col("ended") - 1).alias("overlap_count")
    joined = intervals.join(*build_join_args("start", "ended")).join(
        *build_join_args("end", "begun")
    )
    return joined.select(*intervals.columns, overlap_count).filter(
        col("overlap_count") > 0
    )
