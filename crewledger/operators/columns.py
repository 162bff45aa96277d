"""Helpers for projecting, creating and splitting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, stack
from pyspark.sql.types import StructField, StructType

from crewledger.functions.dates import timestamp_ntz_literal


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters don't re-evaluate them.

    Catalyst pushes a filter through a projection by inlining each column's expression, which would
    parse the same text once per reference. It doesn't do so through a generator, and a one-row
    ``stack`` stays in whole-stage codegen. Filters on other columns are still pushed to the scan.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_cols, stack(lit(1), *columns.values()).alias(*columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literal rows.

    Unlike ``createDataFrame``, this needs no Python worker.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_type = StructType([StructField(field.name, field.dataType) for field in fields])
    structs = [F.struct(*map(lit, row)) for row in rows] or [lit(None)]
    inline_expr = inline(array(*(struct.cast(row_type) for struct in structs)))
    df = spark.range(1, numPartitions=1).select(inline_expr)
    return df if rows else df.filter(lit(False))


def split_by_cutoffs(
    rows: DataFrame, time_col: str, cutoffs: Iterable[datetime]
) -> Iterator[DataFrame]:
    """Yield disjoint batches with ``time_col`` before each cutoff, then all remaining rows."""
    for cutoff in sorted(cutoffs):
        before_cutoff = col(time_col) < timestamp_ntz_literal(cutoff)
        yield rows.filter(before_cutoff)
        rows = rows.filter(~before_cutoff | col(time_col).isNull())
    yield rows
