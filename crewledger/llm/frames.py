"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from crewledger.llm.batches import batches_to_rows, rows_to_batches

# Row limit for broadcasting a table with a few numeric columns, roughly 100 MB in memory.
BROADCAST_ROWS = 1_000_000


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with existing columns, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, fixed-width table if its row count is small enough.

    This avoids shuffling the texts it is joined to. Larger tables fall back to a shuffle join.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample about ``size`` rows, and never more, from the whole table by hashing ``keys``."""
    sample_key = uniform(lit("sample"), *keys)
    return rows.where(sample_key * rows.count() < size).orderBy(sample_key).limit(size)


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest ``count``, keeping or dropping ties together."""
    histogram = counts.groupBy("count").agg(count("*").alias("rows"))
    histogram = histogram.orderBy(desc("count")).limit(limit).toArrow()
    top_counts = histogram["count"].to_numpy()[
        histogram["rows"].to_numpy().cumsum() <= limit
    ]
    is_frequent = col("count") >= int(top_counts[-1]) if len(top_counts) else lit(False)
    return counts.where(is_frequent).toArrow()


def with_computed_columns(
    rows: DataFrame, row_func: Callable[..., tuple], schema_ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``row_func`` to each row's ``inputs``.

    Only the inputs are sent to Python, in Arrow batches. Columns with the same names are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = (row_func(*(value.as_py() for value in row)) for row in zip(*columns))
        return pa.array(results, arrow_type)

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice for a later filter.
    compute_udf = arrow_udf(compute_batch, schema).asNondeterministic()
    result_col = unique_column_name(rows, "found")
    return (
        rows.withColumn(result_col, compute_udf(*inputs))
        .withColumns({name: col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def with_text_derived_columns(
    docs: DataFrame, text_func: Callable[[str], tuple], schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``text_func`` to ``text``, with null as empty."""
    return with_computed_columns(docs, text_func, schema_ddl, coalesce("text", lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that executor-side code expects."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def map_partition_rows(
    rows: DataFrame,
    partition_func: Callable[[Iterator[tuple]], Iterator[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through the generator ``partition_func`` without loading it in full."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: rows_to_batches(
            partition_func(batches_to_rows(batches)), arrow_schema
        ),
        schema,
    )
