"""Helpers for building small DataFrames and tables and for comparing rows."""

from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewledger.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

at = datetime.fromisoformat


def make_arrow_table(records, ddl):
    """Build an Arrow table from tuples in column order or dicts that may omit columns."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(", "))
    )
    dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(dicts, schema)


def frame(spark, records, schema):
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    ddl = INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(records, ddl), ddl)


def write_tables(folder, **tables):
    """Write each input table missing from ``folder``, empty unless records are provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        if not (folder / f"{name}.parquet").exists():
            pq.write_table(
                make_arrow_table(tables.get(name, []), ddl), folder / f"{name}.parquet"
            )
    return folder


def rows(result):
    return [tuple(row) for row in result.collect()]


def evaluate(spark, column_fn, inputs, ddl="value string"):
    """Apply a column function to each input and return the results in order."""
    df = frame(
        spark, [item if isinstance(item, tuple) else (item,) for item in inputs], ddl
    )
    # Force a shuffle so Spark runs generated code instead of evaluating rows in the optimizer.
    df = df.repartition(1)
    return [
        row[0] for row in df.select(column_fn(*(df[c] for c in df.columns))).collect()
    ]


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, with a tolerance for floating-point sums."""

    def sort_rows(records):
        return sorted(
            map(tuple, records),
            key=lambda row: [
                repr(round(v, 4) + 0.0 if isinstance(v, float) else v) for v in row
            ],
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == expected_row or actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
