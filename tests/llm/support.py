"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger.llm.tables import SCHEMAS
from tests.support.frames import assert_same_rows, rows

TEXT_SCHEMA = "doc_id bigint, text string"

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu șa".split()


def table(spark, records, ddl=TEXT_SCHEMA, num_partitions=3):
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )
    return spark.createDataFrame(arrow_table, ddl).repartition(num_partitions)


def write_corpus(spark, data_dir, **tables):
    for name, records in tables.items():
        table(spark, records, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with output or internal columns, or require escaping."""
    default_names = [
        "_found",
        "_KEY",
        "_copies",
        "_rest",
        "row_key",
        "count",
        "part",
        "a.b",
        "a`b",
    ]
    return df.select(
        "*", *(lit("mine").alias(name) for name in {*default_names, *names})
    )


def split_words(text):
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER_ASCII))


def random_words(rng, count):
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(seed, num_sentences=10):
    rng = random.Random(seed)
    sentences = (
        " ".join(random_words(rng, rng.randint(6, 12))) for _ in range(num_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def assert_matches_sql(result_df, statement, data_dir):
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = conn.sql(statement)
    assert result_df.columns == list(expected.columns)
    assert_same_rows(rows(result_df), expected.fetchall())


def column_types(df):
    return ", ".join(map(" ".join, df.dtypes))
