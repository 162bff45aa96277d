"""Parquet readers that use declared schemas to avoid running a schema inference job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from crewledger.schemas import INPUT_SCHEMAS


def is_table(location: str) -> bool:
    """Return whether ``location`` is a Parquet table rather than raw files, based on its suffix."""
    return location.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read ``location`` with the schema of ``table``."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(location)


def stream_table(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``location`` as a stream, with the schema of ``table``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a single file only if its path is a glob pattern.
    return reader.parquet(re.sub(r"\.parquet\Z", ".{parquet}", location))
