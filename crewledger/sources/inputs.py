"""Access to the input folder that the entry points read.

Each table is a Parquet file or folder named ``<table>.parquet``. The five tables that come from
exports may instead be a ``<table>`` folder of raw files. A raw inbox has one subfolder per kind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crewledger.operators.columns import create_literal_df
from crewledger.schemas import INPUT_SCHEMAS
from crewledger.sources.delimited import read_csv_files
from crewledger.sources.exports import read_calendar, read_clean_attendance
from crewledger.sources.files import read_files
from crewledger.sources.filesystem import Location
from crewledger.sources.tables import is_table, read_table, stream_table

_INBOX_TABLE = "inbox_files"
_FOLDER_READERS = {
    "calendar_events": read_calendar,
    "attendance_rows": read_clean_attendance,
    "attendance_resaved": read_clean_attendance,
    "meeting_reports": read_files,
}


class Inputs:
    """Provides the input tables in ``data_dir`` by name, e.g. ``inputs["employees"]``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def location(self, table: str) -> str:
        """Resolve the path of ``table``, preferring Parquet over a folder of raw files."""
        folder = f"{self._data_dir}/{table}"
        is_raw = (
            table in (*_FOLDER_READERS, _INBOX_TABLE)
            and not Location(self.spark, f"{folder}.parquet").exists()
            and Location(self.spark, folder).exists()
        )
        return folder if is_raw else f"{folder}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            location = self.location(table)
            self._tables[table] = (
                read_table(self.spark, location, table)
                if is_table(location)
                else _FOLDER_READERS[table](self.spark, location)
            )
        return self._tables[table]

    def optional(self, table: str) -> DataFrame:
        """Read an optional input, returning an empty DataFrame if it doesn't exist."""
        if Location(self.spark, self.location(table)).exists():
            return self[table]
        return create_literal_df(self.spark, [], INPUT_SCHEMAS[table])

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a file stream."""
        return stream_table(
            self.spark, f"{self._data_dir}/{table}.parquet", table, files_per_batch
        )

    def inbox(self, *kinds: str) -> DataFrame:
        """Read the CSV files of the given kinds that are pending import, with a ``kind`` column."""
        location = self.location(_INBOX_TABLE)
        if is_table(location):
            return (
                self[_INBOX_TABLE].filter(col("kind").isin(*kinds)).drop("received_at")
            )
        folder_dfs = [
            read_csv_files(self.spark, f"{location}/{kind}").withColumn(
                "kind", lit(kind)
            )
            for kind in kinds
            if Location(self.spark, location).exists(kind)
        ]
        if not folder_dfs:
            return create_literal_df(self.spark, [], INPUT_SCHEMAS[_INBOX_TABLE]).drop(
                "received_at"
            )
        return reduce(DataFrame.unionByName, folder_dfs)
