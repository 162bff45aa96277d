"""Read raw files as rows of ``file_name`` and ``content``.

A location is a folder of files, a single file, or a Parquet table with those two columns, which is
the cheaper way to store millions of small exports. Every scanner supports all three.

Spark's readers skip empty files and names that start with ``_`` or ``.``. However, the report for
a meeting without a discipline is named ``_Session1.csv``, and empty reports must be quarantined.
This module therefore lists folders itself and fetches the skipped files on the executors.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, url_decode

from crewledger.sources.filesystem import FileEntry, Location
from crewledger.sources.tables import is_table, read_table

# This table's schema can be used to read any table of raw files.
_FILE_TABLE = "meeting_reports"
_FILE_COLUMNS = "file_name string, content binary"
_SOURCE_SCHEMAS = {
    "binaryFile": "path string, modificationTime timestamp, length bigint, content binary",
    "text": "value string",
}


def _is_ignored(file: FileEntry) -> bool:
    return (
        not file.size
        or file.name.startswith(("_", "."))
        or file.name.endswith("._COPYING_")
    )


def _read_bytes(uri: str) -> bytes:
    encoded_uri = quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    fs, path = pyarrow.fs.FileSystem.from_uri(encoded_uri)
    with fs.open_input_file(path) as file:
        return file.read()


def _fetch_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, uri, size in zip(*batch.to_pydict().values()):
            content = _read_bytes(uri) if size else b""
            yield pa.record_batch({"file_name": [name], "content": [content]})


@dataclass(frozen=True)
class FileListing:
    """A point-in-time listing of the files at a location, optionally filtered."""

    spark: SparkSession
    files: Sequence[FileEntry]

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> FileListing:
        """List the files at ``location``, which may be a folder or a single file."""
        return cls(spark, Location(spark, location).files())

    def only(self, predicate: Callable[[str], bool]) -> FileListing:
        """Return a listing of the files whose names satisfy ``predicate``."""
        return replace(
            self, files=[file for file in self.files if predicate(file.name)]
        )

    def entries(self) -> DataFrame:
        """Return each file's ``file_name``, ``uri`` and ``size``."""
        schema = pa.schema(
            {"file_name": pa.string(), "uri": pa.string(), "size": pa.int64()}
        )
        records = [dict(zip(schema.names, file)) for file in self.files]
        return self.spark.createDataFrame(pa.Table.from_pylist(records, schema))

    def scan(self, source_format: str) -> DataFrame:
        """Read the files with Spark's ``source_format`` reader and add a ``file_name`` column."""
        visible_uris = (file.uri for file in self.files if not _is_ignored(file))
        glob_patterns = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri) for uri in visible_uris
        ]
        df = self.spark.read.load(
            glob_patterns, source_format, _SOURCE_SCHEMAS[source_format]
        )
        encoded_name = F.replace("_metadata.file_name", lit("+"), lit("%2B"))
        return df.select(url_decode(encoded_name).alias("file_name"), "*", "_metadata")

    def passed_over(self) -> DataFrame | None:
        """Read the ``content`` of files that :meth:`scan` skips. Return None if there are none."""
        ignored = replace(self, files=list(filter(_is_ignored, self.files)))
        return (
            ignored.entries().mapInArrow(_fetch_files, _FILE_COLUMNS)
            if ignored.files
            else None
        )

    def contents(self) -> DataFrame:
        """Return one row of ``file_name`` and ``content`` per file."""
        files_df = self.scan("binaryFile").select("file_name", "content")
        ignored_df = self.passed_over()
        return files_df if ignored_df is None else files_df.union(ignored_df)


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per file at ``location``, including hidden and empty files."""
    if is_table(location):
        return read_table(spark, location, _FILE_TABLE).select("file_name", "content")
    return FileListing.of(spark, location).contents()


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
