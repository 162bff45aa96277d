"""A file-based store of Parquet and CSV tables with atomic commits.

Files are never overwritten or deleted. A job writes to new directories and then publishes a small
manifest listing the current directories of every table. Readers see the previous state until the
manifest is published, and then all changes at once, so a failed job never exposes a partial write.
Each table supports only one writer at a time.

A table consists of named parts. A part that is replaced as a whole is named after its group (a
partition value such as a month). An appended part is named ``<group>#<version>``, where the group
may be empty.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from crewledger.operators.columns import create_literal_df
from crewledger.operators.constraints import RULE_COLUMN
from crewledger.session import MinConfigOverride, new_scratch_dir
from crewledger.sources.filesystem import Location

log = logging.getLogger(__name__)

# Standard CSV quoting; preserves whitespace and line breaks inside fields.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
_PART_COLUMN = "part"
_REJECTED = "refused"
_MANIFEST_FILE = "tables.json"
_MAX_PUBLISH_ATTEMPTS = 20
# Allowing one open writer per part lets a task skip the pre-write sort and any resulting spill.
_MAX_WRITERS_OVERRIDE = MinConfigOverride(
    "spark.sql.maxConcurrentOutputFileWriters", 32
)


def get_part_group(part: str) -> str:
    """Return the part's group, or an empty string if it may contain rows from any group."""
    return part.partition("#")[0]


def repartition_by_group(df: DataFrame, group: Column) -> DataFrame:
    """Rebalance by ``group``, keeping small groups in one partition and splitting large ones."""
    return (
        df.withColumn(_PART_COLUMN, group)
        .hint("rebalance", _PART_COLUMN)
        .drop(_PART_COLUMN)
    )


class Snapshot:
    """A point-in-time view of a store's tables and metadata marks, isolated from later commits."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self.tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})

    def has(self, table: str) -> bool:
        """Return whether the table exists in this snapshot."""
        return table in self.tables

    def plain_tables(self) -> list[str]:
        """List the tables supported by :meth:`read`; other formats have dedicated readers."""
        return [
            table
            for table, entry in self.tables.items()
            if entry["format"] in _FORMAT_OPTIONS
        ]

    def folders(self, table: str) -> dict[str, str]:
        """Return the table's directory paths, keyed by part name."""
        parts = self.tables[table]["parts"] if self.has(table) else {}
        return {part: f"{self.root}/{path}" for part, path in parts.items()}

    def schema(self, table: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self.tables[table]["schema"])

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given ``parts``."""
        if table not in self.plain_tables():
            raise KeyError(f"no Parquet or CSV table {table!r} in {self.root}")
        paths = [
            path
            for part, path in self.folders(table).items()
            if parts is None or part in parts
        ]
        return _read(
            self.spark, paths, self.schema(table), self.tables[table]["format"]
        )

    def read_or(self, table: str, default_df: DataFrame) -> DataFrame:
        """Read the table, or return ``default_df`` if it does not exist."""
        return self.read(table) if self.has(table) else default_df

    def read_or_empty(self, table: str, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return (
            self.read(table)
            if self.has(table)
            else create_literal_df(self.spark, [], schema)
        )


def _read(
    spark: SparkSession, paths: Sequence[str], schema: StructType, file_format: str
) -> DataFrame:
    if not paths:
        return create_literal_df(spark, [], schema)
    return spark.read.load(
        list(paths), file_format, schema, **_FORMAT_OPTIONS[file_format]
    )


class LoadResult(NamedTuple):
    """The accepted and rejected rows written by :meth:`Commit.load`, with their counts."""

    rows: DataFrame
    rejects: DataFrame
    row_count: int
    reject_count: int


class Commit:
    """One job's pending changes. Writes run eagerly and return the data read back from storage."""

    def __init__(self, before: Snapshot):
        self.before = before
        self.marks: dict[str, Any] = {}
        self._dropped: set[str] = set()
        self._changes: list[tuple[str, dict[str, Any], Callable[[str], bool]]] = []

    def replace(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._write(table, df, file_format, keep=lambda _: False)

    def ensure(self, table: str, initial_df: DataFrame) -> DataFrame:
        """Return the stored table, creating it from ``initial_df`` if it does not exist."""
        return (
            self.before.read(table)
            if self.before.has(table)
            else self.replace(table, initial_df)
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        group: Column | None = None,
        instead_of: Collection[str] = (),
    ) -> DataFrame:
        """Append ``df`` as one part, or one per ``group``, replacing any ``instead_of`` parts."""

        def should_keep(part: str) -> bool:
            return part not in instead_of

        if group is None:
            return self._write(table, df, "parquet", should_keep)
        return self._write_groups(
            table,
            repartition_by_group(df, group),
            group,
            should_keep,
            f"#{uuid.uuid4().hex}",
        )

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        part: Column,
        stale: Collection[str],
        gather: bool = True,
    ) -> DataFrame:
        """Replace the ``stale`` parts with ``df``, partitioned by ``part``, and keep the others.

        Set ``gather=False`` to skip the shuffle when each task already holds only a few parts.
        """
        df = repartition_by_group(df, part) if gather else df
        return self._write_groups(table, df, part, keep=lambda name: name not in stale)

    def drop(self, *tables: str) -> None:
        """Remove the tables' previous contents from the manifest, without deleting their files."""
        self._dropped.update(tables)

    @property
    def tables(self) -> set[str]:
        """The names of the tables written so far in this commit."""
        return {table for table, *_ in self._changes}

    def load(
        self,
        table: str,
        validated_df: DataFrame,
        columns: Sequence[str],
        reject_columns: Sequence[str],
        append: bool = False,
        part: Column | None = None,
    ) -> LoadResult:
        """Write valid rows to ``table`` and invalid rows to ``<table>_rejects`` in one pass.

        Valid rows are partitioned by ``part`` on write, without a shuffle.
        """
        is_valid = col(RULE_COLUMN).isNull()
        combined_df = validated_df.select(
            *(name for name in columns if name in reject_columns),
            *(
                when(is_valid, col(n)).alias(n)
                for n in columns
                if n not in reject_columns
            ),
            *(
                when(~is_valid, col(n)).alias(n)
                for n in reject_columns
                if n not in columns
            ),
        )
        valid_part = lit("accepted") if part is None else part
        paths = self._write_parts(
            table, combined_df, when(is_valid, valid_part).otherwise(_REJECTED)
        )
        suffix = f"#{uuid.uuid4().hex}"
        reject_paths = {suffix: paths.pop(_REJECTED)} if _REJECTED in paths else {}
        if part is None:
            paths = {suffix: path for path in paths.values()}
        elif append:
            paths = {name + suffix: path for name, path in paths.items()}

        def register_and_read(
            name: str, part_paths: Mapping[str, str], cols: Sequence[str]
        ) -> DataFrame:
            schema = combined_df.select(*cols).schema
            self.register(name, schema, part_paths, keep=lambda _: append)
            return _read(
                validated_df.sparkSession, list(part_paths.values()), schema, "parquet"
            )

        valid_df = register_and_read(table, paths, columns)
        rejects_df = register_and_read(f"{table}_rejects", reject_paths, reject_columns)
        # No data columns are selected, so counting reads only the new files' Parquet footers.
        flags_df = valid_df.select(lit(True).alias("valid")).union(
            rejects_df.select(lit(False))
        )
        counts = flags_df.agg(count_if("valid"), count_if(~col("valid"))).first()
        result = LoadResult(valid_df, rejects_df, *counts)
        log.info(
            "%s: %d rows accepted, %d refused",
            table,
            result.row_count,
            result.reject_count,
        )
        return result

    def new_folder(self, table: str) -> tuple[str, str]:
        """Return a new version ID for the table and the path to write it to."""
        version = uuid.uuid4().hex
        return version, f"{self.before.root}/{table}/version={version}"

    def register(
        self,
        table: str,
        schema: StructType,
        paths: Mapping[str, str],
        keep: Callable[[str], bool],
        file_format: str = "parquet",
    ) -> None:
        """Register written ``paths`` as table parts, retaining existing parts matching ``keep``."""
        prefix = f"{self.before.root}/"
        parts = {part: path.removeprefix(prefix) for part, path in paths.items()}
        entry = {"format": file_format, "schema": schema.jsonValue(), "parts": parts}
        self._changes.append((table, entry, keep))

    def applied_to(self, snapshot: Snapshot) -> dict[str, Any]:
        """Return the manifest produced by applying this commit to ``snapshot``."""
        tables = {
            name: metadata
            for name, metadata in snapshot.tables.items()
            if name not in self._dropped
        }
        for table, entry, keep in self._changes:
            existing_parts = tables.get(table, {}).get("parts", {})
            retained_parts = {
                part: path for part, path in existing_parts.items() if keep(part)
            }
            tables[table] = {**entry, "parts": retained_parts | entry["parts"]}
        return {"tables": tables, "marks": snapshot.marks | self.marks}

    def _write(
        self, table: str, df: DataFrame, file_format: str, keep: Callable[[str], bool]
    ) -> DataFrame:
        version, path = self.new_folder(table)
        df.write.save(path, file_format, **_FORMAT_OPTIONS[file_format])
        self.register(table, df.schema, {f"#{version}": path}, keep, file_format)
        return _read(df.sparkSession, [path], df.schema, file_format)

    def _write_groups(
        self,
        table: str,
        df: DataFrame,
        group: Column,
        keep: Callable[[str], bool],
        suffix: str = "",
    ) -> DataFrame:
        paths = self._write_parts(table, df, group)
        self.register(
            table, df.schema, {name + suffix: paths[name] for name in paths}, keep
        )
        return _read(df.sparkSession, list(paths.values()), df.schema, "parquet")

    def _write_parts(self, table: str, df: DataFrame, part: Column) -> dict[str, str]:
        _, path = self.new_folder(table)
        with _MAX_WRITERS_OVERRIDE.held(df.sparkSession):
            df.withColumn(_PART_COLUMN, part).write.partitionBy(_PART_COLUMN).parquet(
                path
            )
        return {
            name.removeprefix(f"{_PART_COLUMN}="): f"{path}/{name}"
            for name in Location(df.sparkSession, path).names()
            if name.startswith(f"{_PART_COLUMN}=")
        }


class Store:
    """A collection of versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._pointers = Location(spark, f"{self.root}/_current")
        self._newest_seen = 0

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Store:
        """Open the store at ``root``, defaulting to a new scratch store in the shared directory."""
        return cls(spark, root or new_scratch_dir(spark))

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot of all tables."""
        return self._latest()[1]

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage writes and publish them atomically on exit, unless the block raises."""
        commit = Commit(self.snapshot())
        yield commit
        for _ in range(_MAX_PUBLISH_ATTEMPTS):
            version, snapshot = self._latest()
            manifest = json.dumps(commit.applied_to(snapshot))
            if self._pointers.publish_text(
                f"{version + 1:012d}", _MANIFEST_FILE, manifest
            ):
                return
        raise RuntimeError(f"could not publish a new state of {self.root}")

    def _latest(self) -> tuple[int, Snapshot]:
        """Return the latest manifest version and its snapshot.

        Versions are numbered without gaps, so an exponential search finds the latest.
        """
        version, step = self._newest_seen, 1
        while step:
            if self._pointers.exists(f"{version + step:012d}"):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._newest_seen = version
        manifest = (
            self._pointers.read_text(f"{version:012d}/{_MANIFEST_FILE}")
            if version
            else "{}"
        )
        return version, Snapshot(self.spark, self.root, json.loads(manifest))
