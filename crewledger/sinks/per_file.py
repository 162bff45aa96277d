"""CSV sink with one output per source file. A new output supersedes any with the same name.

Each output is a directory, ``<table>/version=<id>/shard=<n>/output=<name>/``. Sharding keeps
directories small and lets executors list them in parallel. Large outputs are split across tasks
into multiple files, each with a header. An index table in the same store maps each file name to
its version and directory name. Long names are truncated and suffixed with a hash.

On a mounted filesystem, tasks access the files directly; other storage uses Spark's CSV source.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    to_csv,
    when,
    xxhash64,
)

from crewledger.operators.columns import compute_once
from crewledger.session import get_shuffle_partitions
from crewledger.sinks.mounted import list_outputs, read_outputs, write_outputs
from crewledger.sinks.store import CSV_OPTIONS, Commit, Snapshot
from crewledger.sources.delimited import cell_text, split_cells
from crewledger.sources.filesystem import Location

# Spark uses parallel partition discovery when a directory has more than 32 subdirectories.
_MIN_SHARDS = 48
LINES_PER_CHUNK = 100_000

_LINE_OPTIONS = {
    name: str(value) for name, value in {**CSV_OPTIONS, "header": False}.items()
}
# A CSV record ends at the first unquoted line feed.
_LINE_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def _index(table: str) -> str:
    return f"{table}_index"


def _safe_folder_name(name: Column) -> Column:
    """Shorten ``name`` if needed to fit the 255-byte file name limit, even when fully escaped."""
    shortened = concat_ws(
        "~", substring(name, 1, 48), substring(sha2(name, 256), 1, 32)
    )
    return when(octet_length(name) <= 80, name).otherwise(shortened)


def _update_index(
    commit: Commit, table: str, file_names: DataFrame, version: str
) -> set[str]:
    """Upsert ``file_names`` into the index at ``version`` and return all referenced versions."""
    index = file_names.withColumn("version", lit(version))
    if not commit.before.has(table):
        commit.replace(_index(table), index)
        return {version}
    unchanged = commit.before.read(_index(table)).join(
        file_names, "file_name", "left_anti"
    )
    index = commit.replace(_index(table), index.unionByName(unchanged))
    return {row.version for row in index.select("version").distinct().collect()}


def write_csv_per_file(
    commit: Commit,
    table: str,
    file_names: DataFrame,
    lines: DataFrame,
    headers: Mapping[str, str],
) -> None:
    """Write a CSV output with a header for each ``file_name`` in ``file_names``, even if empty.

    ``lines`` has ``file_name``, a 1-based ``line_no`` and a string column per key of ``headers``.
    """
    num_tasks = get_shuffle_partitions(lines.sparkSession)
    shard = pmod(xxhash64("output"), lit(max(_MIN_SHARDS, num_tasks)))
    task = pmod(shard + floor(col("line_no") / LINES_PER_CHUNK), lit(num_tasks)).cast(
        "int"
    )
    output = _safe_folder_name(col("file_name")).alias("output")
    file_names = file_names.select("file_name", output).distinct()
    lines = lines.select(output, "line_no", *headers).withColumn("task", task)
    # Spark writes no file for an empty partition, so emit each file's header as its first data row.
    header_rows = (
        file_names.withColumn("line_no", lit(0))
        .select("output", task.alias("task"))
        .union(lines.filter(col("line_no") >= LINES_PER_CHUNK).select("output", "task"))
        .distinct()
        .withColumns(
            {"line_no": lit(0), **{name: lit(headers[name]) for name in headers}}
        )
    )
    version, path = commit.new_folder(table)
    sorted_df = (
        header_rows.unionByName(lines)
        .repartitionById(num_tasks, "task")
        .withColumn("shard", shard)
        .sortWithinPartitions("shard", "output", "line_no")
    )
    if root := Location(lines.sparkSession, path).mounted_path():
        write_outputs(
            sorted_df.withColumn("line", to_csv(struct(*headers), _LINE_OPTIONS)), root
        )
    else:
        writer = sorted_df.drop("line_no", "task").write.partitionBy("shard", "output")
        writer.options(**_LINE_OPTIONS).csv(path)
    live_versions = _update_index(commit, table, file_names, version)
    schema = lines.select(*headers).withColumnsRenamed(dict(headers)).schema
    commit.register(
        table,
        schema,
        {version: path},
        lambda part: part in live_versions,
        "csv_per_file",
    )


def list_stored_file_names(snapshot: Snapshot, table: str) -> DataFrame:
    """Return the ``file_name`` of every output, including empty ones."""
    return snapshot.read(_index(table)).select("file_name")


def _read_mounted(
    index: DataFrame, roots: Iterable[str], columns: Iterable[str]
) -> DataFrame:
    # Force a sort-merge join: Spark estimates the listing's size from its few shard rows and
    # would otherwise broadcast it.
    listing = list_outputs(index.sparkSession, roots).hint("merge")
    files = read_outputs(listing.join(index, ["output", "version"]))
    raw_lines = regexp_extract_all(col("content").cast("string"), lit(_LINE_PATTERN))
    lines = (
        files.select("file_name", posexplode(raw_lines).alias("line_no", "line"))
        .filter(col("line_no") > 0)
        .select("file_name", split_cells(col("line"), ",").alias("cells"))
    )
    cells = {name: get("cells", position) for position, name in enumerate(columns)}
    quoted_df = lines.withColumns(cells).drop("cells")
    return compute_once(quoted_df, **{name: cell_text(col(name)) for name in cells})


def read_csv_per_file(
    snapshot: Snapshot, table: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read the latest version of every output as string columns, along with ``file_name``."""
    paths = list(snapshot.folders(table).values())
    roots = [Location(snapshot.spark, path).mounted_path() for path in paths]
    if all(roots):
        return _read_mounted(snapshot.read(_index(table)), roots, headers)
    schema = snapshot.schema(table).add("version", "string").add("output", "string")
    reader = snapshot.spark.read.options(
        basePath=f"{snapshot.root}/{table}", **CSV_OPTIONS
    )
    lines = reader.csv(paths, schema).join(
        snapshot.read(_index(table)), ["output", "version"]
    )
    return lines.select(
        "file_name", *(lines[header].alias(name) for name, header in headers.items())
    )
