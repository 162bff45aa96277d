"""Direct task-side I/O for many small files on a filesystem mounted on every executor.

On such a filesystem, Hadoop spawns a process to handle permissions for each file and directory, and
the driver renames and lists files serially. For small files, this overhead far exceeds the cost of
the data itself. The layout matches a Spark table partitioned by ``shard`` and ``output``.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from crewledger.session import repartition_by_keys

_BATCH_BYTES = 1 << 22

# Characters that Spark escapes in partition directory names.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _parse_partition_value(partition_dir: Path) -> str:
    return unquote(partition_dir.name.partition("=")[2])


def _write(batches: Iterable[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    for (task, shard, output), lines in groupby(
        _iter_records(batches), key=lambda row: row[:3]
    ):
        escaped_name = _ESCAPED_CHARS_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", output
        )
        output_dir = Path(root, f"shard={shard}", f"output={escaped_name}")
        output_dir.mkdir(parents=True, exist_ok=True)
        # Every task attempt renames its temp file to the same path, so retries are idempotent.
        temp_path = output_dir / f".draft-{uuid.uuid4().hex}"
        with temp_path.open("w", encoding="utf-8", newline="") as file:
            file.writelines(f"{row[3]}\n" for row in lines)
        temp_path.replace(output_dir / f"part-{task:05d}.csv")
    return iter(())


def _list_shard_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (shard,) in _iter_records(batches):
        if files := list(Path(shard).glob("output=*/part-*.csv")):
            yield pa.record_batch(
                {
                    "version": [_parse_partition_value(Path(shard).parent)]
                    * len(files),
                    "output": [_parse_partition_value(file.parent) for file in files],
                    "path": list(map(str, files)),
                }
            )


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files, buffered_bytes = [], 0
    for name, path in _iter_records(batches):
        content = Path(path).read_bytes()
        files.append({"file_name": name, "content": content})
        buffered_bytes += len(content)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(files)
            files, buffered_bytes = [], 0
    if files:
        yield pa.RecordBatch.from_pylist(files)


def write_outputs(lines: DataFrame, root: str) -> None:
    """Create ``root`` and write each ``line`` to one file per ``task``, ``shard`` and ``output``.

    The lines of each file must be contiguous within a single partition.
    """
    Path(root).mkdir(parents=True)
    records = lines.select("task", "shard", "output", "line")
    records.mapInArrow(partial(_write, root=root), "path string").count()


def list_outputs(spark: SparkSession, roots: Iterable[str]) -> DataFrame:
    """List each file's ``version``, ``output`` and ``path``. The driver lists only the shards."""
    shards = [str(shard) for root in roots for shard in Path(root).glob("shard=*")]
    shards_df = spark.createDataFrame(
        pa.table({"shard": pa.array(shards, pa.string())})
    )
    return shards_df.mapInArrow(
        _list_shard_files, "version string, output string, path string"
    )


def read_outputs(files: DataFrame) -> DataFrame:
    """Read the file at each ``path`` in ``files`` and return its ``file_name`` and ``content``."""
    repartitioned = repartition_by_keys(files.select("file_name", "path"), "path")
    return repartitioned.mapInArrow(_read_files, "file_name string, content binary")


# Pickle the task-side helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
