"""Spark session configuration, shared scratch storage and helpers for truncating lineage."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from crewledger.sources.filesystem import Location

T = TypeVar("T")

# Performance tuning only; results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all build-side partitions are small, to avoid sorting the fact.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let a task write accepted and rejected rows concurrently without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_JOBS = 6
ROWS_PER_TASK = 500_000


class MinConfigOverride:
    """Reference-counted minimum for a numeric Spark config, reverted when the last thread exits."""

    def __init__(self, name: str, min_value: int):
        self._name, self._least = name, min_value
        self._lock = threading.Lock()
        self._users = 0
        self._undo = ExitStack()

    @contextmanager
    def held(self, spark: SparkSession) -> Iterator[None]:
        """Raise the config to the minimum for the duration of the block, if it is lower."""
        with self._lock:
            current_value = spark.conf.get(self._name)
            if int(current_value) < self._least:
                spark.conf.set(self._name, self._least)
                self._undo.callback(spark.conf.set, self._name, current_value)
            self._users += 1
        try:
            yield
        finally:
            with self._lock:
                self._users -= 1
                if not self._users:
                    self._undo.close()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("crewledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="crewledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory, without creating it."""
    return f"{get_shared_dir(spark)}/crewledger-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning.
    The data goes to a new scratch directory that is deleted when the process exits.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark)
    rows.write.parquet(scratch_dir)
    Location(spark, scratch_dir).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def run_together(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``rows`` across all shuffle partitions before expensive per-row work.

    The count is explicit because AQE coalesces partitions by size and would leave too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_by_row_count(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Hash-partition roughly ``count`` narrow rows so that each partition fits in memory.

    Input splits and AQE partitions are sized by compressed bytes, which underestimates the memory
    that narrow rows need.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, 1 + count // ROWS_PER_TASK), *keys)
