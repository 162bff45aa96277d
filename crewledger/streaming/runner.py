"""Write streams to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crewledger.operators.columns import create_literal_df
from crewledger.session import new_scratch_dir
from crewledger.sinks.compaction import compact
from crewledger.sinks.store import Commit, Store
from crewledger.sources.files import FileListing

BATCHES_PER_COMPACTION = 16

BatchWriter = Callable[[Commit, DataFrame], object]


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    Attributes:
        files_per_batch: Maximum files per micro-batch. If None, all available files are processed.
        every: Trigger interval, such as ``"5 minutes"``, for a long-running stream. If None, the
            stream stops after processing all available input.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def _get_last_batch_id(store: Store, name: str) -> int:
    return store.snapshot().marks.get(f"{name}.batch", -1)


def _commit_batch(
    store: Store,
    name: str,
    batch_id: int,
    batch_df: DataFrame,
    write_batch: BatchWriter,
) -> None:
    with store.commit() as commit:
        write_batch(commit, batch_df)
        commit.marks[f"{name}.batch"] = batch_id
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        compact(store, commit.tables, least_parts=BATCHES_PER_COMPACTION)


def run_stream(
    store: Store,
    name: str,
    rows: DataFrame,
    write_batch: BatchWriter,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Call ``write_batch`` on each micro-batch, resuming from the named stream's checkpoint.

    The batch ID is committed atomically with the batch's output. When Spark replays a batch after
    a restart, the batch either committed nothing or is skipped as already committed.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > _get_last_batch_id(store, name):
            _commit_batch(store, name, batch_id, batch_df, write_batch)

    trigger_options = (
        {"processingTime": pace.every} if pace.every else {"availableNow": True}
    )
    writer = rows.writeStream.option(
        "checkpointLocation", f"{store.root}/streams/{name}"
    )
    writer.foreachBatch(write_if_uncommitted).trigger(
        **trigger_options
    ).start().awaitTermination()

    if _get_last_batch_id(store, name) < 0:
        # No input has arrived yet. Write an empty batch so the output tables exist for readers.
        with store.commit() as commit:
            write_batch(commit, create_literal_df(store.spark, [], rows.schema))


def watch_folder(
    store: Store,
    name: str,
    folder: str,
    write_batch: BatchWriter,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Pass each file in ``folder`` to ``write_batch`` exactly once, even if hidden or empty.

    Spark's file stream source skips some files, so the folder is listed as in a batch job. The
    names of processed files are committed atomically with the batch's output.
    """
    processed_table = f"{name}_taken_files"

    def write_and_record(commit: Commit, files_df: DataFrame) -> None:
        write_batch(commit, files_df)
        commit.append(processed_table, files_df.select("file_name"))

    def process_new_files() -> None:
        listing = FileListing.of(store.spark, folder)
        snapshot = store.snapshot()
        processed_df = snapshot.read_or_empty(processed_table, "file_name string")
        new_names = (
            listing.entries()
            .join(processed_df, "file_name", "left_anti")
            .toArrow()["file_name"]
        )
        new_files = listing.only(set(new_names.to_pylist()).__contains__).files
        batch_size = pace.files_per_batch or max(1, len(new_files))
        # If no files have arrived yet, write one empty batch so the output tables exist for readers.
        for start in range(
            0, len(new_files) or int(not snapshot.has(processed_table)), batch_size
        ):
            batch_df = FileListing(
                store.spark, new_files[start : start + batch_size]
            ).contents()
            _commit_batch(
                store,
                name,
                _get_last_batch_id(store, name) + 1,
                batch_df,
                write_and_record,
            )

    if not pace.every:
        process_new_files()
        return
    timer_df = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = timer_df.writeStream.option(
        "checkpointLocation", new_scratch_dir(store.spark)
    )
    writer = writer.foreachBatch(lambda *_: process_new_files()).trigger(
        processingTime=pace.every
    )
    writer.start().awaitTermination()
