"""Store a corpus as one concatenated token id array with Elias-Fano encoded document boundaries.

A store is a directory with two Parquet tables, so it works on any file system that Spark supports
and task retries have no side effects:

``segments``  The array, split at document boundaries into rows of about ``segment_tokens`` ids.
              ``ids`` holds them as little-endian integers of ``id_bytes`` bytes. ``boundaries``
              encodes each document's start offset in the row, and ``doc_ids`` each id's delta from
              ``first_doc_id``. Together they take about two bytes per document instead of sixteen.
``shards``    The global start offset of each write task's segments. It is written last, so its
              presence marks the store as complete.

Boundaries don't depend on the end-of-document id, so it may also occur as a regular token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crewledger.llm.batches import split_ranges_by_size
from crewledger.llm.elias_fano import EliasFano, encode
from crewledger.llm.frames import broadcast_if_small, select_id_and_text
from crewledger.llm.tokenizing import encode_chunks, broadcast_tokenizer
from crewledger.session import get_shuffle_partitions

_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "id_bytes": pa.int32(),
        "doc_ids": pa.binary(),
        "boundaries": pa.binary(),
        "ids": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def _pack_segment(
    doc_ids: pa.Array, token_ids: np.ndarray, boundaries: np.ndarray
) -> dict:
    non_null_ids = doc_ids.drop_null().to_numpy()
    return {
        "n_tokens": len(token_ids),
        "first_doc_id": non_null_ids[0] if len(non_null_ids) else None,
        "last_doc_id": non_null_ids[-1] if len(non_null_ids) else None,
        "id_bytes": token_ids.itemsize,
        "doc_ids": encode((non_null_ids - non_null_ids[:1]).view(np.uint64)),
        "boundaries": encode(boundaries),
        "ids": token_ids.tobytes(),
    }


def _unpack_segment(segment: dict, id_range: tuple[int, int] | None) -> pa.RecordBatch:
    id_deltas = EliasFano(segment["doc_ids"])
    boundaries = EliasFano(segment["boundaries"])
    non_null_ids = id_deltas.select(0, len(id_deltas)).view(np.int64) + (
        segment["first_doc_id"] or 0
    )
    first, stop = 0, len(boundaries) - 1
    if id_range:
        first = int(np.searchsorted(non_null_ids, id_range[0]))
        stop = max(first, int(np.searchsorted(non_null_ids, id_range[1], "right")))
    offsets = boundaries.select(first, stop + 1).astype(np.int64)
    token_ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")
    columns = [
        non_null_ids[first:stop].tolist() + [None] * (stop - len(non_null_ids)),
        segment["shard_start"] + segment["offset"] + offsets[:-1],
        np.diff(offsets),
        [
            token_ids[start:end].astype("<u4").tobytes()
            for start, end in zip(offsets, offsets[1:])
        ],
    ]
    return pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)


def _read_segments(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{store_dir}/segments"
    )


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    segment_tokens: int = 1 << 17,
    shard_bytes: int = 48 << 20,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids to a new ``store_dir``.

    Documents are sorted by ascending ``doc_id`` with nulls last, then by text. Every row is stored,
    including duplicates. A null or empty text is stored as just ``end_id``, an empty input produces
    an empty store, and other columns are ignored.

    The texts are range-partitioned in a single shuffle into shards of about ``shard_bytes`` of
    text, or larger if there are too few shuffle partitions. Larger shards are faster because a task
    encodes each distinct word only once.
    """
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs)
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = min(1 + total_bytes // shard_bytes, get_shuffle_partitions(spark))
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk, token_ids, offsets in encode_chunks(batches, tokenizer):
            id_dtype = np.promote_types(
                token_ids.dtype, np.min_scalar_type(end_id)
            ).newbyteorder("<")
            token_ids = np.insert(token_ids.astype(id_dtype), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for first, stop in split_ranges_by_size(np.diff(offsets), segment_tokens):
                start, end = offsets[first], offsets[stop]
                segment = _pack_segment(
                    chunk["doc_id"][first:stop],
                    token_ids[start:end],
                    offsets[first : stop + 1] - start,
                )
                location = {
                    "shard": chunk["shard"][0].as_py(),
                    "offset": tokens_written + start,
                }
                yield pa.RecordBatch.from_pylist([segment | location], _SEGMENT_SCHEMA)
            tokens_written += len(token_ids)

    sort_cols = [asc_nulls_last("doc_id"), "text"]
    # Range bounds are sampled to the driver, so use only a short prefix to break ties on doc_id.
    text_prefix = substring("text", 1, 16)
    (
        texts_df.repartitionByRange(n_shards, sort_cols[0], text_prefix)
        .sortWithinPartitions(*sort_cols)
        .withColumn("shard", spark_partition_id())
        .mapInArrow(encode_shard, from_arrow_schema(_SEGMENT_SCHEMA))
        .write.parquet(f"{store_dir}/segments", compression="zstd")
    )

    # There is one row per write task, so this unpartitioned window is small.
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards_df = (
        _read_segments(spark, store_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    shards_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{store_dir}/shards"
    )


def read_token_store(
    spark: SparkSession, store_dir: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's offset in the global array. ``ids`` holds its token ids, including
    the end id, as little-endian unsigned 32-bit integers. If the inclusive ``id_range`` is given,
    only overlapping segments are read and only the matching documents' offsets are decoded.
    """
    segments_df = _read_segments(spark, store_dir)
    if id_range:
        min_id, max_id = id_range
        segments_df = segments_df.where(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield _unpack_segment(
                    batch.slice(row_index, 1).to_pylist()[0], id_range
                )

    shards_df = broadcast_if_small(spark.read.parquet(f"{store_dir}/shards"))
    return segments_df.join(shards_df, "shard").mapInArrow(
        unpack_batches, from_arrow_schema(_DOCUMENT_SCHEMA)
    )
