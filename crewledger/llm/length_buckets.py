"""Build training batches from length buckets whose boundaries minimise padding.

Every sequence is padded to the upper boundary of its bucket. Optimal boundaries are computed by
dynamic programming over the length histogram, which has at most ``max_length`` rows. Within each
bucket, sequences are shuffled deterministically and grouped into batches that fill a token budget.
Row numbering uses range partitioning, so a bucket that holds most of the corpus spans many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    least,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from crewledger.llm.batches import lengths_to_offsets
from crewledger.llm.frames import select_id_and_text
from crewledger.llm.tokenizing import encode_chunks, broadcast_tokenizer
from crewledger.operators.ordered import assign_identity
from crewledger.session import materialize


class Bucket(NamedTuple):
    """A bucket's padded length, batch size, and global sequence and batch offsets."""

    padded_length: int
    batch_size: int
    sequences_before: int
    batches_before: int


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, including one EOS token. Null text is empty."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, offsets in encode_chunks(batches, tokenizer):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_tokens": np.diff(offsets) + 1}
            )

    return select_id_and_text(docs).mapInArrow(
        count_partition, "doc_id bigint, n_tokens bigint"
    )


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the upper boundaries that minimise padding using at most ``n_buckets`` buckets."""
    lengths = sorted(histogram)
    prefix_counts = lengths_to_offsets([histogram[length] for length in lengths])
    n_buckets = min(n_buckets, len(lengths))
    # min_cost[b, j]: minimum token count, including padding, of the j shortest lengths in b buckets.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    best_split = np.zeros_like(min_cost)
    for stop, length in enumerate(lengths, 1):
        split_costs = min_cost[:-1, :stop] + length * (
            prefix_counts[stop] - prefix_counts[:stop]
        )
        best_split[1:, stop] = split_costs.argmin(1)
        min_cost[1:, stop] = split_costs[np.arange(n_buckets), best_split[1:, stop]]

    boundaries, stop = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(lengths[stop - 1])
        stop = best_split[bucket, stop]
    return boundaries[::-1]


def _plan_buckets(
    histogram: Mapping[int, int], n_buckets: int, token_budget: int
) -> list[Bucket]:
    buckets, lower, sequence_offset, batch_offset = [], 0, 0, 0
    for upper in optimal_boundaries(histogram, n_buckets):
        size = sum(
            count for length, count in histogram.items() if lower < length <= upper
        )
        batch_size = token_budget // upper
        buckets.append(Bucket(upper, batch_size, sequence_offset, batch_offset))
        lower, sequence_offset, batch_offset = (
            upper,
            sequence_offset + size,
            batch_offset + -(-size // batch_size),
        )
    return buckets


def _split_into_sequences(doc_lengths: DataFrame, max_length: int) -> DataFrame:
    total_tokens = col("n_tokens").cast("long")
    starts = posexplode(sequence(lit(0), total_tokens - 1, lit(max_length)))
    sequences = doc_lengths.filter(total_tokens > 0).select(
        "doc_id", starts.alias("piece", "token_start"), total_tokens
    )
    return sequences.withColumn(
        "n_tokens", least(total_tokens - col("token_start"), lit(max_length))
    )


def pack_batches(
    doc_lengths: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Pack documents, given as ``doc_id`` and ``n_tokens``, so each token is in exactly one batch.

    Returns one row per sequence: ``doc_id``, ``piece``, ``token_start``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``slot``. All indices are zero-based. No batch exceeds
    ``token_budget`` after padding, and only the last batch of each bucket can be partially filled.

    Documents longer than ``max_length`` are split into multiple sequences without truncation. Rows
    with a null or non-positive length produce no sequences. Duplicate rows and rows with a null id
    are packed like any other, and ties are broken by hash and then by id. Empty input gives an
    empty result, and other columns are ignored.
    """
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError("need at least one bucket and 0 < max_length <= token_budget")
    sequences = materialize(_split_into_sequences(doc_lengths, max_length))
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    buckets = _plan_buckets(histogram, n_buckets, token_budget)

    def build_field_array(field: str) -> Column:
        return lit([getattr(bucket, field) for bucket in buckets]).cast("array<bigint>")

    def get_bucket_field(field: str) -> Column:
        return build_field_array(field)[col("bucket")]

    exceeded_boundaries = F.filter(
        build_field_array("padded_length"), lambda boundary: boundary < col("n_tokens")
    )
    sort_keys = [
        "bucket",
        xxhash64(lit(seed), "doc_id", "piece"),
        "doc_id",
        "piece",
        "n_tokens",
    ]
    numbered = assign_identity(
        sequences.withColumn("bucket", F.size(exceeded_boundaries)), "number", sort_keys
    )
    rank = col("number") - 1 - get_bucket_field("sequences_before")
    batch_in_bucket = call_function("div", rank, get_bucket_field("batch_size"))
    return numbered.withColumns(
        {
            "padded_length": get_bucket_field("padded_length"),
            "batch_id": get_bucket_field("batches_before") + batch_in_bucket,
            "slot": rank % get_bucket_field("batch_size"),
        }
    ).drop("number")
