"""Join documents to a lookup table that covers a subset of them, without shuffling the rest.

A small table is broadcast. For a larger one, a size-bounded split-block Bloom filter is built first
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). Only the
documents that pass the filter are shuffled for the exact join; the rest cannot match and stay in
their input partitions. The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from crewledger.llm import frames
from crewledger.session import materialize

# A block is a row of eight 64-bit words, so the largest filter takes roughly 100 MB in memory.
FILTER_BLOCKS = 1_000_000
_WORDS_PER_BLOCK = 8
# The false positive rate is about 0.1% at the target load and about 50% for a saturated block.
_KEYS_PER_BLOCK, _KEYS_IN_FULL_BLOCK = 32, 160


def _hash_bucket(key: str, seed: int, n_buckets: int) -> Column:
    return pmod(xxhash64(lit(seed), col(key).cast("long")), lit(n_buckets)).cast("int")


def split_by_bloom_filter(
    docs: DataFrame, lookup_df: DataFrame, key: str, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows by whether their integer ``key`` may be in ``lookup_df`` or definitely is not."""
    block_index = _hash_bucket(key, _WORDS_PER_BLOCK, n_blocks)
    bit_masks = {
        f"word_{n}": call_function(
            "shiftleft", lit(1).cast("long"), _hash_bucket(key, n, 64)
        )
        for n in range(_WORDS_PER_BLOCK)
    }
    word_aggs = (bit_or(mask).alias(word) for word, mask in bit_masks.items())
    bloom_df = broadcast(
        materialize(lookup_df.groupBy(block_index.alias("block")).agg(*word_aggs))
    )
    bit_checks = [
        bloom_df[word].bitwiseAND(mask) != 0 for word, mask in bit_masks.items()
    ]
    join_condition = [bloom_df["block"] == block_index, *bit_checks]
    return docs.join(bloom_df, join_condition, "left_semi"), docs.join(
        bloom_df, join_condition, "left_anti"
    )


def join_with_bloom_filter(
    docs: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Compute ``docs.join(lookup_df, key, how)`` for an inner or any left join on an integer key.

    ``lookup_df`` must be materialized and have fixed-width columns. Its row count selects the join
    strategy and never affects the result. Joins that keep unmatched rows may scan ``docs`` twice.
    A table that would saturate the largest filter falls back to a regular shuffle join.
    """
    row_count = lookup_df.count()
    if row_count <= frames.BROADCAST_ROWS:
        return docs.join(broadcast(lookup_df), key, how)
    if row_count > FILTER_BLOCKS * _KEYS_IN_FULL_BLOCK:
        return docs.join(lookup_df, key, how)
    n_blocks = min(1 + row_count // _KEYS_PER_BLOCK, FILTER_BLOCKS)
    candidates_df, unmatched_df = split_by_bloom_filter(docs, lookup_df, key, n_blocks)
    # The join to an empty table only aligns the schemas for the union; the optimiser removes it.
    return candidates_df.join(lookup_df, key, how).union(
        unmatched_df.join(lookup_df.limit(0), key, how)
    )


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose integer ``key`` is in ``keys_df`` (null-safe) and the rest.

    This lets callers shuffle only the few groups that need it. ``rows`` is scanned for each output.
    """
    distinct_keys_df = materialize(keys_df.select(key).distinct())
    non_null_df = rows.filter(col(key).isNotNull())
    null_key_df = rows.filter(col(key).isNull())
    matched_df = join_with_bloom_filter(non_null_df, distinct_keys_df, key, "left_semi")
    if distinct_keys_df.filter(col(key).isNull()).isEmpty():
        return matched_df, join_with_bloom_filter(
            rows, distinct_keys_df, key, "left_anti"
        )
    return matched_df.unionByName(null_key_df), join_with_bloom_filter(
        non_null_df, distinct_keys_df, key, "left_anti"
    )
