"""Skew-aware joins to group aggregates, and Bloom filter pruning to reduce shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from crewledger.session import materialize

FILTER_WORDS = 1 << 20
BROADCAST_KEYS = 100_000


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to an ``aggregate`` grouped by the join keys.

    Adaptive query execution only splits a skewed partition if both sides come directly from a
    shuffle, which is not the case for an aggregate on the join keys. Materializing the aggregate
    fixes this and provides accurate size statistics, so it is broadcast instead when small.
    """
    return rows.join(materialize(aggregate), list(keys), how)


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``lookup_df`` and non-matches.

    Broadcasts a Bloom filter of at most ``FILTER_WORDS`` rows. The false positive rate grows beyond
    roughly ten keys per word, and possible matches must be confirmed with an exact join.
    """
    key_hash = xxhash64(col(key).cast(rows.schema[key].dataType))
    one = lit(1).cast("bigint")
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def anti_join_keys(rows: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose key is not in ``excluded_df``.

    Up to ``BROADCAST_KEYS`` keys are broadcast. Above that, only rows that pass a Bloom filter are
    shuffled. Both inputs should be materialized because they may be read twice.
    """
    excluded_keys = excluded_df.select(key)
    if excluded_keys.count() <= BROADCAST_KEYS:
        return rows.join(broadcast(excluded_keys), key, "left_anti")
    candidates, unmatched = split_by_bloom_filter(rows, excluded_keys, key)
    return candidates.join(excluded_keys, key, "left_anti").unionByName(unmatched)
