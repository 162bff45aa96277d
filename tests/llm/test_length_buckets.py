"""Tests for bucket boundaries against an exhaustive search, and for batch packing invariants."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from crewledger.llm import queries
from crewledger.llm.length_buckets import count_tokens, optimal_boundaries, pack_batches
from tests.llm.support import table, add_conflicting_columns
from tests.support.frames import assert_same_rows, rows

LENGTH_SCHEMA = "doc_id bigint, n_tokens bigint"

histograms = st.dictionaries(
    st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9
)


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


def assert_packed(sequences, lengths, max_length, token_budget):
    assert_same_rows(
        [row[:4] for row in sequences],
        [
            (doc_id, chunk_index, start, min(max_length, total - start))
            for doc_id, total in lengths
            for chunk_index, start in enumerate(range(0, total or 0, max_length))
        ],
    )
    batches = defaultdict(list)
    widths = sorted({row.padded_length for row in sequences})
    for row in sequences:
        batches[row.batch_id].append(row)
        min_width = min(width for width in widths if width >= row.n_tokens)
        assert row.padded_length == widths[row.bucket] == min_width
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        (width,) = {row.padded_length for row in batch}
        is_last = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].padded_length != width
        )
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        free_slots = token_budget // width - len(batch)
        assert free_slots == 0 or (is_last and free_slots > 0)


@settings(deadline=None, database=None)
@given(histograms, st.integers(1, 5))
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(n_buckets - 1, len(shorter)))
    boundaries = optimal_boundaries(histogram, n_buckets)

    assert len(boundaries) <= n_buckets
    min_padded_tokens = min(
        count_padded_tokens(histogram, [*candidate, longest])
        for candidate in candidates
    )
    assert count_padded_tokens(histogram, boundaries) == min_padded_tokens


def test_sample_is_packed_with_low_padding_overhead(
    spark, corpus_dir, corpus_texts, plain_ids
):
    sequences = queries.length_batches(spark, corpus_dir).collect()

    lengths = [
        (doc_id, len(plain_ids(text)) + 1) for doc_id, text in corpus_texts.items()
    ]
    assert_packed(sequences, lengths, 4096, 65_536)
    histogram = Counter(row.n_tokens for row in sequences)
    padded_tokens = sum(row.padded_length for row in sequences)
    assert padded_tokens < count_padded_tokens(histogram, range(256, 4097, 256))
    assert padded_tokens < 1.1 * sum(total for _, total in lengths)


def test_handles_edge_case_rows_and_skewed_lengths(spark, many_partitions):
    rng = random.Random(8)
    lengths = [(n, rng.choice([20, 20, rng.randint(1, 99)])) for n in range(1500)]
    lengths += [(None, 20), (None, 20), (7, 20)]
    lengths += [(-1, None), (-2, 0), (-3, -4), (-4, 100), (-5, 9001)]
    lengths_df = add_conflicting_columns(
        table(spark, lengths, LENGTH_SCHEMA), "bucket", "number", "_block"
    )

    packed_df = pack_batches(lengths_df, max_length=100, n_buckets=4, token_budget=450)

    assert_packed(packed_df.collect(), lengths, 100, 450)
    hot_key_df = packed_df.filter(col("n_tokens") == 20)
    assert hot_key_df.select(spark_partition_id()).distinct().count() > 3


def test_null_and_empty_texts_count_as_one_eos_token(spark, tokenizer_dir):
    docs_df = add_conflicting_columns(
        table(spark, [(1, None), (None, ""), (2, "a b")]), "n_tokens"
    )
    assert_same_rows(rows(count_tokens(docs_df)), [(1, 1), (None, 1), (2, 3)])


def test_handles_empty_input_and_rejects_budget_below_max_length(spark, tokenizer_dir):
    assert rows(pack_batches(count_tokens(table(spark, [])))) == []
    with pytest.raises(ValueError, match="token_budget"):
        pack_batches(table(spark, [], LENGTH_SCHEMA), max_length=9, token_budget=8)
