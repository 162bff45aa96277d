"""Tests for the parity-sketch similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from crewledger.llm import jaccard_join, queries, statements
from crewledger.llm.jaccard_join import jaccard_components, jaccard_links
from crewledger.llm.parity_sketch import (
    JaccardSimilarity,
    folded_sketch,
    hamming_distances,
)
from tests.llm.support import (
    assert_matches_sql,
    column_types,
    random_words,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import plain
from tests.support.frames import assert_same_rows, rows


def make_shingles(text, width=5):
    words = split_words(text)
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(shingle_sets, percent=75):
    for (left_id, a), (right_id, b) in combinations(sorted(shingle_sets.items()), 2):
        if (overlap := len(a & b)) and 100 * overlap >= percent * (
            len(a) + len(b) - overlap
        ):
            yield left_id, right_id, overlap, len(a) + len(b) - overlap


@pytest.fixture(scope="module")
def tangled():
    """Build texts near the similarity threshold and size-band boundaries, a chain and two large clusters."""
    rng, texts = random.Random(5), []

    def replace_random_words(words, num_edits):
        words = list(words)
        for position in rng.sample(range(len(words)), num_edits):
            words[position] = random_words(rng, 1)[0]
        return words

    for size in (1, 4, 5, 7, 8, 12, 40, 132, 150, 174, 516, 686):
        base = random_words(rng, size)
        threshold_len = -(-3 * (size - 4) // 4) + 4
        texts += [
            base,
            base,
            base[:threshold_len],
            base[: threshold_len - 1],
            replace_random_words(base, size // 30),
        ]
    chain = random_words(rng, 400)
    texts += [chain[start : start + 80] for start in range(0, 320, 10)]
    cluster_base = random_words(rng, 100)
    texts += [replace_random_words(cluster_base, 9)] + [
        replace_random_words(cluster_base, rng.choice([1, 1, 2, 3, 4]))
        for _ in range(120)
    ]
    boilerplate = random_words(rng, 60)
    texts += [boilerplate + random_words(rng, rng.randint(5, 25)) for _ in range(80)]
    return {3 * n - 50: " ".join(words) for n, words in enumerate(texts)}


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
@pytest.mark.parametrize("hash_bits", [64, 58])
def test_sets_at_threshold_share_a_join_key_even_with_skewed_hashes(percent, hash_bits):
    rng = np.random.default_rng(percent)
    similarity = JaccardSimilarity(percent=percent)

    def get_join_keys(shingles):
        key_groups = similarity.join_keys(
            np.sort(shingles), lambda keys: (keys % 3).astype(np.uint8)
        )
        return {key for group, _ in key_groups for key in group.tolist()}

    for union_size in [*range(1, 260), 512, 513, 682, 683, 1024, 2731]:
        hashes = rng.integers(0, 2**hash_bits, union_size, np.uint64)
        diff_size = union_size - -(-union_size * percent // 100)
        for left_only in {0, diff_size // 2}:
            left = hashes[: union_size - diff_size + left_only]
            right = hashes[left_only:]
            assert get_join_keys(left) & get_join_keys(right)
            assert (
                hamming_distances(folded_sketch(left), folded_sketch(right)[None])
                <= diff_size
            )


def test_near_duplicate_cluster_is_verified_once_per_member():
    hashes = np.sort(np.random.default_rng(0).integers(0, 2**64, 400, np.uint64))
    shingle_sets = [np.delete(hashes, n) for n in range(300)]
    assert (
        len(
            list(
                JaccardSimilarity().verified_links(
                    shingle_sets, np.arange(300), 300, merge=True
                )
            )
        )
        == 299
    )


def test_sample_matches_reference_sql(spark, corpus_dir):
    result_df = queries.jaccard_groups(spark, corpus_dir)
    assert column_types(result_df).startswith(
        "doc_id bigint, n_shingles bigint, component_id bigint"
    )
    assert_matches_sql(result_df, statements.JACCARD_GROUPS, corpus_dir)


@pytest.mark.parametrize(("block_shingles", "common_parts"), [(1000, 10**6), (300, 0)])
def test_components_are_independent_of_block_size_and_common_parts(
    spark, tangled, monkeypatch, block_shingles, common_parts
):
    monkeypatch.setattr(jaccard_join, "COMMON_PARTS", common_parts)
    shingle_sets = {doc_id: make_shingles(text) for doc_id, text in tangled.items()}
    components = plain.components(
        [
            *zip(shingle_sets),
            *(pair[:2] for pair in reference_similar_pairs(shingle_sets)),
        ]
    )

    result_df = jaccard_components(
        table(spark, tangled.items()), block_shingles=block_shingles
    )

    expected = [
        (n, len(shingle_sets[n]), min(components[n]), len(components[n]))
        for n in shingle_sets
    ]
    assert_same_rows(rows(result_df), expected)


def test_finds_all_links_between_distinct_sets_without_broadcast_joins(
    spark, tangled, many_partitions, monkeypatch
):
    monkeypatch.setattr("crewledger.llm.frames.BROADCAST_ROWS", -1)
    canonical_ids, duplicate_links = {}, []
    for doc_id, text in tangled.items():
        shingles = make_shingles(text, 3)
        if canonical_ids.setdefault(shingles, doc_id) != doc_id:
            duplicate_links.append(
                (canonical_ids[shingles], doc_id, len(shingles), len(shingles))
            )

    links_df = jaccard_links(
        table(spark, tangled.items()), JaccardSimilarity(3, 80), block_shingles=4000
    )

    distinct_sets = {doc_id: shingles for shingles, doc_id in canonical_ids.items()}
    assert_same_rows(
        rows(links_df), [*reference_similar_pairs(distinct_sets, 80), *duplicate_links]
    )


def test_handles_edge_case_rows(spark):
    long_doc_words = random_words(random.Random(1), 120_000)
    cases = [
        (1, None, 0, 1),
        (2, None, 0, 2),
        (3, " \n\t", 0, 3),
        (4, "", 0, 4),
        (5, "Two  WORDS", 1, 5),
        (6, "two\vwords\n", 1, 5),
        (None, "two words", 1, None),
        (7, "words two", 1, 7),
        (8, "Ș", 1, 8),
        (9, "ș", 1, 9),
        *[(10, "a a a a a a a", 1, 10)] * 3,
        (11, "a a a a a", 1, 10),
        (11, "b", 1, 10),
        (12, "B", 1, 10),
        (13, " ".join(long_doc_words), 119_996, 13),
        (14, " ".join(long_doc_words[20_000:]), 99_996, 13),
        (15, " ".join(long_doc_words[:80_000]), 79_996, 15),
    ]
    docs_df = add_conflicting_columns(
        table(spark, cases), "component_id", "hub", "n_shingles"
    )
    result_df = jaccard_components(docs_df).drop("component_size")
    assert_same_rows(
        rows(result_df), [(doc_id, *expected) for doc_id, _, *expected in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard_components(table(spark, []))) == []
