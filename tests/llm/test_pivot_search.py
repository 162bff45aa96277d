"""Tests for the pivot-based top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from crewledger.llm import pivot_search, queries, statements
from crewledger.llm.pivot_search import (
    Rings,
    build_pivot_index,
    score_upper_bounds,
    search_top_k,
)
from tests.llm.support import (
    assert_matches_sql,
    column_types,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support.frames import assert_same_rows, rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(records, query_records, k):
    def clamped_dot(left, right):
        return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)

    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in query_records
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-clamped_dot(query, vector), n)
                for n, vector in records
                if n != query_id
            )[:k],
            1,
        )
    ]


def search(spark, records, query_records, k):
    vectors_df = add_conflicting_columns(
        table(spark, records, VECTOR_SCHEMA), "pivot", "cell"
    )
    index = build_pivot_index(vectors_df)
    return index, rows(
        search_top_k(index, table(spark, query_records, VECTOR_SCHEMA), k)
    )


def test_sample_matches_reference_sql(spark, corpus_dir):
    result_df = queries.nearest_vectors(spark, corpus_dir)
    assert (
        column_types(result_df)
        == "query_id bigint, rank int, vec_id bigint, score bigint"
    )
    assert_matches_sql(result_df, statements.NEAREST_VECTORS, corpus_dir)


def test_search_on_clustered_data_is_exact_and_prunes_most_candidates(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(pivot_search, "PAGE_ROWS", 64)
    monkeypatch.setattr(pivot_search, "ANNULUS_ROWS", 8)
    monkeypatch.setattr(pivot_search, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(7)
    centroids = rng.normal(0, 100, (12, 10)) * rng.uniform(0.5, 1.5, (12, 1))
    points = centroids[rng.integers(0, 12, 3000)] + rng.normal(0, 4, (3000, 10))
    points[::3] = points[0]
    records = list(enumerate(points.astype(int).tolist()))
    query_records = [*records[::50], (-1, [0] * 10), (-2, [-999] * 10)]

    index, neighbors = search(spark, records, query_records, k=7)

    assert_same_rows(neighbors, reference_top_k(records, query_records, 7))
    pivots, _, rings = index.directory.value
    bounds = score_upper_bounds(
        np.array([vector for _, vector in query_records]), pivots, Rings(*rings)
    )
    kth_scores = {
        query_id: score for query_id, rank, _, score in neighbors if rank == 7
    }
    assert (
        bounds >= [[kth_scores[query_id]] for query_id, _ in query_records]
    ).mean() < 0.4
    assert max(rows(index.pages.groupBy("cell").count().select("count")))[0] < 10


@pytest.mark.parametrize("k", [2, 50])
def test_handles_edge_case_vectors(spark, k):
    valid = [
        (1, [1, 2]),
        (2, [1, 2]),
        (2, [1, 2]),
        (3, []),
        (4, [-5]),
        (5, [0, 1, 9, -3]),
    ]
    valid += [
        (6, [2**31, 2**31 + 1]),
        (7, [2**62, 1]),
        (8, [-(2**63)]),
        (9, [-(2**62)]),
    ]
    invalid = [(None, [9, 9]), (10, None), (11, [9, None])]
    query_records = [*dict(valid).items(), (12, [1] * 300)]

    _, neighbors = search(
        spark, valid + invalid, [*query_records, *invalid, (1, [1, 3])], k
    )

    assert_same_rows(neighbors, reference_top_k(valid, query_records, k))


def test_quantization_rounds_down_and_skips_invalid_embeddings(spark, tmp_path):
    invalid = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1.0, -math.inf]]
    embeddings = [
        (0, [0.5, -0.001]),
        (1, [0.999, 1.0]),
        *zip(range(50, 999, 50), invalid),
    ]
    data_dir = write_corpus(spark, tmp_path, embeddings=embeddings)
    assert rows(queries.nearest_vectors(spark, data_dir)) == [
        (0, 1, 1, 128 * 255 - 256)
    ]


@pytest.mark.parametrize(("records", "asked"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_index_or_query_set_returns_no_rows(spark, records, asked):
    assert search(spark, records, asked, k=5)[1] == []
