"""Tests for the GRU language model against a reference implementation and on held-out documents."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from crewledger.llm import gru, queries
from crewledger.llm.lm_scoring import ModelSettings, fit_language_model, score_documents
from tests.llm.support import (
    column_types,
    make_prose,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support.frames import assert_same_rows, rows

SMALL_MODEL_SETTINGS = ModelSettings(
    hidden=4, classes=2, class_size=3, endings=1, instalments=1
)


@pytest.fixture
def weights():
    initial_weights = gru.init_weights(np.ones(12), hidden=3, class_size=4, seed=0)
    return initial_weights.with_values(
        np.random.default_rng(1).normal(0, 0.7, initial_weights.flat().size)
    )


def reference_log_likelihood(weights, token_ids):
    """Compute the log-likelihood one token at a time, directly from the GRU equations."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(3), 0.0
    for prev_id, token_id in zip([gru.EOS_ID, *token_ids], token_ids):
        input_proj = np.split(
            weights.input_gates @ [*weights.embedding[:, prev_id], 1], 3
        )
        state_proj = np.split(weights.state_gates @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[n] - state_proj[n])) for n in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        total += log_softmax(weights.class_output @ [*state, 1])[token_id // 4]
        total += log_softmax(weights.member_output[token_id // 4] @ [*state, 1])[
            token_id % 4
        ]
    return total


def reference_base_scores(training_texts, records):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in records:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = math.fsum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


@pytest.mark.parametrize("window", [1, 7, 500])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    weights, window
):
    rng = np.random.default_rng(2)
    documents = [
        [*rng.integers(1, 12, size), gru.EOS_ID] for size in (0, 90, 3, 40, 0, 41, 17)
    ]
    offsets = np.cumsum([0, *map(len, documents)])

    scores = gru.log_likelihoods(weights, np.concatenate(documents), offsets, window)

    assert scores == pytest.approx(
        [reference_log_likelihood(weights, doc) for doc in documents]
    )


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(3)
    state, (inputs, targets) = rng.normal(size=(3, 4)), rng.integers(0, 12, (2, 9, 4))

    def loss(values):
        window = gru.Window(weights.with_values(values), state, inputs, targets)
        return -window.log_probabilities.sum()

    params = weights.flat()
    numerical_gradients = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(params.size)
    ]
    assert (inputs == gru.EOS_ID).any()
    gradients = gru.Window(weights, state, inputs, targets).gradients()
    assert gradients.flat() == pytest.approx(numerical_gradients, abs=1e-6)


def test_training_learns_long_range_dependency():
    # Each document repeats its first token after three filler tokens, so the model must use its hidden state.
    first_tokens = np.random.default_rng(4).integers(1, 5, 4000)
    token_ids = np.concatenate(
        [[first, 7, 7, 7, first, gru.EOS_ID] for first in first_tokens]
    )
    initial_weights = gru.init_weights(
        np.bincount(token_ids) + 1.0, hidden=8, class_size=4, seed=0
    )

    values, tokens_seen = gru.train(
        initial_weights, [token_ids[:12_000], token_ids[12_000:-600]], 16, 0.02
    )

    trained_weights = initial_weights.with_values(values)
    held_out_scores = gru.log_likelihoods(
        trained_weights, token_ids[-600:], np.arange(0, 601, 6), 4
    )
    assert tokens_seen == len(token_ids) - 600
    assert held_out_scores.mean() > 1.15 * math.log(1 / 4)


def test_sample_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, corpus_dir, corpus_texts
):
    held_out_ids = {n for n in corpus_texts if zlib.crc32(str(n).encode()) % 7 == 2}
    training_texts = [text for n, text in corpus_texts.items() if n not in held_out_ids]

    result_df = queries.language_model_scores(spark, corpus_dir)

    assert column_types(result_df).startswith(
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    )
    scored_rows = result_df.collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_tokens, row.n_known, row.base_score)
            for row in scored_rows
        ],
        list(reference_base_scores(training_texts, corpus_texts.items())),
    )
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(split_words(t)) + 1 for t in training_texts)
    }
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert sum(row.score for row in held_out_rows) > 0.95 * sum(
        row.base_score for row in held_out_rows
    )


def test_text_probabilities_sum_to_one(spark):
    model = fit_language_model(
        table(spark, enumerate(["a", "", "b", "", "", "a"] * 9)), SMALL_MODEL_SETTINGS
    )
    texts = frontier = [""]
    for _ in range(6):
        frontier = [
            f"{text} {word}" for text in frontier for word in ("a", "b", "unseen")
        ]
        texts = texts + frontier

    scored_df = score_documents(table(spark, enumerate(texts)), model)

    assert 0.93 < sum(10**row.score for row in scored_df.collect()) <= 1


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark):
    records = [(1, None), (2, ""), (None, "A b"), *[(3, "a B ș")] * 2, (3, "c")]
    records.append((4, make_prose(4, 1200)))
    train_df = add_conflicting_columns(
        table(spark, records), "score", "row", "word", "rare"
    )
    model = fit_language_model(
        train_df, replace(SMALL_MODEL_SETTINGS, broadcast_words=5)
    )
    counts = model.counts.orderBy("word").toPandas()
    broadcast_counts = spark.sparkContext.broadcast(
        [counts["word"].values, counts["count"].values]
    )
    eval_df = add_conflicting_columns(
        table(spark, [*records, (9, "Ș never seen a")]), "score"
    )

    joined_rows = rows(score_documents(eval_df, model))

    expected = reference_base_scores(
        [text for _, text in records], [*records, (9, "Ș never seen a")]
    )
    assert_same_rows([row[:4] for row in joined_rows], list(expected))
    broadcast_result_df = score_documents(
        eval_df, replace(model, frequent_counts=broadcast_counts)
    )
    assert_same_rows(rows(broadcast_result_df), joined_rows)
    assert all(-math.inf < row[4] < 0 for row in joined_rows)


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_language_model(table(spark, []), SMALL_MODEL_SETTINGS)
    assert rows(score_documents(table(spark, []), model)) == []
    assert rows(score_documents(table(spark, [(1, "new")]), model)) == [
        (1, 2, 0, 0.0, pytest.approx(2 * math.log10(1 / 6)))
    ]
