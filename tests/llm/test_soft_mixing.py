"""Tests for domain classifier accuracy and for fitting sampling rates to mixture targets."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from crewledger.llm import queries
from crewledger.llm.domain_classifier import UNKNOWN_DOMAIN, fit_domain_classifier
from crewledger.llm.soft_mixing import sample_mixture, fit_mixture, fit_rates
from crewledger.llm.tables import read_corpus_table, read_domain_labels
from tests.llm.support import make_prose, table, add_conflicting_columns
from tests.support.frames import assert_same_rows, rows

LABEL_SCHEMA = "doc_id bigint, domain string"
MEMBERSHIP_SCHEMA = "n_rows bigint, n_tokens bigint, posteriors array<double>"


def test_classifies_held_out_documents_without_python_udfs(spark, corpus_dir, capsys):
    docs = read_corpus_table(spark, corpus_dir, "documents")
    labels = read_domain_labels(spark, corpus_dir)
    held_out = col("doc_id") % 4 == 0
    classifier = fit_domain_classifier(docs, labels.where(~held_out))

    memberships = classifier.memberships(docs)
    scored = rows(
        memberships.join(labels.where(held_out), "doc_id").select(
            "domain", "posteriors"
        )
    )

    correct = [
        classifier.domains[np.argmax(posteriors)] == domain
        for domain, posteriors in scored
    ]
    assert np.mean(correct) > 0.1 + np.mean([domain == "clean" for domain, _ in scored])
    memberships.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_near_duplicate_examples_do_not_bias_word_weights(spark):
    rng = random.Random(1)
    duplicated_text = make_prose("copied", 30)
    texts = [
        " ".join([make_prose(n, 3), *rng.sample(duplicated_text.split(), 12)])
        for n in range(100)
    ]
    texts += [f"{duplicated_text} {n}" for n in range(400)]
    labels = [(n, "plain" if n < 100 else "copied") for n in range(500)]

    classifier = fit_domain_classifier(
        table(spark, enumerate(texts)), table(spark, labels, LABEL_SCHEMA)
    )

    assert classifier.weights.isEmpty()


def test_sample_corpus_mixture_matches_domain_weights(spark, corpus_dir, corpus_texts):
    result = queries.domain_mixing(spark, corpus_dir).toPandas()

    assert sorted(result.doc_id) == sorted(corpus_texts)
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        token_shares = result.n_tokens * result[f"p_{domain}"] / result.n_tokens.sum()
        assert token_shares @ result.rate == pytest.approx(weight, abs=0.002)
        assert token_shares @ result.copies == pytest.approx(weight, abs=0.06)
    assert (abs(result.copies - result.rate) < 1).all()


def test_soft_memberships_meet_token_targets_with_bounded_rates(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([0.6, 0.3, 0.1], 300)
    records = [
        (1 + n % 2, int(rng.integers(1, 900)), list(p))
        for n, p in enumerate(posteriors)
    ]
    weights = {"a": 1, "b": 6, "c": 3}

    mixture = fit_rates(
        table(spark, records, MEMBERSHIP_SCHEMA), "abc", weights, 120_000, max_rate=3
    )

    fitted = mixture.rates.toPandas()
    totals = (fitted.n_rows * fitted.n_tokens * fitted.rate) @ np.stack(
        fitted.posteriors
    )
    assert totals == pytest.approx([12_000, 72_000, 36_000], abs=600)
    assert totals == pytest.approx(list(mixture.expected_tokens.values()))
    assert fitted.rate.min() == 0 and fitted.rate.max() <= 3


@pytest.mark.parametrize(
    ("weights", "total", "expected"),
    [
        ({"a": 1, "b": 1}, 1000, [500 / 900, 2]),
        ({"a": 1, "b": 3, "c": 5}, None, [200 / 3 / 900, 2]),
        ({"a": 1}, None, [1000 / 900, 0]),
        ({"other": 1}, None, [1, 1]),
    ],
)
def test_rates_match_hand_computed_values(spark, weights, total, expected):
    memberships = table(
        spark, [(1, 900, [1.0, 0, 0]), (2, 50, [0, 1.0, 0])], MEMBERSHIP_SCHEMA
    )
    rates = fit_rates(memberships, "abc", weights, total, max_rate=2).rates
    assert [row.rate for row in sorted(rates.collect())] == pytest.approx(expected)


def test_handles_edge_case_rows_and_labels(spark):
    words = {"sea": "wave salt gull tide the", "hill": "rock pine goat peak the"}
    domains = {n: "sea" if n % 3 else "hill" for n in range(150)}
    records = [
        (n, f"{words[domain]} {make_prose(n, 3)}") for n, domain in domains.items()
    ]
    edge_cases = [(None, "goat pine peak rock"), (900, None), (901, ""), (None, None)]
    edge_cases += [(902, "tide gull salt wave " * 20_000)] + [
        (903, "peak rock goat pine")
    ] * 3
    docs = add_conflicting_columns(
        table(spark, records + edge_cases), "domain", "rate", "copies", "words"
    )
    labels = [*domains.items(), (1, "sea"), (None, "sea"), (2, None), (5000, "moon")]

    classifier = fit_domain_classifier(docs, table(spark, labels, LABEL_SCHEMA))
    mixture = fit_mixture(docs, classifier, {"hill": 1}, total_tokens=10**6, max_rate=2)
    sampled_df = sample_mixture(docs, mixture)

    assert classifier.domains == ["hill", "sea"]
    rates = {(row.doc_id, row.n_tokens): row for row in mixture.rates.collect()}
    assert (
        rates[900, 0].posteriors
        == rates[None, 0].posteriors
        == pytest.approx([1 / 3, 2 / 3])
    )
    assert [rates[key].copies for key in [(903, 4), (None, 4), (902, 80_000)]] == [
        2,
        2,
        0,
    ]
    assert rates[903, 4].n_rows == 3
    assert sampled_df.columns == docs.columns
    assert_same_rows(
        rows(sampled_df.select("doc_id", "text", "copies")),
        [
            (n, text, "mine")
            for n, text in records + edge_cases
            for _ in range(rates[n, len((text or "").split())].copies)
        ],
    )


@pytest.mark.parametrize("records", [[], [(1, "some words"), (2, None)]])
def test_keeps_all_documents_when_labels_are_empty(spark, records):
    docs = table(spark, records)
    classifier = fit_domain_classifier(docs, table(spark, [], LABEL_SCHEMA))
    assert classifier.domains == [UNKNOWN_DOMAIN]
    assert_same_rows(
        rows(sample_mixture(docs, fit_mixture(docs, classifier, {"a": 1}))), records
    )
