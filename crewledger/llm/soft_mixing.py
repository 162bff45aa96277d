"""Resample a corpus to target domain weights when documents have soft domain memberships.

A document with n tokens, posteriors p and sampling rate r contributes an expected r * n * p[k]
tokens to domain k. The rates minimise the squared error between these totals and their targets,
with each term divided by the domain's size, subject to 0 <= r <= ``max_rate``. They are fitted by
projected gradient descent with momentum. Measured per token, the gradient has Lipschitz constant 1,
so a step size of 1 is always safe; larger steps are evaluated in the same pass and the best is
chosen.

Each step is one global aggregation over a narrow table, and only a few values per domain are
collected to the driver. Nothing is grouped by domain or source, so neither can cause skew. No
Python runs on the executors.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
)

from crewledger.llm.domain_classifier import DomainClassifier, row_key
from crewledger.llm.frames import uniform, unique_column_name
from crewledger.llm.text_joins import join_with_bloom_filter
from crewledger.session import materialize

log = logging.getLogger(__name__)

# Between checkpoints, the rates are a nested expression over the last materialized values.
_CHECKPOINT_INTERVAL = 8
# (step size, momentum) pairs evaluated in each iteration.
_STEP_CANDIDATES = [(1, 0), (4, 0), (16, 0), *product((1, 2, 4), (0.5, 1, 2))]


class Mixture(NamedTuple):
    """Fitted sampling ``rates``, with the target and expected token counts per domain."""

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]


def _expected_domain_tokens(
    df: DataFrame, rates: Sequence[Column], n_domains: int
) -> list[list[float]]:
    """Return the expected token count per domain for each of the ``rates``."""
    tokens = col("n_tokens") * col("n_rows")
    share_cols = {f"share_{k}": tokens * col("posteriors")[k] for k in range(n_domains)}
    rate_cols = {f"rate_{n}": rate for n, rate in enumerate(rates)}
    agg_exprs = (
        array(*(expr(f"sum({rate} * {share})") for share in share_cols))
        for rate in rate_cols
    )
    totals_by_rate = df.withColumns(share_cols | rate_cols).agg(*agg_exprs).first()
    return [[total or 0.0 for total in totals] for totals in totals_by_rate]


def _compute_token_targets(
    sizes: Sequence[float],
    weights: Sequence[float],
    total_tokens: float | None,
    max_rate: float,
) -> list[float]:
    weights = [weight if size else 0.0 for weight, size in zip(weights, sizes)]
    weights = weights if any(weights) else sizes
    shares = [weight / sum(weights) for weight in weights]
    if total_tokens is None:
        share, size = max(zip(shares, sizes), key=lambda pair: (pair[0], -pair[1]))
        total_tokens = min(sum(sizes), max_rate * size / share)
    return [share * total_tokens for share in shares]


def fit_rates(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit a ``rate`` for rows with ``n_rows``, ``n_tokens`` and ``posteriors`` over ``domains``.

    Domains missing from ``weights`` get weight 0. The weight of empty domains is redistributed to
    the others; if no weight remains, the corpus keeps its original proportions. ``total_tokens``
    defaults to the corpus size, capped so that the highest-weighted domain does not need more than
    ``max_rate``. Infeasible targets get the least-squares fit. The fit converges when no domain's
    total changes by more than ``tolerance`` times the total target token count.
    """
    if max_rate <= 0 or min(weights.values(), default=0) < 0:
        raise ValueError("need a positive max_rate and no negative weight")
    df = materialize(memberships)
    (sizes,) = _expected_domain_tokens(df, [lit(1.0)], len(domains))
    targets, initial_rate = sizes, min(1.0, max_rate)
    if any(sizes):
        targets = _compute_token_targets(
            sizes, [weights.get(d, 0.0) for d in domains], total_tokens, max_rate
        )
        initial_rate = min(sum(targets) / sum(sizes), max_rate)
    nonempty_domains = [k for k, size in enumerate(sizes) if size]

    def loss(totals: Sequence[float]) -> float:
        return sum((totals[k] - targets[k]) ** 2 / sizes[k] for k in nonempty_domains)

    def clip_rate(rate: Column) -> Column:
        return least(greatest(rate, lit(0.0)), lit(float(max_rate)))

    rate, totals = col("rate"), [initial_rate * size for size in sizes]
    df = df.withColumns({"rate": lit(initial_rate), "move": lit(0.0)})
    candidate_rates = [
        clip_rate(rate - step_size * col("slope") + momentum * col("move"))
        for step_size, momentum in _STEP_CANDIDATES
    ]
    for step in range(1, max_steps + 1):
        gradient = sum(
            col("posteriors")[k] * ((totals[k] - targets[k]) / sizes[k])
            for k in nonempty_domains
        )
        df = df.withColumn("slope", lit(gradient))
        candidate_totals = _expected_domain_tokens(df, candidate_rates, len(domains))
        prev_totals, totals = totals, min(candidate_totals, key=loss)
        best_rate = candidate_rates[candidate_totals.index(totals)]
        df = df.withColumns({"rate": best_rate, "move": best_rate - rate}).drop("slope")
        if max(
            abs(new - old) for new, old in zip(totals, prev_totals)
        ) <= tolerance * sum(targets):
            break
        if step % _CHECKPOINT_INTERVAL == 0:
            df = materialize(df)
    else:
        log.warning("the mixing rates were still moving after %d steps", max_steps)
    rates_df = materialize(df.withColumn("rate", F.round(rate, 9)).drop("move"))
    return Mixture(rates_df, dict(zip(domains, targets)), dict(zip(domains, totals)))


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> Mixture:
    """Add a sampling ``rate`` and a sampled number of ``copies`` to each document's memberships.

    ``copies`` is the rate stochastically rounded using a hash of the row, so it is unbiased and
    reproducible. Rows with the same id and text, including nulls, count ``n_rows`` times towards
    the totals and share one ``copies`` value. A null or empty text has no tokens, and its rate is
    based on the priors. An empty input produces no rates. Other columns are ignored. See
    :func:`fit_rates` for how the targets are computed.
    """
    memberships = classifier.memberships(docs)
    mixture = fit_rates(
        memberships, classifier.domains, weights, total_tokens, max_rate
    )
    copies = floor(col("rate") + uniform(lit(seed), "row_key"))
    return mixture._replace(rates=mixture.rates.withColumn("copies", copies))


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row of ``docs`` ``copies`` times, preserving all columns regardless of name."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    overrides_df = mixture.rates.filter(col("copies") != 1).select("row_key", "copies")
    overrides_df = materialize(overrides_df.toDF(key_col, copies_col))
    repeat_array = array_repeat(lit(0), coalesce(col(copies_col).cast("int"), lit(1)))
    joined_df = join_with_bloom_filter(
        docs.withColumn(key_col, row_key()), overrides_df, key_col, "left"
    )
    return joined_df.withColumn(copies_col, explode(repeat_array)).drop(
        key_col, copies_col
    )
