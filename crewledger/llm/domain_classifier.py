"""Naive Bayes domain classifier for documents, implemented with DataFrame functions only.

Features are the hashes of a text's distinct words. Only words whose counts differ significantly
between domains get their own weights; the rest share one out-of-vocabulary feature. This keeps the
model small enough to broadcast and stops noise from rare words outweighing the informative ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_sort,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lit,
    log,
    posexplode_outer,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from crewledger.llm.frames import bounded_sample, select_id_and_text
from crewledger.session import materialize

UNKNOWN_DOMAIN = "unknown"

# Smoothing pseudocount per word, distributed across domains in proportion to their word totals.
_PRIOR_PSEUDOCOUNT = 2.0
# Feature selection threshold on half the G statistic; p is about 1/3,000 with three domains.
_MIN_EVIDENCE = 8.0
# Examples that share this many of their smallest word hashes are deduplicated as near-duplicates.
# Otherwise every word in a heavily duplicated text would appear predictive of its domain.
_FINGERPRINT_HASHES = 4


def row_key() -> Column:
    """Return a row key computed by hashing ``doc_id`` and ``text``."""
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string"))


def _extract_words() -> Column:
    return regexp_extract_all(coalesce("text", lit("")), lit(r"\S+"), 0)


def _compute_lifts(counts: Sequence, totals: Sequence[int]) -> list:
    """Compute a word's smoothed lift per domain: its in-domain rate over its overall rate."""
    return [
        (count * (sum(totals) / total) + _PRIOR_PSEUDOCOUNT)
        / (sum(counts) + _PRIOR_PSEUDOCOUNT)
        for count, total in zip(counts, totals)
    ]


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted model. ``weights`` holds each ``feature``'s log-odds ``weight_k`` for domain ``k``."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame
    other_word_weights: list[float]

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return ``n_rows``, ``n_tokens`` and ``posteriors`` for each distinct id and text.

        Tokens are whitespace-delimited, and ``posteriors`` is in the same order as ``domains``.
        Texts that are null or have no words get the priors. Word weights are aggregated map-side,
        so only one narrow row per document is shuffled.
        """
        indices = range(len(self.domains))
        words = (
            select_id_and_text(docs)
            .select(
                row_key().alias("row_key"), "doc_id", _extract_words().alias("words")
            )
            .withColumn("n_tokens", F.size("words").cast("long"))
            .select(
                "*", posexplode_outer(array_distinct("words")).alias("position", "word")
            )
            .withColumn("feature", xxhash64("word"))
        )
        defaults = [
            when(col("word").isNull(), 0.0).otherwise(w)
            for w in self.other_word_weights
        ]
        weight_sums = (
            words.join(broadcast(self.weights), "feature", "left")
            .groupBy("row_key", "doc_id", "n_tokens")
            .agg(
                count_if(coalesce("position", lit(0)) == 0).alias("n_rows"),
                *(
                    F.sum(coalesce(f"weight_{k}", defaults[k])).alias(f"sum_{k}")
                    for k in indices
                ),
            )
        )
        logits = [col(f"sum_{k}") / col("n_rows") + self.log_priors[k] for k in indices]
        odds = transform("logits", lambda logit: exp(logit - array_max("logits")))
        total = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
        return (
            weight_sums.withColumn("logits", array(*logits))
            .withColumn("odds", odds)
            .withColumn("posteriors", transform("odds", lambda x: x / total))
            .select("row_key", "doc_id", "n_rows", "n_tokens", "posteriors")
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    max_features: int = 50_000,
) -> DomainClassifier:
    """Fit a classifier on up to ``sample_size`` documents that have a ``domain`` in ``labels``.

    Labels are deduplicated, and those with a null id, a null domain or no matching document are
    ignored. If no valid labels remain, every document is assigned to ``UNKNOWN_DOMAIN``.
    """
    texts = select_id_and_text(docs)
    valid_labels = (
        labels.select("doc_id", col("domain").cast("string")).dropna().distinct()
    )
    valid_labels = materialize(
        valid_labels.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = materialize(bounded_sample(valid_labels, sample_size, "doc_id", "domain"))
    sizes = dict(sorted(sample.groupBy("domain").count().collect())) or {
        UNKNOWN_DOMAIN: 1
    }

    hashes = array_sort(
        array_distinct(transform(_extract_words(), lambda word: xxhash64(word)))
    )
    words = (
        texts.join(broadcast(sample), "doc_id")
        .select("domain", hashes.alias("features"))
        .groupBy("domain", F.slice("features", 1, _FINGERPRINT_HASHES))
        .agg(F.min("features").alias("features"))
        .select("domain", explode("features").alias("feature"))
    )
    counts = [col(f"count_{k}") for k in range(len(sizes))]
    feature_counts = materialize(
        words.groupBy("feature").agg(
            *(
                count_if(col("domain") == d).alias(f"count_{k}")
                for k, d in enumerate(sizes)
            )
        )
    )

    def sum_counts(df: DataFrame) -> list[int]:
        return [total or 0 for total in df.agg(*map(F.sum, counts)).first()]

    totals = [total + 1 for total in sum_counts(feature_counts)]
    weights = [log(lift) for lift in _compute_lifts(counts, totals)]
    evidence = sum(count * weight for count, weight in zip(counts, weights))
    ranked = feature_counts.filter(evidence >= _MIN_EVIDENCE).orderBy(
        evidence.desc(), "feature"
    )
    top_features = materialize(ranked.limit(max_features))
    oov_counts = [
        total - selected for total, selected in zip(totals, sum_counts(top_features))
    ]
    return DomainClassifier(
        list(sizes),
        [math.log(size / sum(sizes.values())) for size in sizes.values()],
        top_features.select(
            "feature", *(w.alias(f"weight_{k}") for k, w in enumerate(weights))
        ),
        [math.log(lift) for lift in _compute_lifts(oov_counts, totals)],
    )
