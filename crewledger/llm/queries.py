"""Queries that run the corpus operators with production settings on full tables in a directory."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    map_from_arrays,
    sha2,
    size,
    transform,
)

from crewledger.llm.domain_classifier import fit_domain_classifier
from crewledger.llm.jaccard_join import jaccard_components
from crewledger.llm.length_buckets import count_tokens, pack_batches
from crewledger.llm.lm_scoring import fit_language_model, score_documents
from crewledger.llm.pivot_search import build_pivot_index, quantize, search_top_k
from crewledger.llm.quality_cascade import BASE_RULES, apply_quality_rules
from crewledger.llm.secret_linking import STRONG_KINDS, scan_secrets
from crewledger.llm.sentence_spans import remove_repeated_spans
from crewledger.llm.soft_mixing import fit_mixture
from crewledger.llm.tables import read_corpus_table, read_domain_labels
from crewledger.llm.token_store import read_token_store, write_token_store
from crewledger.session import new_scratch_dir

DOMAIN_WEIGHTS = {"clean": 0.90, "low_quality": 0.08, "toxic": 0.02}


def span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans and report the sentences and characters removed per document."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "removed_sentences", "removed_chars", "text")


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document domain posteriors, sampling rates and copy counts for ``DOMAIN_WEIGHTS``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = fit_domain_classifier(docs, read_domain_labels(spark, data_dir))
    posteriors = map_from_arrays(lit(classifier.domains), "posteriors")
    return fit_mixture(docs, classifier, DOMAIN_WEIGHTS).rates.select(
        "doc_id",
        "n_tokens",
        *(
            coalesce(posteriors[name], lit(0.0)).alias(f"p_{name}")
            for name in DOMAIN_WEIGHTS
        ),
        "rate",
        "copies",
    )


def token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token IDs, then read back each one's offset, length and checksum."""
    store_dir = output_dir or new_scratch_dir(spark)
    write_token_store(read_corpus_table(spark, data_dir, "documents"), store_dir)
    stored = read_token_store(spark, store_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with about 1/7 of the documents held out, then score all of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(lit(10), -col("score") / col("n_tokens")).alias("perplexity"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's high-confidence secrets by kind, and list them with all linked spans."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_spans(filter_findings(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        size(F.filter("findings", lambda span: span["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for each ``vec_id`` divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return search_top_k(
        build_pivot_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document tokens into batches, using length buckets that minimize padding."""
    return pack_batches(count_tokens(read_corpus_table(spark, data_dir, "documents")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails a base rule and whether it passes all rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), report=metric_names
    )
    base_failed = reduce(or_, (rule(evaluated) for rule in BASE_RULES.values()))
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )
