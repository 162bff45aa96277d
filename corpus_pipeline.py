"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last return the ``documents`` columns and drop any extra columns, regardless
of name. Every stage processes full texts of any length and returns an empty result for empty input.
Nulls in ``lang``, ``source`` and ``n_chars`` are passed through like any other value.

    python corpus_pipeline.py /data/inputs /data/corpus
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, struct

from crewledger.llm.domain_classifier import fit_domain_classifier
from crewledger.llm.jaccard_join import jaccard_components
from crewledger.llm.length_buckets import count_tokens, pack_batches
from crewledger.llm.quality_cascade import apply_quality_rules
from crewledger.llm.secret_linking import redact_secrets
from crewledger.llm.soft_mixing import sample_mixture, fit_mixture
from crewledger.llm.tables import read_corpus_table, read_domain_labels
from crewledger.llm.text_joins import join_with_bloom_filter
from crewledger.session import build_session, materialize
from crewledger.sinks.store import Store

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Target share of tokens per domain. Low-quality text that passes the first stage gets zero weight.
TARGET_WEIGHTS = {"clean": 0.99, "toxic": 0.01}


def _use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The JVM and Python both retain the off-heap memory of their largest batch in all later stages.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "3m")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including all null and empty texts.

    The rules depend only on the text, so ids may be null and duplicate rows get the same outcome.
    """
    _use_small_arrow_batches(spark)
    return apply_quality_rules(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster.

    Ties on id are broken by the remaining columns, in ascending order. Rows with a null id or no
    words never match other rows and are kept.
    """
    _use_small_arrow_batches(spark)
    docs = docs.select(COLUMNS)
    id_counts = (
        jaccard_components(docs).dropna().groupBy("doc_id", "component_id").count()
    )
    is_canonical = col("doc_id") == col("component_id")
    duplicates = materialize(id_counts.filter(~is_canonical | (col("count") > 1)))
    unique_docs = join_with_bloom_filter(
        docs, duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    tied_ids = duplicates.filter(is_canonical).select("doc_id")
    if tied_ids.isEmpty():
        return unique_docs
    tied_docs = join_with_bloom_filter(docs, tied_ids, "doc_id", "left_semi")
    deduplicated = tied_docs.groupBy("doc_id").agg(F.min(struct(COLUMNS)).alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their linked parts with placeholders, updating ``n_chars`` to match.

    No rows are dropped. Null and empty texts are unchanged. Duplicate rows and rows with a null id
    are redacted independently.
    """
    _use_small_arrow_batches(spark)
    updates = {
        "text": coalesce("redacted", "text"),
        "n_chars": coalesce(length("redacted"), "n_chars"),
    }
    return redact_secrets(docs.select(COLUMNS)).withColumns(updates).select(COLUMNS)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented domains to their target weights, without upsampling.

    Rows with the same id and text, including nulls, are kept or dropped together. Null and empty
    texts are sampled at the rate implied by the domain priors. If no document has a label, all
    rows are kept.
    """
    docs = docs.select(COLUMNS)
    classifier = fit_domain_classifier(docs, read_domain_labels(spark, sf_dir))
    return sample_mixture(
        docs, fit_mixture(docs, classifier, TARGET_WEIGHTS, max_rate=1.0)
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a batch and a slot within that batch.

    A null or empty text counts as one end token, and very long texts are split into chunks.
    Duplicate rows and rows with a null id each get their own slots. Ties on length are broken by a
    hash of the id.
    """
    _use_small_arrow_batches(spark)
    return pack_batches(count_tokens(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", drop_near_copies),
    ("secret_scans", remove_secrets),
    ("mixing", mix_domains),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the batches.

    Each stage's output is written to a Parquet table named after the stage, then read back as the
    next stage's input. Tables go to the store at ``output_dir``, which defaults to a new store in
    the session's shared directory. The batches reference the texts in the ``mixing`` table.
    Rerunning with the same directory resumes an interrupted run after its last completed stage.
    """
    store = Store.at(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.snapshot().has(name):
            with store.commit() as commit:
                commit.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to training batches."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="the folder that gets a table for each stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
