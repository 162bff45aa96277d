"""Schemas and readers for corpus tables, each a Parquet file or directory ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a table using its files' schema, which has at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table_name}.parquet")


def read_domain_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each label's ``doc_id`` and ``domain``: toxic, low_quality, clean, or else null."""
    toxic, quality = col("toxic"), col("quality")
    domain = (
        when(toxic == 1, "toxic")
        .when(quality == 0, "low_quality")
        .when((toxic == 0) & (quality == 1), "clean")
    )
    return read_corpus_table(spark, corpus_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )
